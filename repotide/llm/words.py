"""Vectorised word tokenisation and fingerprinting for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Fingerprints are 64-bit hashes that are deterministic across machines and runs.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from repotide.llm.arrays import text_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bit masks that select the low 0 to 8 bytes of a 64-bit integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# Spans up to this many bytes are hashed in vectorised 8-byte blocks. Longer spans are hashed individually.
_SHORT_SPAN = 32


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning zero for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim. Runs that are already a single space are not rewritten."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


class Words(NamedTuple):
    """A batch of tokenised texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of every word."""
        return span_fingerprints(self.data, self.starts, self.ends - self.starts)


def split_words(texts: pa.Array, separators: str = string.whitespace) -> Words:
    """Split texts into words on the ASCII ``separators``. A null text yields no words."""
    data, offsets = text_bytes(texts)
    is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the fingerprint of each byte span ``data[start:start + size]``."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    size_seeds = mix64(np.arange(1, _SHORT_SPAN + 2, dtype=np.uint64)).take(
        sizes, mode="clip"
    )
    fingerprints = mix64(
        size_seeds ^ (uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining_bytes = sizes[pending] - offset
        block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        fingerprints[pending] = mix64(fingerprints[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        fingerprints[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return fingerprints


def ngram_fingerprints(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Compute one fingerprint for each sliding window of ``size`` consecutive fingerprints."""
    count = max(len(fingerprints) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, size + 1, dtype=np.uint64)) | 1
    ):
        total += fingerprints[position : position + count] * multiplier
    return mix64(total)
