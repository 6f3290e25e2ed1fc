"""Load tokenizers from the ``tokenizers`` library and cache their results to avoid re-encoding repeated text."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from repotide.llm.arrays import to_string_array, numbers, text_bytes

# Bytes that cannot start a whitespace character. Excludes ASCII up to and including the space, and the four UTF-8
# lead bytes used by Unicode whitespace.
_NON_WHITESPACE_BYTES = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

# Detects tokenizers that merge across whitespace, add a prefix or special-case the start or end of a text.
_PROBE_TEXT = "It is one of the best.\n\nShe'll  pay 1 000,\tor\r\n(été) \u0301x:\n    return 中文 ;\nend "

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_CHARACTERS = 1 << 23

# Each piece's Encoding takes about a kilobyte, so limit the number of pieces per tokenizer call.
_PIECES_PER_CALL = 4096


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_definition(path: str) -> str:
    """Read a tokenizer file. Its content is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default since each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines that directly precede a word in UTF-8 text.

    Word-level and byte-level pre-tokenizers start a new piece there regardless of context, so splitting the text at
    these offsets does not change its tokens.
    """
    whitespace_offsets = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    return whitespace_offsets[_NON_WHITESPACE_BYTES[data[whitespace_offsets + 1]]]


def honours_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether splitting at :func:`safe_boundaries` leaves this tokenizer's output unchanged."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    data, offsets = text_bytes(pa.array([_PROBE_TEXT]))
    pieces = to_string_array(
        data, np.union1d(offsets, safe_boundaries(data))
    ).to_pylist()
    full_encoding, *piece_encodings = tokenizer.encode_batch_fast(
        [_PROBE_TEXT, *pieces], add_special_tokens=False
    )
    return full_encoding.ids == [
        token_id for encoding in piece_encodings for token_id in encoding.ids
    ]


class BatchEncoder:
    """Encodes batches of texts, keeping only the result of applying ``summarise`` to each ``Encoding``.

    Most pieces between safe boundaries recur, so summaries are cached and only cache misses are tokenized. Texts are
    not split if the tokenizer does not honour the boundaries.
    """

    def __init__(self, tokenizer: Tokenizer, summarise: Callable[[Encoding], object]):
        self.may_cut = honours_boundaries(tokenizer)
        self._tokenizer = tokenizer
        self._summarise = summarise
        self._known: dict[str, object] = {}
        self._characters = 0

    def encode(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the summaries of the distinct pieces, the flattened indices into them, and per-text index offsets."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            is_boundary[safe_boundaries(data)] = True
            # Trailing whitespace is not a boundary: the word after it in the buffer belongs to the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_string_array(data, boundaries).dictionary_encode()
        return (
            self._summaries(pieces.dictionary.to_pylist()),
            numbers(pieces.indices),
            np.searchsorted(boundaries, offsets),
        )

    def _summaries(self, pieces: list[str]) -> list:
        if (
            len(self._known) > _MAX_CACHED_PIECES
            or self._characters > _MAX_CACHED_CHARACTERS
        ):
            self._known, self._characters = {}, 0
        cache = self._known
        cache_misses = [piece for piece in pieces if piece not in cache]
        self._characters += sum(map(len, cache_misses))
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            batch = cache_misses[start : start + _PIECES_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            cache.update(zip(batch, map(self._summarise, encodings)))
        return list(map(cache.__getitem__, pieces))
