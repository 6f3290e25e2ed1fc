"""Count tokens with an Arrow UDF that encodes in batches and returns only the counts.

Spark sizes Arrow batches by row count, so their size in bytes varies widely. The UDF splits long texts into segments
at safe boundaries and rebatches the segments by byte size, which makes its memory use independent of both text length
and input batch size. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from repotide.llm.arrays import (
    to_string_array,
    balanced_ranges,
    segment_sums,
    text_bytes,
)
from repotide.llm.tokenizing import (
    BatchEncoder,
    load_tokenizer,
    read_definition,
    safe_boundaries,
)


def token_count(
    text: Column | str,
    tokenizer_file: str,
    *,
    batch_bytes: int = 1 << 22,
    segment_bytes: int = 1 << 15,
) -> Column:
    """Return the number of tokens in the full text, without adding special tokens.

    Null and empty texts count as 0. Rows are counted independently, so duplicates and other columns have no effect.
    ``batch_bytes`` and ``segment_bytes`` bound memory and never change a count; text without a safe boundary is not split.
    """
    definition = read_definition(tokenizer_file)

    @arrow_udf("long")
    def count_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(load_tokenizer(definition), len)
        for texts in text_batches:
            data, offsets = text_bytes(texts)
            boundaries = (
                segment_offsets(data, offsets, segment_bytes)
                if encoder.may_cut
                else np.unique(offsets)
            )
            segments = to_string_array(data, boundaries)
            counts = np.zeros(len(boundaries) - 1, np.int64)
            for start, stop in balanced_ranges(np.diff(boundaries), batch_bytes):
                piece_lengths, piece_indices, piece_offsets = encoder.encode(
                    segments[start:stop]
                )
                counts[start:stop] = segment_sums(
                    np.array(piece_lengths, np.int64)[piece_indices], piece_offsets
                )
            yield pa.array(segment_sums(counts, np.searchsorted(boundaries, offsets)))

    return count_tokens(text)


def segment_offsets(
    data: np.ndarray, offsets: np.ndarray, segment_bytes: int
) -> np.ndarray:
    """Return the text offsets plus the first safe boundary in each additional ``segment_bytes`` bytes of a long text."""
    boundaries = [offsets]
    for text_index in np.flatnonzero(np.diff(offsets) > segment_bytes):
        end = offsets[text_index + 1]
        for start in range(offsets[text_index] + segment_bytes, end, segment_bytes):
            boundaries.append(
                start
                + safe_boundaries(data[start : min(start + segment_bytes, end)])[:1]
            )
    return np.unique(np.concatenate(boundaries))
