"""Convert between Arrow batches and NumPy arrays inside a task.

Variable-length lists are stored as one flat array of values and their ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Process text in batches of about this size so that the derived arrays fit in the CPU cache.
BATCH_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the offsets of lists with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def balanced_ranges(sizes: np.ndarray, target_size: int) -> Iterable[tuple[int, int]]:
    """Split items into ``(start, stop)`` ranges of similar total size, each up to roughly ``target_size``."""
    offsets = sizes_to_offsets(sizes + 1)
    boundaries = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)
    return pairwise(np.unique(np.searchsorted(offsets, boundaries)).tolist())


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds up to roughly ``size`` bytes of a text column. Rows are never split."""
    for batch in batches:
        for start, stop in balanced_ranges(
            numbers(pc.binary_length(batch[column]).fill_null(0)), size
        ):
            yield batch.slice(start, stop - start)


def numbers(column: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into values and offsets. Null lists are treated as empty."""
    return numbers(lists.flatten()), sizes_to_offsets(
        numbers(lists.value_lengths().fill_null(0))
    )


def explode_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Explode a list column into parent row indices and elements."""
    return (
        parent_indices(sizes_to_offsets(numbers(lists.value_lengths().fill_null(0)))),
        lists.flatten(),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flat`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string column. Null strings are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array; the inverse of :func:`text_bytes`. Offsets must fall on character boundaries."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
