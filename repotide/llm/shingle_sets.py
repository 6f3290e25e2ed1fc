"""Task-local operations on shingle sets: construction, MinHash signatures and exact comparison."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repotide.llm.arrays import sizes_to_offsets, parent_indices
from repotide.llm.words import ngram_fingerprints, mix64, split_words

# Approximate cell limit for the 0/1 matrices used to intersect sets. Fewer sets allow more shingles per chunk.
_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word n-gram fingerprints of each ASCII-lowercased text, as values and offsets.

    A text with fewer than ``shingle_size`` words has one shingle covering all of them. A text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.fingerprints()
    ngram_hashes = ngram_fingerprints(word_hashes, shingle_size)
    sets = [word_hashes[:0]]
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(ngram_fingerprints(word_hashes[start:end], max(end - start, 1)))
    return np.concatenate(sets), sizes_to_offsets(list(map(len, sets[1:])))


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one MinHash signature per set, with 16 bits for each of ``num_hashes`` multiply-add hash functions."""
    keys = (shingles >> 32).astype(np.uint32)
    factors, addends = (
        mix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, num_hashes)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    minima = np.zeros((num_hashes, len(offsets) - 1), np.uint64)
    hashed = np.empty_like(keys)
    for row, factor, addend in zip(minima, factors | 1, addends):
        np.multiply(keys, factor, out=hashed)
        hashed += addend
        row[non_empty] = np.minimum.reduceat(hashed, offsets[non_empty])
    return np.ascontiguousarray(mix64(minima).T, "<u2")


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the number of shingles shared by each pair of a left set and a right set."""
    _, shingle_ids = np.unique(np.concatenate((left[0], right[0])), return_inverse=True)
    ids_by_side = np.split(shingle_ids, [len(left[0])])
    is_shared = np.logical_and(
        *(np.bincount(ids, minlength=len(shingle_ids)) for ids in ids_by_side)
    )
    column_by_id = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    sparse_sides = [
        (parent_indices(offsets), column_by_id[ids], len(offsets) - 1)
        for ids, (_, offsets) in zip(ids_by_side, (left, right))
    ]
    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    num_shared = int(is_shared.sum())
    chunk_size = _MAX_MATRIX_CELLS // max(*sizes.shape, 1) + 1
    for start in range(0, num_shared, chunk_size):
        left_matrix, right_matrix = (
            _incidence_matrix(*side, range(start, min(start + chunk_size, num_shared)))
            for side in sparse_sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def spanning_links(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a boolean adjacency matrix to at most one edge per id, preserving its connected components."""
    sentinel = np.iinfo(np.int64).max
    left_labels = left_ids
    while True:
        right_labels = np.minimum(
            right_ids, np.where(adjacency, left_labels[:, None], sentinel).min(axis=0)
        )
        new_left_labels = np.minimum(
            left_ids, np.where(adjacency, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_left_labels, left_labels):
            ids = np.concatenate((left_ids, right_ids))
            labels = np.concatenate((left_labels, right_labels))
            return ids[ids != labels], labels[ids != labels]
        left_labels = new_left_labels


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, column_range: range
) -> np.ndarray:
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((num_rows, len(column_range)), np.float32)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix
