"""Shared helpers for DataFrames with ``vec_id`` and ``embedding`` columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, forall, when

from repotide.llm.arrays import flat


def clean_vectors(embeddings: DataFrame) -> DataFrame:
    """Validate embeddings and deduplicate them to one ``vector`` per ``vec_id``.

    An embedding is invalid if it is null, all zeros, or has a null or non-finite component. Each id gets its first
    valid vector in sort order, or null if it has none. Rows with a null id are dropped.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    df = embeddings.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    values, offsets = flat(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, dividing by its maximum absolute value first to avoid overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pairwise_cosines(
    left: pa.Array | pa.ChunkedArray, right: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Compute the cosine similarity matrix between the ``left`` and ``right`` vectors."""
    return (
        l2_normalise(to_matrix(left, dimensions))
        @ l2_normalise(to_matrix(right, dimensions)).T
    )


def cosine(left_col: str, right_col: str, dimensions: int) -> Column:
    """Compute the row-wise cosine similarity of two vector columns."""

    @arrow_udf("double")
    def cosines(left: pa.Array, right: pa.Array) -> pa.Array:
        products = l2_normalise(to_matrix(left, dimensions)) * l2_normalise(
            to_matrix(right, dimensions)
        )
        return pa.array(products.sum(axis=1).clip(-1, 1))

    return cosines(left_col, right_col)
