"""Latent semantic analysis: compute low-dimensional document embeddings from a term weight table of any size.

Two short documents on the same subject often share no words. Their embeddings are still close, because they follow
the principal directions of word co-occurrence. These directions are found by subspace iteration. Each iteration
joins the table twice and collects only a ``dimensions`` x ``dimensions`` Gram matrix to the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from repotide.operators.joins import salt_hot_keys
from repotide.operators.lineage import save_and_measure

_ITERATIONS = 6


def latent_coordinates(
    term_weights: DataFrame, doc_count: int, dimensions: int
) -> DataFrame:
    """Compute the latent ``coordinates`` of each ``id`` from checkpointed rows of ``id``, ``word`` and ``weight``."""
    axes = [f"axis{index}" for index in range(dimensions)]
    weighted_sums = [F.sum(col("weight") * col(axis)).alias(axis) for axis in axes]
    moments = {
        f"{left}_{right}": F.sum(col(left) * col(right))
        for left, right in product(axes, axes)
    }
    salted_terms = salt_hot_keys(term_weights, ["word"], at_most=doc_count)

    initial_vectors = term_weights.withColumns(
        {axis: F.hash(lit(axis), "word") / 2**31 for axis in axes}
    )
    doc_vectors = initial_vectors.groupBy("id").agg(*weighted_sums)
    for _ in range(_ITERATIONS):
        term_vectors, stats = save_and_measure(
            term_weights.join(doc_vectors, "id").groupBy("word").agg(*weighted_sums),
            **moments,
        )
        basis = _orthonormaliser(
            np.reshape([stats[name] for name in moments], (dimensions, dimensions))
        )
        projections = (
            " + ".join(f"{coef:.17e} * {axis}" for coef, axis in zip(column, axes))
            for column in basis.T
        )
        doc_vectors = (
            salted_terms.join(
                term_vectors.selectExpr("word", *projections).toDF("word", *axes)
            )
            .groupBy("id")
            .agg(*weighted_sums)
        )
    return doc_vectors.select("id", array(*axes).alias("coordinates"))


def _orthonormaliser(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalises columns with this Gram matrix, zeroing linearly dependent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues.max(), eigenvalues, np.inf)
    )
