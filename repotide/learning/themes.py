"""Cluster repositories by their text alone to find themes that the fixed categories miss."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    log,
    sort_array,
    sqrt,
    struct,
    when,
)

from repotide.domain import OTHER_CATEGORY
from repotide.functions.constants import constant
from repotide.learning.latent import latent_coordinates
from repotide.learning.text import words
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count
from repotide.operators.ordering import top_per_group

THEME_WORDS = 10

# Number of k-means clusters and of latent dimensions. Clusters whose similarity reaches the threshold are merged.
CLUSTERS = 12
_THEME_MERGE_THRESHOLD = 0.6
_ITERATIONS = 15

# Document frequency bounds for a word to count as informative: a minimum count and a maximum fraction.
_MIN_DOC_FREQUENCY = 2
_MAX_DOC_FRACTION = 0.2


def text_themes(repos: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Return every repository with its ``theme`` and that theme's most distinctive words.

    Both are null for a repository with no informative words. ``is_missed`` flags themes in which most repositories
    are uncategorised.
    """
    description_words = words("description").alias("described")
    docs, num_docs = checkpoint_and_count(
        repos.select("id", "full_name", "category", words(), description_words)
    )
    weights, num_weights = checkpoint_and_count(_weighted_words(docs, num_docs))
    themes = (
        _assign_themes(weights, num_docs, clusters)
        if num_weights
        else weights.selectExpr("id", "0 AS theme")
    )
    assigned = checkpoint(docs.drop("words", "described").join(themes, "id", "left"))
    summaries = assigned.groupBy("theme").agg(
        count("*").alias("theme_repos"),
        avg((col("category") == OTHER_CATEGORY).cast("int")).alias(
            "uncategorised_share"
        ),
    )
    summaries = _theme_words(weights.join(themes, "id"), summaries, num_docs).join(
        summaries, "theme"
    )
    return (
        skew_join(assigned, summaries, ["theme"], "left", at_most=num_docs)
        .select("id", "full_name", "category", *summaries.columns)
        .withColumn("is_missed", col("uncategorised_share") > 0.5)
    )


def _weighted_words(docs: DataFrame, num_docs: int) -> DataFrame:
    """Return ``id``, ``word`` and ``weight``, with the weights L2-normalised per document.

    The weight is the word's inverse document frequency, scaled by how often it appears in descriptions. Descriptions
    say what a project is about, whereas words found only in READMEs are mostly instructions and markup.
    """
    doc_words = docs.select("id", "described", explode("words").alias("word"))
    doc_freq = count("*")
    description_freq = count_if(array_contains("described", col("word")))
    weight = log((num_docs + 1) / (doc_freq + 1)) * sqrt(
        (description_freq + 0.1) / (doc_freq + 1)
    )
    is_informative = doc_freq.between(_MIN_DOC_FREQUENCY, _MAX_DOC_FRACTION * num_docs)
    vocabulary = (
        doc_words.groupBy("word")
        .agg(when(is_informative, weight).alias("weight"))
        .dropna()
    )
    l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("id")))
    weighted = skew_join(
        doc_words.drop("described"), vocabulary, ["word"], at_most=num_docs
    )
    return weighted.withColumn("weight", col("weight") / l2_norm)


def _assign_themes(weights: DataFrame, num_docs: int, clusters: int) -> DataFrame:
    """Assign a ``theme`` to each ``id`` using k-means with cosine distance on the documents' latent coordinates."""
    points = latent_coordinates(weights, num_docs, clusters).filter(
        "exists(coordinates, value -> abs(value) > 1e-100)"
    )
    points = checkpoint(
        points.select("id", array_to_vector(col("coordinates")).alias("features"))
    )
    model = KMeans(
        k=clusters, distanceMeasure="cosine", maxIter=_ITERATIONS, solver="row", seed=1
    ).fit(points)
    cluster_to_theme = _merge_similar_clusters(
        np.array(model.clusterCenters()), np.array(model.summary.clusterSizes)
    )
    theme = get(constant(cluster_to_theme, "array<int>"), "prediction")
    return model.transform(points).select("id", theme.alias("theme"))


def _theme_words(weights: DataFrame, summaries: DataFrame, num_docs: int) -> DataFrame:
    """Return the ``theme_words`` of each ``theme``: those whose weight most exceeds that expected for its size."""
    totals = weights.groupBy("theme", "word").agg(F.sum("weight").alias("weight"))
    totals = totals.withColumn(
        "overall", F.sum("weight").over(Window.partitionBy("word"))
    )
    sizes = dict(summaries.dropna().select("theme", "theme_repos").collect())
    shares = constant(
        [sizes.get(theme, 0) / num_docs for theme in range(max(sizes, default=-1) + 1)],
        "array<double>",
    )
    scored = totals.withColumn(
        "surplus", col("weight") - col("overall") * get(shares, "theme")
    )
    top_words = top_per_group(scored, ["theme"], [desc("surplus"), "word"], THEME_WORDS)
    sorted_words = sort_array(collect_list(struct("position", "word")))
    return top_words.groupBy("theme").agg(sorted_words.word.alias("theme_words"))


def _merge_similar_clusters(centroids: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Merge clusters by the cosine similarity of their mean-centred centroids, most similar pair first.

    Returns the theme of each cluster.
    """
    weights = np.maximum(sizes[: len(centroids)], 1)
    offsets = (centroids - np.average(centroids, axis=0, weights=weights)) * weights[
        :, None
    ]
    themes = np.arange(len(centroids))
    while True:
        directions = np.array(
            [offsets[themes == theme].sum(axis=0) for theme in range(themes.max() + 1)]
        )
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-12
        )
        similarity = np.triu(directions @ directions.T, 1)
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[target, source] < _THEME_MERGE_THRESHOLD:
            return themes.tolist()
        themes = np.unique(
            np.where(themes == source, target, themes), return_inverse=True
        )[1]
