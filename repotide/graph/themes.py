"""Cluster co-occurring topics into themes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from repotide.functions.topics import category_of
from repotide.operators.components import connected_components
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count
from repotide.operators.ordering import argmax_by

# Minimum ratio of observed to expected co-occurrence required to link two topics.
MIN_LIFT = 1.5

# Minimum fraction of a topic's repositories that must also have the partner topic.
MIN_COVERAGE = 0.05


def topic_communities(pairs: DataFrame) -> DataFrame:
    """Link each topic to its highest-weighted partner and return the connected components as themes.

    A pair's edge weight (``pull``) is its repository count times the log of its lift. Generic topics, such as language
    names, have no qualifying partner and are excluded, so they cannot merge unrelated themes. A theme is named after
    its most used topic. ``mapped_category`` comes from its most used topic in the category map; a theme without one is
    a candidate for a new category.
    """
    bidirectional_expr = "stack(2, topic_a, repos_a, topic_b, topic_b, repos_b, topic_a) AS (topic, repos, partner)"
    edges, edge_count = checkpoint_and_count(
        pairs.filter(col("lift") >= MIN_LIFT)
        .selectExpr(bidirectional_expr, "repos_both", "repos_both * ln(lift) AS pull")
        .filter(col("repos_both") >= MIN_COVERAGE * col("repos"))
    )
    closest_topics = checkpoint(
        skew_join(
            edges,
            edges.selectExpr("topic AS partner").distinct(),
            ["partner"],
            "left_semi",
            at_most=edge_count,
        )
        .groupBy("topic", "repos")
        .agg(argmax_by("partner", by="pull").alias("closest_topic"))
    )
    components = connected_components(
        closest_topics.select("topic", "closest_topic")
    ).toDF("topic", "component")
    labelled_topics = checkpoint(closest_topics.join(components, "topic"))
    themes = (
        labelled_topics.withColumn("category", category_of(col("topic")))
        .withColumn("mapped_repos", when(isnotnull("category"), col("repos")))
        .groupBy("component")
        .agg(
            argmax_by("topic", by="repos").alias("theme"),
            count("*").alias("theme_topics"),
            argmax_by("category", by="mapped_repos").alias("mapped_category"),
        )
    )
    return skew_join(labelled_topics, themes, ["component"], at_most=edge_count).select(
        "theme", "topic", "repos", "closest_topic", "theme_topics", "mapped_category"
    )
