"""Topic co-occurrence analysis and detection of topics missing from the category mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from repotide import settings
from repotide.domain import OTHER_CATEGORY
from repotide.functions.topics import tag_set, topic_set
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count, checkpoint_and_measure
from repotide.operators.ordering import argmax_by

MIN_REPOS_PER_PAIR = 3

# The code host allows 20 topics. Longer lists are not truncated, but are pruned of infrequent tags and
# repartitioned before pair generation.
_SHORT_TAG_LIST_SIZE = 20


def topic_pairs(repos: DataFrame, min_repos: int = MIN_REPOS_PER_PAIR) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_repos`` repositories, with their ``lift``.

    Pairs are generated from each repository's tag array and partially aggregated before the shuffle. There is no
    self-join of repositories, so a very common tag costs no more than a rare one.
    """
    repo_tags, list_counts = checkpoint_and_measure(
        repos.select("id", tag_set().alias("tags")),
        filled=count_if(size("tags") > 0),
        long=count_if(size("tags") > _SHORT_TAG_LIST_SIZE),
    )
    frequent_tags = (
        repo_tags.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .count()
        .filter(col("count") >= min_repos)
    )
    candidates = _with_later_tags(
        repo_tags.filter(size("tags") <= _SHORT_TAG_LIST_SIZE)
    )
    if list_counts["long"]:
        pruned_tags = _filter_tags(
            repo_tags.filter(size("tags") > _SHORT_TAG_LIST_SIZE), frequent_tags
        )
        candidates = candidates.union(
            _with_later_tags(pruned_tags).repartition(
                settings.get_shuffle_partitions(repos.sparkSession)
            )
        )
    pairs, pair_count = checkpoint_and_count(
        candidates.select("topic_a", explode("later").alias("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(count("*").alias("repos_both"))
        .filter(col("repos_both") >= min_repos)
    )
    pair_stats = pairs
    for topic_col, count_col in (("topic_a", "repos_a"), ("topic_b", "repos_b")):
        pair_stats = skew_join(
            pair_stats,
            frequent_tags.toDF(topic_col, count_col),
            [topic_col],
            at_most=pair_count,
            like=pairs,
        )
    lift = (
        col("repos_both")
        * float(list_counts["filled"])
        / expr("double(repos_a) * repos_b")
    )
    return pair_stats.select(*pairs.columns, "repos_a", "repos_b", lift.alias("lift"))


def _with_later_tags(repo_tags: DataFrame) -> DataFrame:
    """Explode each tag array into ``topic_a``, with the tags that follow it in ``later``."""
    exploded = repo_tags.select("tags", posexplode("tags").alias("index", "topic_a"))
    return exploded.selectExpr("topic_a", "slice(tags, index + 2, size(tags)) AS later")


def _filter_tags(repo_tags: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Filter each tag array to ``frequent_tags``, since an infrequent tag cannot be part of a frequent pair."""
    matched_tags = skew_join(
        repo_tags.select("id", explode("tags").alias("tag")),
        frequent_tags,
        ["tag"],
        "left_semi",
    )
    return matched_tags.groupBy("id").agg(sort_array(collect_list("tag")).alias("tags"))


def unmapped_topics(repos: DataFrame) -> DataFrame:
    """Return the topics of uncategorised repositories, each with its most common category among categorised ones."""
    is_other = col("category") == OTHER_CATEGORY
    topic_counts = (
        repos.select("category", "stars", explode(topic_set()).alias("topic"))
        .groupBy("topic", "category")
        .agg(
            count_if(is_other).alias("others"),
            count_if(~is_other).alias("votes"),
            F.sum("stars").alias("stars"),
        )
    )
    total_votes = F.sum("votes")
    return (
        topic_counts.groupBy("topic")
        .agg(
            F.sum("others").alias("other_repos"),
            F.sum(when(is_other, col("stars"))).alias("other_stars"),
            total_votes.alias("categorised_repos"),
            when(total_votes > 0, argmax_by("category", by="votes")).alias(
                "suggested_category"
            ),
            try_divide(F.max("votes"), total_votes).alias("support"),
        )
        .filter("other_repos > 0")
    )
