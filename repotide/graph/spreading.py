"""Propagate labels from seed repositories through shared contributors, one hop at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nullif

from repotide.domain import OTHER_CATEGORY
from repotide.functions.topics import category_code, category_name
from repotide.graph.network import Network, network_of, shared_links
from repotide.operators.joins import broadcast_if_small, skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count
from repotide.operators.ordering import argmax_by

SEED_REPO_COUNT = 10


def _breadth_first_search(
    seeds: DataFrame, network: Network, propagate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a breadth-first search from ``seeds`` and return every reachable repository with its ``level``.

    ``propagate`` maps the frontier's labelled edges to labels for its neighbours. Neighbours can only be in the
    previous, current or next level, so each step anti-joins just the last two levels and writes only new repositories.
    """
    levels = [checkpoint_and_count(seeds)]
    while levels[-1][1]:
        recent_levels = [
            broadcast_if_small(df, row_count) for df, row_count in levels[-2:]
        ]
        neighbours = propagate(network.by_repo.join(recent_levels[-1]))
        for visited in recent_levels:
            neighbours = neighbours.join(visited, "repo_id", "left_anti")
        levels.append(checkpoint_and_count(neighbours))
    return reduce(
        DataFrame.union,
        (df.withColumn("level", lit(level)) for level, (df, _) in enumerate(levels)),
    )


def collaboration_distance(
    repos: DataFrame, memberships: DataFrame, seed_count: int = SEED_REPO_COUNT
) -> DataFrame:
    """Return each repository's shortest distance in ``hops`` to any of the ``seed_count`` most starred repositories.

    ``flagship_id`` is the nearest seed, with ties broken by smallest ID.
    """
    repos = checkpoint(repos.selectExpr("id AS repo_id", "stars"))
    seeds = (
        repos.orderBy(desc("stars"), "repo_id")
        .limit(seed_count)
        .selectExpr("repo_id", "repo_id AS flagship_id")
    )
    min_id = F.min("flagship_id").alias("flagship_id")
    with network_of(shared_links(memberships)) as network:

        def propagate_nearest_seed(labelled_edges: DataFrame) -> DataFrame:
            return (
                network.by_person.join(labelled_edges.groupBy("person").agg(min_id))
                .groupBy("repo_id")
                .agg(min_id)
            )

        visited = _breadth_first_search(seeds, network, propagate_nearest_seed)
    return repos.join(visited, "repo_id", "left").selectExpr(
        "repo_id AS id", "level AS hops", "flagship_id"
    )


def propagate_categories(repos: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each uncategorised repository the most common category among its labelled neighbours.

    Each neighbour gets one vote per shared contributor. ``labelled_in`` is the iteration that assigned the label.
    """
    code = category_code(nullif("category", lit(OTHER_CATEGORY)))
    repos, repo_count = checkpoint_and_count(
        repos.select("id", code).toDF("repo_id", "code")
    )
    edges = skew_join(
        shared_links(memberships),
        repos,
        ["repo_id"],
        "left_semi",
        other_at_most=repo_count,
        like=memberships,
    )
    with network_of(edges) as network:

        def propagate_majority_label(labelled_edges: DataFrame) -> DataFrame:
            messages = network.by_person.join(
                labelled_edges.groupBy("person", "code").count()
            )
            votes = messages.groupBy("repo_id", "code").agg(
                F.sum("count").alias("votes")
            )
            return votes.groupBy("repo_id").agg(
                argmax_by("code", by="votes").alias("code")
            )

        visited = _breadth_first_search(
            repos.filter("code IS NOT NULL"), network, propagate_majority_label
        )
    category = coalesce(category_name(col("code")), lit(OTHER_CATEGORY))
    all_repos = repos.select("repo_id").join(visited, "repo_id", "left")
    return all_repos.select("repo_id", category, "level").toDF(
        "id", "category", "labelled_in"
    )
