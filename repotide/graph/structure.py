"""Graph metrics for the contributor network: PageRank, connected components and k-core."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
)

from repotide.graph.network import (
    network_of,
    assign_person_ids,
    repo_id_ranges,
    shared_links,
)
from repotide.operators.components import connected_components
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count

DAMPING = 0.85
CORE_DEGREE = 3

# Each iteration runs two PageRank steps: repositories to contributors, then contributors to repositories.
PAGERANK_ITERATIONS = 10
_ITERATIONS_PER_CHECKPOINT = 2


def repo_influence(
    commits: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each repository's PageRank over a fixed number of iterations, weighting edges by contributions.

    Ranks are scaled so that the mean over all nodes is 1. The graph is bipartite: repository ranks depend only on the
    previous step's contributor ranks and vice versa, so each step only needs to update one side.
    """
    damped_rank_sum = DAMPING * F.sum(col("per_commit") * col("weight"))
    total_weight = F.sum("weight")

    def aggregate_ranks(
        messages: DataFrame, node_col: str, node_count: Column | int
    ) -> DataFrame:
        return messages.groupBy(node_col).agg(
            (((1 - DAMPING) * node_count + damped_rank_sum) / total_weight).alias(
                "per_commit"
            )
        )

    with network_of(_aggregate_weighted_links(commits)) as network:
        repo_totals = network.links.groupBy("repo_id").agg(
            total_weight.alias("total"), F.sum("people").alias("people")
        )
        repo_ranks = repo_totals.selectExpr("repo_id", "1 / total AS per_commit")
        for remaining in reversed(range(iterations)):
            contributor_ranks = aggregate_ranks(
                network.by_repo.join(repo_ranks), "person", F.max("people")
            )
            repo_ranks = aggregate_ranks(
                network.by_person.join(contributor_ranks), "repo_id", 1
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                repo_ranks = checkpoint(repo_ranks)
    return repo_ranks.join(repo_totals, "repo_id").selectExpr(
        "repo_id", "per_commit * total AS influence", "people"
    )


def _aggregate_weighted_links(commits: DataFrame) -> DataFrame:
    """Build the edge list, with each edge's ``weight`` and the number of contributors it represents (``people``).

    Single-repository contributors only pass rank back to that repository, so they are merged into one node per
    repository.
    """
    commits, row_count = checkpoint_and_count(commits)
    return (
        skew_join(
            commits, assign_person_ids(commits), ["login"], "left", at_most=row_count
        )
        .groupBy("repo_id", "person")
        .agg(F.sum("contributions").alias("weight"), count("*").alias("people"))
        .withColumn("person", coalesce("person", -1 - monotonically_increasing_id()))
    )


def repo_communities(members: DataFrame, repo_ids: DataFrame) -> DataFrame:
    """Group ``repo_ids`` into components connected by shared contributors, each labelled with its smallest id.

    A contributor's repositories are linked only to their first repository rather than pairwise, and the contributor
    is counted under that repository.
    """
    contributor_ranges = checkpoint(repo_id_ranges(members))
    edges = skew_join(
        members, contributor_ranges.filter("first_repo < last_repo"), ["login"]
    )
    components = connected_components(edges.select("repo_id", "first_repo")).toDF(
        "repo_id", "component"
    )
    labelled_repos, repo_count = checkpoint_and_count(
        repo_ids.join(components, "repo_id", "left")
        .join(
            contributor_ranges.groupBy(col("first_repo").alias("repo_id")).count(),
            "repo_id",
            "left",
        )
        .selectExpr(
            "repo_id",
            "coalesce(component, repo_id) AS component",
            "coalesce(count, 0) AS people",
        )
    )
    communities = labelled_repos.groupBy("component").agg(
        F.min("repo_id").alias("community_id"),
        count("*").alias("community_repos"),
        F.sum("people").alias("community_people"),
    )
    assignments = skew_join(
        labelled_repos,
        communities,
        ["component"],
        at_most=repo_count,
        other_at_most=repo_count,
    )
    return assignments.drop("component", "people")


def contributor_core(members: DataFrame, min_degree: int = CORE_DEGREE) -> DataFrame:
    """Return the k-core's repositories by alternately pruning contributors and repositories below ``min_degree``."""
    core_edges, edge_count = checkpoint_and_count(shared_links(members))
    for step, node_col in enumerate(cycle(("person", "repo_id"))):
        low_degree_nodes, low_degree_count = checkpoint_and_count(
            core_edges.groupBy(node_col)
            .count()
            .filter(col("count") < min_degree)
            .select(node_col)
        )
        if low_degree_count:
            remaining_edges = skew_join(
                core_edges,
                low_degree_nodes,
                [node_col],
                "left_anti",
                at_most=edge_count,
                other_at_most=low_degree_count,
            )
            core_edges, edge_count = checkpoint_and_count(remaining_edges)
        elif step:
            break
    contributor_counts = members.groupBy("repo_id").agg(
        count_distinct("login").alias("all_people")
    )
    return (
        core_edges.groupBy("repo_id")
        .agg(count("*").alias("core_people"))
        .join(contributor_counts, "repo_id")
    )
