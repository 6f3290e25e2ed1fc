"""Graph queries over the tables in a data directory. All queries exclude bot accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.analytics.topics import topic_pairs
from repotide.graph import related, similar, spreading, structure, themes
from repotide.operators.lineage import checkpoint_and_count
from repotide.plans.cleaning import (
    categorised_repos,
    clean_repos,
    commit_totals,
    memberships,
)
from repotide.sources.inputs import Inputs


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the repository-contributor graph."""
    return structure.repo_influence(
        commit_totals(Inputs(spark, data_dir).raw_contributors)
    )


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of repositories linked by shared contributors."""
    contributors = Inputs(spark, data_dir).raw_contributors
    return structure.repo_communities(
        memberships(contributors), contributors.select("repo_id").distinct()
    )


def contributor_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories in the graph's 3-core, where every vertex has a degree of at least three."""
    return structure.contributor_core(
        memberships(Inputs(spark, data_dir).raw_contributors)
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-contributor hops from each repository to the nearest of the ten most starred."""
    reader = Inputs(spark, data_dir)
    return spreading.collaboration_distance(
        clean_repos(reader.raw_repos), memberships(reader.raw_contributors)
    )


def propagate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate category labels to uncategorised repositories through shared contributors."""
    reader = Inputs(spark, data_dir)
    return spreading.propagate_categories(
        categorised_repos(reader.raw_repos), memberships(reader.raw_contributors)
    )


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for each repository by contributor overlap."""
    edges = memberships(Inputs(spark, data_dir).raw_contributors).distinct()
    return related.related_repos(*checkpoint_and_count(edges))


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-occurring topics to suggest new categories."""
    return themes.topic_communities(
        topic_pairs(clean_repos(Inputs(spark, data_dir).raw_repos))
    )


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five matches for each repository by topic similarity."""
    return similar.similar_repos(clean_repos(Inputs(spark, data_dir).raw_repos))
