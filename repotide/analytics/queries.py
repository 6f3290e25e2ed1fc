"""Trend, contributor, topic and ecosystem queries over the tables in a data directory.

When ``store_dir`` is given, tables that jobs have written there take precedence over the landing tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.analytics import (
    changes,
    downloads,
    ecosystem,
    estimates,
    history,
    people,
    releases,
    topics,
)
from repotide.domain import AS_OF
from repotide.plans import cleaning, metrics, scoring
from repotide.sources.inputs import Inputs
from repotide.sources.tracked import StoreOverlayReader


def weekly_star_growth(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute week-over-week star growth for each repository and day."""
    return history.weekly_star_growth(
        StoreOverlayReader(spark, data_dir, store_dir).repo_snapshots
    )


def fill_snapshot_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Forward-fill the star history into a continuous daily series with a 7-day average gain, for charts."""
    return history.fill_gaps(
        StoreOverlayReader(spark, data_dir, store_dir).repo_snapshots
    )


def category_weekly_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each category's weekly star gain and share of the weekly total."""
    reader = StoreOverlayReader(spark, data_dir, store_dir)
    return history.category_weekly_trend(
        reader.repo_snapshots, cleaning.categorised_repos(reader.raw_repos)
    )


def leaderboard_moves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each category's daily top ten by stars, with week-over-week rank changes."""
    reader = StoreOverlayReader(spark, data_dir, store_dir)
    return history.leaderboard_moves(
        reader.repo_snapshots, cleaning.categorised_repos(reader.raw_repos)
    )


def repo_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each repository's name, license and archived flag."""
    return changes.change_history(Inputs(spark, data_dir).raw_repos)


def category_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories that changed category through topic edits, to distinguish relabelling from growth."""
    return changes.category_migrations(Inputs(spark, data_dir).raw_repos)


def release_cadence(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each repository's release cadence and flag whether its next release is overdue."""
    return releases.release_cadence(
        cleaning.current_releases(
            StoreOverlayReader(spark, data_dir, store_dir).raw_releases
        ),
        as_of,
    )


def release_star_lift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the stars gained in the week after each release with the week before it."""
    reader = StoreOverlayReader(spark, data_dir, store_dir)
    return releases.release_star_lift(
        cleaning.current_releases(reader.raw_releases), reader.repo_snapshots
    )


def download_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly package downloads per repository, with week-over-week growth."""
    return downloads.download_trends(
        cleaning.current_downloads(Inputs(spark, data_dir).package_downloads)
    )


def downloads_vs_stars(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each repository's star and download percentiles, to distinguish popularity from usage."""
    reader = Inputs(spark, data_dir)
    daily_downloads = cleaning.current_downloads(reader.package_downloads)
    return downloads.downloads_vs_stars(
        daily_downloads, cleaning.clean_repos(reader.raw_repos), as_of
    )


def contributor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contributor by their repositories' stars, weighted by their share of contributions."""
    reader = Inputs(spark, data_dir)
    commits = cleaning.commit_totals(reader.raw_contributors)
    return people.contributor_scores(commits, cleaning.clean_repos(reader.raw_repos))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's bus factor: the fewest contributors covering half its commits."""
    return people.contributor_concentration(
        cleaning.commit_totals(Inputs(spark, data_dir).raw_contributors)
    )


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contributors still committing to each repository, as opposed to all-time contributors."""
    return people.contributor_activity(
        cleaning.exclude_bots(Inputs(spark, data_dir).raw_contributors)
    )


def owner_portfolios(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate repositories by owner: counts, stars, top repository, mean scores and distinct contributors."""
    reader = Inputs(spark, data_dir)
    scored = scoring.scored_repos(
        reader.raw_repos, reader.raw_releases, as_of, people.PORTFOLIO_COLUMNS
    )
    return people.owner_portfolios(
        scored, cleaning.memberships(reader.raw_contributors)
    )


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring topic pairs and their lift over the frequency expected by chance."""
    return topics.topic_pairs(cleaning.clean_repos(Inputs(spark, data_dir).raw_repos))


def unmapped_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unmapped topics of uncategorised repositories and suggest a category for each."""
    return topics.unmapped_topics(
        cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos)
    )


def ecosystem_growth(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count new and still-active repositories by category and creation month."""
    return ecosystem.ecosystem_growth(
        cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos), as_of
    )


def health_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate size and health metrics by category, language and license, with all subtotals."""
    reader = Inputs(spark, data_dir)
    scored = scoring.scored_repos(
        reader.raw_repos, reader.raw_releases, as_of, ecosystem.ROLLUP_COLUMNS
    )
    return ecosystem.health_rollup(scored)


def neglected_repos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return repositories that are among the most starred in their category but poorly maintained."""
    reader = Inputs(spark, data_dir)
    repos = metrics.with_activity(cleaning.categorised_repos(reader.raw_repos), as_of)
    return ecosystem.neglected_repos(
        scoring.with_maintenance(repos, reader.raw_releases, as_of)
    )


def approx_momentum(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate momentum from approximate ranks, for frequent refreshes of a very large table."""
    repos = cleaning.clean_repos(Inputs(spark, data_dir).raw_repos)
    return estimates.approx_momentum(metrics.with_activity(repos, as_of))


def approx_contributor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct contributors in each category and in the union of each pair of categories."""
    reader = Inputs(spark, data_dir)
    memberships = cleaning.memberships(reader.raw_contributors)
    return estimates.contributor_reach(
        memberships, cleaning.categorised_repos(reader.raw_repos)
    )


def approx_star_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of stars per category and overall, to benchmark repositories."""
    return estimates.star_percentiles(
        cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos)
    )


def approx_frequent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent topics with approximate repository counts."""
    return estimates.frequent_topics(
        cleaning.clean_repos(Inputs(spark, data_dir).raw_repos)
    )
