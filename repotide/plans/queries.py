"""Cleaning, scoring and data quality queries over the tables in a data directory."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from repotide.domain import AS_OF
from repotide.operators.validation import schema_differences, constraint_report
from repotide.plans import cleaning, metrics, quality, scoring
from repotide.schemas import (
    PACKAGE_DOWNLOADS,
    RAW_CONTRIBUTORS,
    RAW_RELEASES,
    RAW_REPOS,
    REPO_SNAPSHOTS,
)
from repotide.sources.inputs import Inputs

log = logging.getLogger(__name__)


def clean_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's latest usable fetch, with forks excluded and nulls filled."""
    return cleaning.clean_repos(Inputs(spark, data_dir).raw_repos)


def repo_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's category and the topic it was derived from."""
    return cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos).select(
        "id", "matched_topic", "category"
    )


def contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contributors per repository, including untracked repositories."""
    return metrics.contributor_counts(Inputs(spark, data_dir).raw_contributors)


def release_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release count and latest release date per repository, including untracked repositories."""
    return metrics.release_info(Inputs(spark, data_dir).raw_releases)


def repo_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each repository's age, push and release recency, ratios, and contributor and release counts."""
    reader = Inputs(spark, data_dir)
    repos = cleaning.clean_repos(reader.raw_repos)
    return metrics.with_metrics(
        repos, reader.raw_contributors, reader.raw_releases, as_of
    ).select(
        "id",
        "repo_age_days",
        "days_since_push",
        "stars_per_day",
        "fork_to_star_ratio",
        "contributor_count",
        "release_count",
        "latest_release_date",
        "days_since_release",
    )


def momentum_ranks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each repository's exact global rank on the three ranked momentum metrics."""
    return scoring.momentum_ranks(
        metrics.with_activity(clean_repos(spark, data_dir), as_of)
    )


def score_repos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each repository's momentum score, maintenance score and category."""
    reader = Inputs(spark, data_dir)
    columns = (
        "id",
        "full_name",
        "stars",
        "momentum_score",
        "maintenance_score",
        "category",
    )
    return scoring.scored_repos(reader.raw_repos, reader.raw_releases, as_of, columns)


def score_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each repository's scores into the points earned and missed per term."""
    reader = Inputs(spark, data_dir)
    return scoring.score_breakdown(reader.raw_repos, reader.raw_releases, as_of)


def momentum_by_language(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute momentum within each language, so that a small ecosystem is not ranked against a large one."""
    return scoring.momentum_by_language(Inputs(spark, data_dir).raw_repos, as_of)


def weekly_momentum_change(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each repository's current momentum with its momentum seven days earlier."""
    return scoring.momentum_change(Inputs(spark, data_dir).raw_repos, as_of)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw repository rows are kept and how many are dropped for each reason."""
    return quality.cleaning_report(Inputs(spark, data_dir).raw_repos)


def refresh_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the repositories added, removed or changed by fetches within the lookback window."""
    return quality.refresh_changes(
        Inputs(spark, data_dir).raw_repos, as_of - timedelta(days=days), as_of
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contributor, release, snapshot and download rows that match no cleaned repository."""
    reader = Inputs(spark, data_dir)
    child_specs = (RAW_CONTRIBUTORS, RAW_RELEASES, REPO_SNAPSHOTS, PACKAGE_DOWNLOADS)
    return quality.orphan_report(
        reader.raw_repos,
        {spec.name: reader.read_or_empty(spec) for spec in child_specs},
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories that cannot be looked up by name because one with a smaller id shares it."""
    return quality.name_collisions(Inputs(spark, data_dir).raw_repos)


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null and unique key constraint violations in the raw and snapshot tables.

    Columns whose name or type differs from the declared schema are logged as warnings.
    """
    reader = Inputs(spark, data_dir)
    reports = []
    for spec in (RAW_REPOS, RAW_CONTRIBUTORS, RAW_RELEASES, REPO_SNAPSHOTS):
        if reader.has(spec):
            for difference in schema_differences(reader.read_as_written(spec), spec):
                log.warning(difference)
        else:
            log.warning("%s is missing and counts as empty", spec.name)
        reports.append(constraint_report(reader.read_or_empty(spec), spec))
    return reduce(DataFrame.union, reports)
