"""Per-repository metrics that do not depend on other repositories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from repotide.functions import scores
from repotide.functions.times import whole_days_since
from repotide.plans.cleaning import current_releases


def with_activity(repos: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``repo_age_days``, ``days_since_push``, ``stars_per_day`` and ``fork_to_star_ratio`` to cleaned rows."""
    age = scores.age_days(as_of)
    return repos.withColumns(
        {
            "repo_age_days": age,
            "days_since_push": scores.days_since_push(as_of),
            "stars_per_day": col("stars") / age,
            "fork_to_star_ratio": scores.fork_to_star_ratio(),
        }
    )


def contributor_counts(raw_contributors: DataFrame) -> DataFrame:
    """Count distinct contributors, including bots, for each repository that has any."""
    return (
        raw_contributors.groupBy("repo_id")
        .agg(count_distinct("login").cast("int").alias("contributor_count"))
        .withColumnRenamed("repo_id", "id")
    )


def release_info(raw_releases: DataFrame) -> DataFrame:
    """Return the release count and latest date for each repository with releases, including drafts and pre-releases."""
    return (
        current_releases(raw_releases)
        .groupBy("repo_id")
        .agg(
            count("*").cast("int").alias("release_count"),
            F.max("published_at").alias("latest_release_date"),
        )
        .withColumnRenamed("repo_id", "id")
    )


def with_contributors(repos: DataFrame, raw_contributors: DataFrame) -> DataFrame:
    """Add ``contributor_count``, aggregating before the join so that large projects do not skew it."""
    return repos.join(contributor_counts(raw_contributors), "id", "left").fillna(
        {"contributor_count": 0}
    )


def with_releases(
    repos: DataFrame, raw_releases: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``release_count``, ``latest_release_date`` and ``days_since_release``; the last two may be null."""
    return (
        repos.join(release_info(raw_releases), "id", "left")
        .fillna({"release_count": 0})
        .withColumn(
            "days_since_release", whole_days_since("latest_release_date", as_of)
        )
    )


def with_metrics(
    repos: DataFrame,
    raw_contributors: DataFrame,
    raw_releases: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Add the activity, contributor and release metrics to cleaned rows."""
    return with_releases(
        with_contributors(with_activity(repos, as_of), raw_contributors),
        raw_releases,
        as_of,
    )
