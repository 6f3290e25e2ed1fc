"""Filter and deduplicate the raw logs into the latest valid records used by all downstream transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from repotide.domain import BOT_SUFFIX
from repotide.functions.topics import category, matched_topic
from repotide.operators.latest import latest
from repotide.schemas import (
    COUNT_COLUMNS,
    PACKAGE_DOWNLOADS,
    RAW_CONTRIBUTORS,
    RAW_RELEASES,
    RAW_REPOS,
    REPO_SNAPSHOTS,
)

# A fetch is usable if it is known not to be a fork and has the fields required for scoring.
USABLE_FETCH = "is_fork = false AND id IS NOT NULL AND full_name IS NOT NULL AND created_at IS NOT NULL"

_NULL_DEFAULTS = {
    **dict.fromkeys(COUNT_COLUMNS, 0),
    "description": "",
    "readme_content": "",
}


def usable_fetches(raw_repos: DataFrame) -> DataFrame:
    """Filter to usable fetches and fill null counts with 0, null text with ``''`` and null topics with ``[]``."""
    return (
        raw_repos.filter(USABLE_FETCH)
        .fillna(_NULL_DEFAULTS)
        .withColumn("topics", coalesce("topics", array()))
    )


def clean_repos(raw_repos: DataFrame) -> DataFrame:
    """Return each repository's latest usable fetch, falling back to an older one if the newest is unusable."""
    return latest(usable_fetches(raw_repos), RAW_REPOS.key)


def categorised_repos(raw_repos: DataFrame) -> DataFrame:
    """Return the cleaned repositories with their ``category`` and the ``matched_topic`` it was derived from.

    Topics are matched before deduplication, so the topic arrays are only shuffled by queries that use them.
    """
    matched_df = clean_repos(raw_repos.withColumn("matched_topic", matched_topic()))
    return matched_df.withColumn("category", category(col("matched_topic")))


def dated_counters(raw_repos: DataFrame) -> DataFrame:
    """Project every usable fetch to the daily snapshot schema, keeping ``fetched_at``."""
    return usable_fetches(raw_repos).selectExpr(
        "id AS repo_id",
        "date(fetched_at) AS snapshot_date",
        "stars",
        "forks",
        "open_issues",
        "fetched_at",
    )


def daily_counters(raw_repos: DataFrame) -> DataFrame:
    """Return the counters from the latest usable fetch per repository and day."""
    return latest(dated_counters(raw_repos), REPO_SNAPSHOTS.key)


def current_repos(raw_repos: DataFrame) -> DataFrame:
    """Return each repository's latest raw fetch, including forks and incomplete rows."""
    return latest(raw_repos, RAW_REPOS.key)


def current_contributors(raw_contributors: DataFrame) -> DataFrame:
    """Return the latest contribution total per repository and account."""
    return latest(raw_contributors, RAW_CONTRIBUTORS.key)


def current_releases(raw_releases: DataFrame) -> DataFrame:
    """Return the latest record for each release."""
    return latest(raw_releases, RAW_RELEASES.key)


def current_downloads(package_downloads: DataFrame) -> DataFrame:
    """Select the latest report per package and day, then drop those with a null ``repo_id`` or ``downloads``."""
    return latest(package_downloads, PACKAGE_DOWNLOADS.key, ["reported_at"]).dropna(
        subset=["repo_id", "downloads"]
    )


def exclude_bots(raw_contributors: DataFrame) -> DataFrame:
    """Filter bot accounts out of the contributor fetches."""
    return raw_contributors.filter(~col("login").endswith(BOT_SUFFIX))


def memberships(raw_contributors: DataFrame) -> DataFrame:
    """Return the ``repo_id`` and ``login`` of non-bot contributors, one row per fetch and not deduplicated."""
    return exclude_bots(raw_contributors).select("repo_id", "login")


def commit_totals(raw_contributors: DataFrame) -> DataFrame:
    """Return the latest ``contributions`` total per repository and non-bot account, if that total is positive."""
    return (
        current_contributors(exclude_bots(raw_contributors))
        .filter("contributions > 0")
        .drop("fetched_at")
    )
