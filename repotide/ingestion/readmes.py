"""Decode landed READMEs and choose between downloaded and cached content."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from repotide.domain import README_CACHE_HOURS, README_LENGTH
from repotide.functions.text import decode_base64, is_base64, remove_whitespace
from repotide.functions.times import time_literal
from repotide.operators.latest import latest


def decoded(payloads: DataFrame) -> DataFrame:
    """Replace each response's base64 ``content`` with an ``outcome`` and ``readme_content`` (empty on failure)."""
    content = col("content")
    outcome = (
        when(col("status") != 200, "http_error")
        .when(is_base64(content), "ok")
        .otherwise("bad_content")
    )
    decoded_text = substring(decode_base64(content), 1, README_LENGTH)
    return (
        payloads.withColumn("content", remove_whitespace(content))
        .withColumn("outcome", outcome)
        .withColumn(
            "readme_content", when(col("outcome") == "ok", decoded_text).otherwise("")
        )
        .drop("content")
    )


def latest_downloads(payloads: DataFrame) -> DataFrame:
    """Return the latest response per repository ``id``, successful or not. Its text is shuffled only if it is used."""
    return latest(
        decoded(payloads), ["repo_id"], ["fetched_at", "response_id"]
    ).withColumnRenamed("repo_id", "id")


def fresh_readmes(raw_repos: DataFrame, as_of: datetime) -> DataFrame:
    """Return the README from each repository's latest fetch if it is within the cache TTL.

    Empty text from a failed download also counts as a cache hit. The TTL applies to the stored row's ``fetched_at``,
    which every ingest resets, so a repository that is always re-ingested before it expires keeps its first README.
    """
    # Filter first to avoid reading old rows: if a repository has any recent fetch, its latest is among them.
    recent_fetches = raw_repos.filter(
        col("fetched_at") >= time_literal(as_of - timedelta(hours=README_CACHE_HOURS))
    )
    return (
        latest(recent_fetches, ["id"])
        .filter("readme_content IS NOT NULL")
        .select("id", "readme_content")
    )


def attach_readmes(
    repos: DataFrame, raw_repos: DataFrame, payloads: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``readme_content`` and its ``source``: the cache if fresh, else the latest download, else an empty string."""
    cached = fresh_readmes(raw_repos, as_of).selectExpr(
        "id", "readme_content AS cached", "true AS is_cached"
    )
    downloaded = latest_downloads(payloads).selectExpr(
        "id", "readme_content AS downloaded", "true AS is_fetched"
    )
    source = (
        when(col("is_cached"), "cache")
        .when(col("is_fetched"), "fetched")
        .otherwise("missing")
    )
    return (
        repos.join(cached, "id", "left")
        .join(downloaded, "id", "left")
        .withColumns(
            {
                "source": source,
                "readme_content": coalesce("cached", "downloaded", lit("")),
            }
        )
        .drop("cached", "is_cached", "downloaded", "is_fetched")
    )


def download_queue(
    repos: DataFrame, raw_repos: DataFrame, payloads: DataFrame, as_of: datetime
) -> DataFrame:
    """Return repositories without a fresh README whose download was never attempted or should be retried.

    A 404 means that there is no README, so it is not retried.
    """
    latest_attempts = latest_downloads(payloads).selectExpr(
        "id",
        "outcome AS reason",
        "status AS last_status",
        "fetched_at AS last_tried_at",
    )
    return (
        repos.select("id", "full_name", "stars")
        .join(fresh_readmes(raw_repos, as_of), "id", "left_anti")
        .join(latest_attempts, "id", "left")
        .fillna({"reason": "never_tried"})
        .filter("reason != 'ok' AND last_status IS DISTINCT FROM 404")
    )
