"""Data quality reports on the raw tables: dropped rows, changes between refreshes and orphaned records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from repotide.functions.times import time_literal
from repotide.operators.ordering import with_ranks
from repotide.plans.cleaning import USABLE_FETCH, clean_repos

# Why a fetch is unusable; the first reason that applies is reported.
_DROP_REASONS = {
    "fork": "is_fork",
    "fork_unknown": "is_fork IS NULL",
    "no_full_name": "full_name IS NULL",
    "no_created_at": "created_at IS NULL",
}
_WATCHED_COLUMNS = (
    "forks",
    "full_name",
    "is_archived",
    "license",
    "open_issues",
    "stars",
    "topics",
)


def _outcomes_by_repo(raw_repos: DataFrame) -> DataFrame:
    """Return one row per repository id, with a row count column for each cleaning outcome."""
    reason = coalesce(
        *(when(expr(condition), name) for name, condition in _DROP_REASONS.items()),
        lit("usable"),
    )
    fetch_counts_df = raw_repos.groupBy(
        "id", "fetched_at", reason.alias("reason")
    ).count()

    def count_rows(reason_name: str) -> Column:
        return F.sum(when(col("reason") == reason_name, col("count")).otherwise(0))

    latest_count = coalesce(
        max_by("count", when(col("reason") == "usable", col("fetched_at"))), lit(0)
    )
    return fetch_counts_df.groupBy("id").agg(
        *(count_rows(name).alias(name) for name in _DROP_REASONS),
        least(latest_count, lit(1)).alias("kept"),
        greatest(latest_count - 1, lit(0)).alias("repeated"),
        (count_rows("usable") - latest_count).alias("superseded"),
    )


def cleaning_report(raw_repos: DataFrame) -> DataFrame:
    """Count the rows, affected repositories and entirely dropped repositories for each cleaning outcome."""
    outcomes_df = _outcomes_by_repo(raw_repos).drop("id")
    is_repo_dropped = col("kept") == 0

    def build_report_row(outcome: str) -> Column:
        has_outcome = col(outcome) > 0
        row_count = coalesce(F.sum(outcome), lit(0))
        return struct(
            lit(outcome),
            row_count,
            count_if(has_outcome),
            count_if(has_outcome & is_repo_dropped),
        )

    report_rows = inline(array(*map(build_report_row, outcomes_df.columns)))
    return outcomes_df.agg(report_rows).toDF(
        "outcome", "row_count", "repos", "lost_repos"
    )


def refresh_changes(
    raw_repos: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the repositories added, removed or changed between two timestamps, with the columns that changed.

    A repository is present if its latest fetch as of the timestamp is usable. One aggregation computes both states.
    """
    state = when(expr(USABLE_FETCH), struct(*_WATCHED_COLUMNS))
    fetched_at = col("fetched_at")
    old_state = col("was")
    new_state = col("became")

    def get_state_as_of(cutoff: datetime) -> Column:
        return max_by(state, when(fetched_at <= time_literal(cutoff), fetched_at))

    changed_cols = [
        when(~old_state[name].eqNullSafe(new_state[name]), name)
        for name in _WATCHED_COLUMNS
    ]
    change_type = (
        when(old_state.isNull(), "added")
        .when(new_state.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        raw_repos.groupBy("id")
        .agg(
            get_state_as_of(start_time).alias("was"),
            get_state_as_of(end_time).alias("became"),
        )
        .filter(~old_state.eqNullSafe(new_state))
        .select(
            "id",
            change_type.alias("change"),
            array_compact(
                when(change_type == "changed", array(*changed_cols)).otherwise(array())
            ).alias("changed_columns"),
            old_state.stars.alias("stars_before"),
            new_state.stars.alias("stars_after"),
        )
    )


def orphan_report(raw_repos: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the referential integrity of each table's ``repo_id``: matched, dropped by cleaning, unknown or null."""
    repo_id_dfs = [
        df.select(lit(name).alias("table_name"), "repo_id")
        for name, df in tables.items()
    ]
    repos = raw_repos.groupBy(col("id").alias("repo_id")).agg(
        count_if(expr(USABLE_FETCH)).alias("usable")
    )
    match_status = (
        when(isnull("repo_id"), "no_id")
        .when(isnull("usable"), "unknown")
        .when(col("usable") > 0, "matched")
        .otherwise("dropped")
    )
    return (
        reduce(DataFrame.union, repo_id_dfs)
        .groupBy("table_name", "repo_id")
        .count()
        .join(repos, "repo_id", "left")
        .groupBy("table_name", match_status.alias("link"))
        .agg(F.sum("count").alias("row_count"), count("repo_id").alias("repos"))
        .selectExpr(
            "*",
            "row_count / sum(row_count) OVER (PARTITION BY table_name) AS row_share",
        )
    )


def name_collisions(raw_repos: DataFrame) -> DataFrame:
    """Return the repositories that a lookup by name cannot find because one with a smaller id has the same name."""
    repos = clean_repos(raw_repos).select("full_name", "id", "stars", "fetched_at")
    return with_ranks(
        repos, {"position": ["id"]}, within=["full_name"], size="namesakes"
    ).filter("position > 1")
