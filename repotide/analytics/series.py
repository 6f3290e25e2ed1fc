"""Time series helpers for the daily snapshot history.

The history has at most one row per repository and day. The date range therefore bounds a repository's row count,
regardless of its popularity, so windows partitioned by repository are safe from skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)


def repo_date_window() -> WindowSpec:
    """Return a window partitioned by repository and ordered by date. Range frames count calendar days, not rows."""
    return Window.partitionBy("repo_id").orderBy(unix_date("snapshot_date"))


def lag_days(column: str, days: int) -> Column:
    """Return the repository's value exactly ``days`` calendar days earlier, or null if that day has no row."""
    return F.max(column).over(repo_date_window().rangeBetween(-days, -days))


def delta_from_previous(column: str) -> Column:
    """Return the change in ``column`` since the repository's previous row, regardless of the gap in days."""
    return col(column).cast("bigint") - lag(column).over(repo_date_window())


def previous_week_value(column: str, group_key: str) -> Column:
    """Return the value for the calendar week before ``week_start``, or null if that week has no row."""
    return F.max(column).over(
        Window.partitionBy(group_key)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )


def filter_observed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null star count."""
    return snapshots.filter("stars IS NOT NULL")


def daily_gains(snapshots: DataFrame) -> DataFrame:
    """Return observed snapshots with the star ``gain`` since the previous observation and its daily ``rate``."""
    days = datediff("snapshot_date", lag("snapshot_date").over(repo_date_window()))
    return filter_observed_snapshots(snapshots).withColumns(
        {
            "gain": delta_from_previous("stars"),
            "rate": delta_from_previous("stars") / days,
        }
    )


def forward_fill_stars(
    snapshots: DataFrame, max_stale_days: int | None = None
) -> DataFrame:
    """Forward-fill stars until the next observation, recording each value's age in ``days_stale``.

    ``max_stale_days`` limits the fill and also extends it past the last observation. If omitted, each series ends
    at its last observation.
    """
    gap = datediff(lead("snapshot_date").over(repo_date_window()), "snapshot_date") - 1
    fill_days = (
        coalesce(gap, lit(0))
        if max_stale_days is None
        else least(gap, lit(max_stale_days))
    )
    return (
        filter_observed_snapshots(snapshots)
        .withColumn("reach", fill_days)
        .withColumn("days_stale", explode(sequence(lit(0), "reach")))
        .selectExpr(
            "repo_id",
            "snapshot_date + days_stale AS snapshot_date",
            "stars",
            "days_stale",
        )
    )
