"""Trends in the daily star history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, row_number, when

from repotide.analytics.series import (
    repo_date_window,
    forward_fill_stars,
    lag_days,
    filter_observed_snapshots,
    delta_from_previous,
    previous_week_value,
)
from repotide.functions.times import week_start
from repotide.functions.topics import category_code, category_name
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count
from repotide.operators.ordering import top_per_group

# A day is hot if its star gain reaches both this minimum and this multiple of the previous week's daily average.
HOT_DAY_GAIN = 20
HOT_DAY_MULTIPLE = 3

LEADERBOARD_SIZE = 10


def weekly_star_growth(snapshots: DataFrame) -> DataFrame:
    """Compute the week-over-week star gain and growth rate for each daily snapshot."""
    return (
        snapshots.select(
            "repo_id",
            "snapshot_date",
            "stars",
            lag_days("stars", 7).alias("stars_week_ago"),
        )
        .selectExpr("*", "bigint(stars) - stars_week_ago AS star_gain")
        .selectExpr(
            "*",
            "if(stars_week_ago > 0, star_gain / stars_week_ago, NULL) AS growth_rate",
        )
    )


def fill_gaps(snapshots: DataFrame) -> DataFrame:
    """Forward-fill missing days between each repository's first and last observation and add a 7-day average gain."""
    weekly_gain = col("stars").cast("bigint") - lag("stars", 7).over(repo_date_window())
    filled = forward_fill_stars(snapshots).withColumn("avg_gain_7d", weekly_gain / 7)
    return filled.withColumnRenamed("snapshot_date", "series_date")


def hot_streaks(snapshots: DataFrame) -> DataFrame:
    """Return one row per repository and streak of consecutive hot days."""
    prev_day_stars = lag_days("stars", 1).cast("bigint")
    gain = col("gain")
    hot_days = (
        filter_observed_snapshots(snapshots)
        .withColumns(
            {
                "gain": col("stars") - prev_day_stars,
                "week_gain": prev_day_stars - lag_days("stars", 8),
            }
        )
        .filter(
            (gain >= HOT_DAY_GAIN) & (7 * gain >= HOT_DAY_MULTIPLE * col("week_gain"))
        )
    )
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the grouping key.
    return (
        hot_days.withColumn(
            "run", col("snapshot_date") - row_number().over(repo_date_window())
        )
        .groupBy("repo_id", "run")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").cast("int").alias("hot_days"),
            F.sum(gain).alias("stars_gained"),
            F.max(gain).alias("peak_gain"),
        )
        .drop("run")
    )


def category_weekly_trend(snapshots: DataFrame, repos: DataFrame) -> DataFrame:
    """Compute each category's weekly star gain, share of the weekly total and week-over-week change."""
    gain = col("stars_gained")
    week_total = F.sum("stars_gained").over(Window.partitionBy("week_start"))
    return (
        filter_observed_snapshots(snapshots)
        .withColumn("gain", delta_from_previous("stars"))
        .filter("gain IS NOT NULL")
        .groupBy("repo_id", week_start("snapshot_date"))
        .agg(F.sum("gain").alias("gain"))
        .join(repos.selectExpr("id AS repo_id", "category"), "repo_id")
        .groupBy("category", "week_start")
        .agg(count("*").alias("repos"), F.sum("gain").alias("stars_gained"))
        .withColumn("week_share", when(week_total > 0, gain / week_total))
        .withColumn(
            "gain_change", gain - previous_week_value("stars_gained", "category")
        )
    )


def leaderboard_moves(snapshots: DataFrame, repos: DataFrame) -> DataFrame:
    """Return each category's daily top ten, with each entry's rank in the whole category one week earlier.

    To avoid ranking the full history, an entry's previous rank is computed by counting the rows ranked at or above it
    on that date. Those rows are counted within their existing partitions.
    """
    group_keys = ["snapshot_date", "code"]
    daily_stars, n_snapshots = checkpoint_and_count(
        filter_observed_snapshots(snapshots)
        .select(
            "repo_id",
            "snapshot_date",
            "stars",
            lag_days("stars", 7).alias("stars_then"),
        )
        .join(
            repos.select(
                col("id").alias("repo_id"), category_code(col("category")).alias("code")
            ),
            "repo_id",
        )
    )
    leaders, n_leaders = checkpoint_and_count(
        top_per_group(
            daily_stars, group_keys, [desc("stars"), "repo_id"], LEADERBOARD_SIZE
        )
    )
    prev_week = daily_stars.selectExpr(
        "snapshot_date + 7 AS snapshot_date", "code", "repo_id AS rival", "stars AS had"
    )
    prev_ranks = (
        skew_join(
            prev_week, leaders, group_keys, at_most=n_snapshots, other_at_most=n_leaders
        )
        .filter("had > stars_then OR (had = stars_then AND rival <= repo_id)")
        .groupBy("snapshot_date", "repo_id")
        .agg(count("*").alias("position_week_ago"))
    )
    return leaders.join(prev_ranks, ["snapshot_date", "repo_id"], "left").select(
        "snapshot_date",
        category_name(col("code")).alias("category"),
        "position",
        "repo_id",
        "stars",
        "position_week_ago",
        (col("position_week_ago") - col("position")).alias("places_gained"),
    )
