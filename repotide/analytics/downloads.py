"""Package download metrics, for comparing actual usage with popularity as measured by stars."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr

from repotide.analytics.series import previous_week_value
from repotide.functions.times import utc_date, week_start
from repotide.operators.distributions import with_rank_counts

USAGE_DAYS = 28


def download_trends(downloads: DataFrame) -> DataFrame:
    """Compute weekly downloads per repository across all its packages, with week-over-week growth.

    Reported weekdays are stored as a 7-bit mask, so distinct package and day counts need only two plain aggregations.
    """
    weekday_bit = expr("shiftleft(1, weekday(download_date))")
    return (
        downloads.groupBy("repo_id", "package", week_start("download_date"))
        .agg(
            F.sum("downloads").alias("downloads"), bit_or(weekday_bit).alias("weekdays")
        )
        .groupBy("repo_id", "week_start")
        .agg(
            F.sum("downloads").alias("downloads"),
            count("*").alias("packages"),
            bit_count(bit_or("weekdays")).alias("days_reported"),
        )
        .withColumn("previous_downloads", previous_week_value("downloads", "repo_id"))
        .selectExpr(
            "*",
            "if(previous_downloads > 0, downloads / previous_downloads - 1, NULL) AS growth_rate",
        )
    )


def downloads_vs_stars(
    downloads: DataFrame, repos: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare each repository's star percentile with its download percentile over the last 28 full days."""
    start_date, end_date = (
        utc_date(as_of) - timedelta(days=days) for days in (USAGE_DAYS, 1)
    )
    totals = (
        downloads.filter(col("download_date").between(start_date, end_date))
        .groupBy(col("repo_id").alias("id"))
        .agg(F.sum("downloads").alias("downloads"))
    )
    repo_usage = repos.select("id", "stars").join(totals, "id")
    percentiles = with_rank_counts(repo_usage, ["stars", "downloads"]).selectExpr(
        *repo_usage.columns,
        "(stars_below + stars_equal / 2) / population AS star_percentile",
        "(downloads_below + downloads_equal / 2) / population AS download_percentile",
    )
    return percentiles.selectExpr(
        "*", "download_percentile - star_percentile AS usage_gap"
    )
