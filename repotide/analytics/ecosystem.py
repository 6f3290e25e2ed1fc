"""Ecosystem growth and health metrics by category."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from repotide import settings
from repotide.functions.scores import language_key
from repotide.functions.times import time_literal
from repotide.operators.distributions import with_rank_counts

ACTIVE_DAYS = 90

# A repository is neglected if it is in the top 10% of its category by stars and its maintenance score is below this.
NEGLECTED_SCORE_THRESHOLD = 0.3

ROLLUP_COLUMNS = (
    "category",
    "language",
    "license",
    "stars",
    "days_since_push",
    "momentum_score",
    "maintenance_score",
)


def ecosystem_growth(repos: DataFrame, as_of: datetime) -> DataFrame:
    """Count new, cumulative and still-active repositories by category and creation month."""
    now = time_literal(as_of)
    month_window = Window.partitionBy("category").orderBy("month")
    has_recent_push = col("pushed_at") > time_literal(
        as_of - timedelta(days=ACTIVE_DAYS)
    )
    is_active = has_recent_push & expr("is_archived IS NOT TRUE")
    end_month_exclusive = add_months(trunc(to_date(now), "month"), 1)
    cohorts = (
        repos.filter(col("created_at") <= now)
        .groupBy("category", trunc(to_date("created_at"), "month").alias("month"))
        .agg(count("*").alias("created"), count_if(is_active).alias("active"))
        .withColumn("total_repos", F.sum("created").over(month_window))
        .withColumn(
            "next_month",
            coalesce(lead("month").over(month_window), end_month_exclusive),
        )
    )
    # Explode each cohort to fill in the following months that have no new repositories.
    gap_months = expr(
        "12 * (year(next_month) - year(month)) + month(next_month) - month(month) - 1"
    )
    return cohorts.withColumn(
        "later", explode(sequence(lit(0), gap_months))
    ).selectExpr(
        "category",
        "add_months(month, later) AS month_start",
        "if(later = 0, created, 0) AS new_repos",
        "total_repos",
        "if(later = 0, active, 0) AS still_active",
    )


def health_rollup(scored: DataFrame) -> DataFrame:
    """Aggregate size and health metrics over a cube of category, language and license; null marks a subtotal.

    Rows are pre-aggregated into a histogram of days since the last push, whose size is bounded by the date range.
    Only the histogram is expanded by the cube, and the exact medians are computed from it. It is repartitioned by day
    before the expansion, so each task computes all subtotals for its days locally.
    """
    dimensions = ["category", "language", "license"]
    days_col = "days_since_push"
    sums = [
        F.sum(name).alias(name)
        for name in ("repos", "stars", "momentum_score", "maintenance_score")
    ]
    bins = (
        scored.withColumns({"language": language_key(), "repos": lit(1)})
        .fillna({"license": "none"})
        .groupBy(*dimensions, days_col)
        .agg(*sums)
        .repartition(settings.get_shuffle_partitions(scored.sparkSession), days_col)
    )
    # Expand the cube manually: grouping sets would lose the partitioning by day and trigger another shuffle.
    for dimension in dimensions:
        bins = bins.withColumn(dimension, explode(array(dimension, lit(None))))
    histograms = bins.groupBy(*dimensions, days_col).agg(*sums)
    group_window = Window.partitionBy(*dimensions)
    repo_count = F.sum("repos")
    running_count = repo_count.over(group_window.orderBy(days_col))
    is_median_bin = repo_count.over(group_window).between(
        2 * (running_count - col("repos")), 2 * running_count
    )
    return (
        histograms.withColumn("middle", when(is_median_bin, col(days_col)))
        .groupBy(*dimensions)
        .agg(
            repo_count.alias("repos"),
            F.sum("stars").alias("stars"),
            (F.sum("momentum_score") / repo_count).alias("mean_momentum"),
            (F.sum("maintenance_score") / repo_count).alias("mean_maintenance"),
            avg("middle").alias("median_days_since_push"),
        )
    )


def neglected_repos(repos_with_maintenance: DataFrame) -> DataFrame:
    """Return the popular repositories in each category that are poorly maintained but not archived."""
    repo_cols = ["id", "full_name", "category", "stars"]
    metric_cols = ["maintenance_score", "days_since_push", "days_since_release"]
    return (
        with_rank_counts(
            repos_with_maintenance.select(*repo_cols, *metric_cols, "is_archived"),
            ["stars"],
            ["category"],
        )
        .withColumn("star_rank", expr("population - stars_below - stars_equal + 1"))
        .filter("star_rank <= (population + 9) div 10 AND is_archived IS NOT TRUE")
        .filter(col("maintenance_score") < NEGLECTED_SCORE_THRESHOLD)
        .select(*repo_cols, "star_rank", *metric_cols)
    )
