"""Distinguish organic bursts of stars from those that look purchased.

An organic burst typically follows a release, coincides with more forks and downloads, decays over several days and
retains its stars. The more of these patterns are missing, the more suspect the growth. The signals are heuristics,
not a fitted model, so a flag calls for review and is not proof.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    median,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from repotide.analytics.history import HOT_DAY_GAIN
from repotide.analytics.series import repo_date_window, daily_gains, delta_from_previous

# A burst day must reach both this multiple of the repository's median daily gain and HOT_DAY_GAIN.
BURST_MULTIPLE = 5

# Signals of a suspect burst and their SQL predicates. A predicate that is null due to missing data counts as false.
BURST_SIGNALS = {
    "no_release": "publishes_releases AND NOT near_release",
    "downloads_flat": "downloads_after < 1.1 * downloads_before",
    "forks_flat": "expected_forks >= 8 AND fork_gain < expected_forks / 4",
    "abrupt_end": "afterglow < last_excess / 10",
    "stars_doubled": "star_gain >= greatest(stars_before, 100)",
}

# Organic bursts often trigger one signal, so a suspect burst needs at least this many. One must be a direct signal,
# because the other two also match any small project that goes viral.
MIN_SUSPECT_SIGNALS = 2
DIRECT_SIGNALS = ["downloads_flat", "forks_flat", "abrupt_end"]

# Losing at least this fraction of all stars at once indicates that the hosting platform removed fake accounts.
PURGE_SHARE = 0.05


def _detect_bursts_and_purges(snapshots: DataFrame) -> DataFrame:
    """Return one row per purge and per run of burst days, with star and fork metrics during and after the event."""
    zero = lit(0)
    gain = col("gain")
    rate = col("rate")
    baseline_rate = col("usual")
    daily_metrics = (
        daily_gains(snapshots)
        .withColumns(
            {
                "usual": greatest(
                    median(rate).over(Window.partitionBy("repo_id")), zero
                ),
                "fork_gain": delta_from_previous("forks"),
                "forks_per_star": lag(try_divide("forks", "stars")).over(
                    repo_date_window()
                ),
                "rate_after": avg(greatest(rate, zero)).over(
                    repo_date_window().rangeBetween(1, 3)
                ),
            }
        )
        .withColumn(
            "is_burst",
            (rate >= HOT_DAY_GAIN) & (rate >= BURST_MULTIPLE * baseline_rate),
        )
        .withColumn("calm_days", count_if(~col("is_burst")).over(repo_date_window()))
    )
    stars_before = col("stars") - gain
    gain_with_fork_data = F.sum(when(isnotnull("fork_gain"), gain))
    is_purge = (-gain >= HOT_DAY_GAIN) & (-gain >= PURGE_SHARE * stars_before)
    return (
        daily_metrics.filter(col("is_burst") | is_purge)
        .groupBy("repo_id", "is_burst", "calm_days")
        .agg(
            F.min("snapshot_date").alias("start"),
            F.min(stars_before).alias("stars_before"),
            F.sum(gain).alias("star_gain"),
            F.sum("fork_gain").alias("fork_gain"),
            (gain_with_fork_data * min_by("forks_per_star", "snapshot_date")).alias(
                "expected_forks"
            ),
            max_by(rate - baseline_rate, "snapshot_date").alias("last_excess"),
            max_by(col("rate_after") - baseline_rate, "snapshot_date").alias(
                "afterglow"
            ),
        )
        .drop("calm_days")
    )


def _with_context(
    events: DataFrame, releases: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Add release and download metrics for the week before and after each event's start, using date equi-joins."""
    offset = col("offset")
    release_days = releases.selectExpr(
        "repo_id", "date(published_at) AS day", "true AS released"
    ).distinct()
    repos_with_releases = (
        release_days.filter("day IS NOT NULL")
        .selectExpr("repo_id", "true AS publishes_releases")
        .distinct()
    )
    daily_downloads = (
        downloads.groupBy("repo_id", "download_date")
        .sum("downloads")
        .toDF("repo_id", "day", "downloads")
    )
    return (
        events.withColumn("offset", expr("explode(sequence(-7, 6))"))
        .withColumn("day", col("start") + offset)
        .join(release_days, ["repo_id", "day"], "left")
        .join(daily_downloads, ["repo_id", "day"], "left")
        .groupBy(*events.columns)
        .agg(
            (count_if(col("released") & (offset <= 1)) > 0).alias("near_release"),
            avg(when(offset < 0, col("downloads"))).alias("downloads_before"),
            avg(when(offset >= 0, col("downloads"))).alias("downloads_after"),
        )
        .join(repos_with_releases, "repo_id", "left")
    )


def inflated_stars(
    snapshots: DataFrame, releases: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return repositories with a star burst or purge, setting ``is_inflated`` for any purge or suspect burst.

    ``suspect_stars`` counts stars gained in suspect bursts and ``purged_stars`` counts stars lost in purges. ``signs``
    and ``burst_start`` describe the burst that triggered the most signals.
    """
    is_burst = col("is_burst")
    gain = col("star_gain")
    signals = array_compact(
        array(
            *(
                when(is_burst & expr(predicate), name)
                for name, predicate in BURST_SIGNALS.items()
            )
        )
    )
    is_suspect = (size("signs") >= MIN_SUSPECT_SIGNALS) & arrays_overlap(
        "signs", lit(DIRECT_SIGNALS)
    )
    return (
        _with_context(_detect_bursts_and_purges(snapshots), releases, downloads)
        .withColumn("signs", signals)
        .groupBy("repo_id")
        .agg(
            F.sum(when(is_suspect, gain).otherwise(0)).alias("suspect_stars"),
            F.sum(when(is_burst, 0).otherwise(-gain)).alias("purged_stars"),
            count_if(is_burst).alias("bursts"),
            F.max(when(is_burst, struct(size("signs"), gain, "start", "signs"))).alias(
                "worst"
            ),
        )
        .selectExpr(
            "repo_id",
            "suspect_stars + purged_stars > 0 AS is_inflated",
            "suspect_stars",
            "purged_stars",
            "bursts",
            "worst.start AS burst_start",
            "coalesce(worst.signs, array()) AS signs",
        )
    )
