"""Release cadence and the effect of releases on star growth."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, expr, when

from repotide.analytics.series import forward_fill_stars, lag_days
from repotide.functions.times import MICROS_PER_DAY, micros_between, time_literal
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count
from repotide.operators.ordering import with_ranks
from repotide.operators.slices import slice_rows

# A release is overdue after this multiple of the median gap, provided there are enough releases to estimate the gap.
OVERDUE_MULTIPLE = 2
OVERDUE_MIN_RELEASES = 3

# Maximum number of days to forward-fill stars when snapshots are missing.
STALE_DAYS = 2


def release_cadence(releases: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each repository's median and maximum gap between stable releases, and whether the next is overdue.

    Releases can be heavily skewed to one repository, so the gaps and their exact median are computed on sorted slices.
    """
    now = time_literal(as_of)
    published_at = col("published_at")
    stable_releases = releases.filter(published_at <= now).filter(
        "is_prerelease IS NOT TRUE"
    )
    stable_releases = stable_releases.select(
        "repo_id", "id", "tag_name", "published_at"
    )
    sorted_releases = slice_rows(
        stable_releases, ["published_at", "id"], within=["repo_id"]
    )
    gaps = sorted_releases.with_columns(
        gap=micros_between(published_at, sorted_releases.following("published_at"))
    )
    ranked_gaps = with_ranks(
        gaps, {"place": ["gap", "id"]}, within=["repo_id"], size="total"
    )

    # The latest release has a null gap and sorts first, so the non-null gaps have ranks 2 through total.
    is_latest = col("place") == 1
    is_median = expr("abs(2 * place - 2 - total) <= 1")
    cadence = ranked_gaps.groupBy("repo_id").agg(
        F.count("*").alias("releases"),
        F.max(when(is_latest, col("tag_name"))).alias("latest_tag"),
        (avg(when(is_median, col("gap"))) / MICROS_PER_DAY).alias("median_gap_days"),
        (F.max("gap") / MICROS_PER_DAY).alias("max_gap_days"),
        (micros_between(F.max(published_at), now) / MICROS_PER_DAY).alias(
            "days_since_last"
        ),
    )
    is_late = col("days_since_last") > OVERDUE_MULTIPLE * col("median_gap_days")
    return cadence.withColumn(
        "overdue", (col("releases") >= OVERDUE_MIN_RELEASES) & is_late
    )


def release_star_lift(releases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare the stars gained in the week starting on each release date with the preceding week.

    Both gains are computed once per repository and date, then joined to the releases on that date.
    """
    stars_before_release = lag_days("stars", 7).cast("bigint")
    gains = forward_fill_stars(snapshots, STALE_DAYS).select(
        "repo_id",
        date_sub("snapshot_date", 6).alias("release_date"),
        (stars_before_release - lag_days("stars", 14)).alias("gain_before"),
        (col("stars") - stars_before_release).alias("gain_after"),
    )
    published = releases.selectExpr(
        "id AS release_id", "repo_id", "date(published_at) AS release_date"
    )
    published, count = checkpoint_and_count(
        published.filter("release_date IS NOT NULL")
    )
    joined = skew_join(
        published,
        gains.filter("gain_before IS NOT NULL"),
        ["repo_id", "release_date"],
        at_most=count,
    )
    return joined.selectExpr(
        *published.columns,
        "gain_before",
        "gain_after",
        "gain_after - gain_before AS lift",
    )
