"""Streaming query over the release fetch log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from repotide.operators.changes import diff_snapshots
from repotide.operators.latest import latest, resolve_upserts
from repotide.operators.lineage import checkpoint
from repotide.schemas import RAW_RELEASES, TableSpec
from repotide.sources.store import TableStore
from repotide.streaming.runner import MicroBatch, start

WINDOW_DAYS = 7

RELEASE_STATES = TableSpec(
    "release_states",
    {
        **RAW_RELEASES.types_of("id", "fetched_at", "repo_id", "is_prerelease"),
        "day": "date",
    },
    key=("id",),
)
RELEASE_DAYS = TableSpec(
    "release_days",
    {"repo_id": "bigint", "day": "date", "held": "bigint"},
    key=("repo_id", "day"),
)
RELEASE_ACTIVITY = TableSpec(
    "release_activity",
    {
        "window_start": "date",
        "releases": "bigint",
        "prereleases": "bigint",
        "repos": "bigint",
    },
    key=("window_start",),
)


def _build_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("held", "releases", "prereleases")]


def _compute_daily_deltas(
    existing: DataFrame, upserts: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Return the stored count (``held``) and the ``releases`` and ``prereleases`` deltas per repository and day."""

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        prerelease_delta = when(col("is_prerelease"), sign).otherwise(0)
        return df.filter("day IS NOT NULL").select(
            "repo_id", "day", lit(0), lit(sign), prerelease_delta
        )

    baseline = existing.selectExpr(
        *RELEASE_DAYS.names, "0 AS releases", "0 AS prereleases"
    )
    return (
        baseline.union(to_deltas(upserts, 1))
        .union(to_deltas(superseded, -1))
        .groupBy("repo_id", "day")
        .agg(*_build_sum_exprs())
    )


def _compute_window_deltas(daily_deltas: DataFrame) -> DataFrame:
    """Compute the deltas for each window's counts. The input must include all days of the affected repositories.

    A window's distinct repository count is incremented when a repository's release count in that window goes from
    zero to positive, and decremented when it returns to zero.
    """
    return (
        daily_deltas.withColumn("days_in", explode(lit(list(range(WINDOW_DAYS)))))
        .groupBy("repo_id", date_sub("day", "days_in").alias("window_start"))
        .agg(*_build_sum_exprs())
        .selectExpr(
            "window_start",
            "releases",
            "prereleases",
            "int(held + releases > 0) - int(held > 0) AS repos",
        )
    )


def start_release_activity(
    fetches: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``release_activity``: release and distinct repository counts per sliding seven-day window.

    Only the latest fetch of a release counts, so a newer fetch can add it, move it to other windows or retract it.
    """
    states_table, days_table, activity_table = map(
        store.table, (RELEASE_STATES, RELEASE_DAYS, RELEASE_ACTIVITY)
    )
    days_table.start_from(
        states_table.read()
        .filter("day IS NOT NULL")
        .groupBy(*RELEASE_DAYS.key)
        .agg(count("*").alias("held"))
    )

    def process_batch(batch: MicroBatch) -> None:
        upserts, superseded = resolve_upserts(
            batch.counterparts(states_table), batch.rows, RELEASE_STATES.key
        )
        if not batch.is_applied_to(days_table):
            existing = days_table.lookup(
                upserts.unionByName(superseded).select("repo_id").distinct(),
                2 * batch.size,
            )
            deltas = checkpoint(_compute_daily_deltas(existing, upserts, superseded))
            if not batch.is_applied_to(activity_table):
                totals = (
                    activity_table.read()
                    .unionByName(_compute_window_deltas(deltas))
                    .groupBy("window_start")
                    .sum()
                )
                activity_table.replace(
                    totals.toDF(*RELEASE_ACTIVITY.names).filter("releases > 0"),
                    progress=batch.progress,
                )
            counts = (
                deltas.selectExpr("repo_id", "day", f"{expr} AS held")
                for expr in ("held", "held + releases")
            )
            before, after = (df.filter("held > 0") for df in counts)
            days_table.upsert(
                diff_snapshots(before, after, RELEASE_DAYS.key), progress=batch.progress
            )
        states_table.upsert(upserts)

    stream = fetches.withColumn("day", to_date("published_at")).select(
        *RELEASE_STATES.names
    )
    return start(
        stream,
        process_batch,
        store,
        RELEASE_ACTIVITY.name,
        every,
        prepare=partial(latest, key=RELEASE_STATES.key),
    )
