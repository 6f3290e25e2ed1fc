"""Streaming queries over the repository fetch log."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from repotide.dashboard.lists import DEFAULT_AGE_LIMIT, RISING_ROWS
from repotide.functions.scores import age_days
from repotide.functions.topics import category
from repotide.operators.changes import diff_snapshots
from repotide.operators.latest import latest, resolve_upserts
from repotide.operators.ordering import top_per_group
from repotide.operators.slices import slice_rows
from repotide.plans.cleaning import dated_counters, usable_fetches
from repotide.schemas import RAW_REPOS, REPO_SNAPSHOTS, TableSpec
from repotide.sources.store import TableStore
from repotide.streaming.runner import MicroBatch, start

# Alert when consecutive fetches within this window show a gain of at least this many stars and at least 10%.
ALERT_WINDOW = timedelta(days=14)
ALERT_MIN_STAR_GAIN = 50

CATEGORY_MEMBERS = TableSpec(
    "category_members",
    {
        **RAW_REPOS.types_of("id", "fetched_at", "stars", "is_archived"),
        "category": "string",
    },
    key=("id",),
)
CATEGORY_COUNTS = TableSpec(
    "category_counts",
    {
        "category": "string",
        "repos": "bigint",
        "stars": "bigint",
        "archived_repos": "bigint",
    },
    key=("category",),
)
YOUNG_REPOS = TableSpec(
    "young_repos",
    {
        **RAW_REPOS.types_of("id", "full_name", "stars", "created_at"),
        "category": "string",
    },
    key=("id",),
)
RISING_BOARD = TableSpec(
    "rising_board",
    {
        "category": "string",
        "position": "int",
        **RAW_REPOS.types_of("id", "full_name", "stars"),
        "repo_age_days": "int",
        "stars_per_day": "double",
    },
    key=("category", "position"),
)
STAR_READINGS = TableSpec(
    "star_readings",
    RAW_REPOS.types_of("id", "fetched_at", "stars"),
    key=("id", "fetched_at"),
)
STAR_ALERTS = TableSpec(
    "star_alerts",
    {
        **STAR_READINGS.columns,
        "previous_fetched_at": "timestamp_ntz",
        "star_gain": "bigint",
    },
    key=STAR_READINGS.key,
)
LIVE_SNAPSHOTS = TableSpec(
    "live_snapshots",
    {**REPO_SNAPSHOTS.columns, "last_fetched_at": "timestamp_ntz"},
    key=REPO_SNAPSHOTS.key,
)


def start_category_counts(
    fetches: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``category_counts`` incrementally by adding each newer fetch and subtracting the one it supersedes."""
    members_table = store.table(CATEGORY_MEMBERS)
    counts_table = store.table(CATEGORY_COUNTS)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        delta = lit(sign).cast("bigint")
        return df.select(
            "category",
            delta,
            delta * col("stars"),
            when(col("is_archived"), delta).otherwise(0),
        )

    def process_batch(batch: MicroBatch) -> None:
        upserts, superseded = resolve_upserts(
            batch.counterparts(members_table), batch.rows, CATEGORY_MEMBERS.key
        )
        if not batch.is_applied_to(counts_table):
            combined = (
                counts_table.read()
                .union(to_deltas(upserts, 1))
                .union(to_deltas(superseded, -1))
            )
            totals = combined.groupBy("category").sum().toDF(*CATEGORY_COUNTS.names)
            counts_table.replace(totals.filter("repos > 0"), progress=batch.progress)
        members_table.upsert(upserts)

    stream = (
        usable_fetches(fetches)
        .withColumn("category", category())
        .select(*CATEGORY_MEMBERS.names)
    )
    return start(
        stream,
        process_batch,
        store,
        CATEGORY_COUNTS.name,
        every,
        prepare=partial(latest, key=CATEGORY_MEMBERS.key),
    )


def start_rising_board(
    fetches: DataFrame,
    store: TableStore,
    every: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Maintain ``rising_board``: the top recently created repositories in each category by stars per day.

    All repositories within the age limit are stored so that the next best can be promoted when a top entry drops out.
    Ages are relative to ``as_of``, which defaults to the processing time of each micro-batch.
    """
    young_table = store.table(YOUNG_REPOS)
    board_table = store.table(RISING_BOARD)

    def process_batch(batch: MicroBatch) -> None:
        age = age_days(as_of or datetime.now(timezone.utc))
        existing = young_table.read()
        is_young = age <= DEFAULT_AGE_LIMIT
        stale = batch.touched(existing.filter(is_young)).unionByName(
            existing.filter(~is_young)
        )
        young_table.upsert(
            diff_snapshots(
                stale, batch.rows.filter(is_young).drop("fetched_at"), YOUNG_REPOS.key
            )
        )
        scored = young_table.read().withColumns(
            {"repo_age_days": age, "stars_per_day": col("stars") / age}
        )
        board_table.replace(
            top_per_group(
                scored, ["category"], [desc("stars_per_day"), "id"], RISING_ROWS
            )
        )

    stream = (
        usable_fetches(fetches)
        .withColumn("category", category())
        .select(*YOUNG_REPOS.names, "fetched_at")
    )
    return start(
        latest(stream, YOUNG_REPOS.key), process_batch, store, RISING_BOARD.name, every
    )


def detect_star_spikes(readings: DataFrame) -> DataFrame:
    """Return the readings whose star gain since the repository's previous reading meets the alert thresholds."""
    timeline = slice_rows(
        readings.withColumn("reading", struct("fetched_at", "stars")),
        ["fetched_at"],
        within=["id"],
    )
    return (
        timeline.with_columns(previous=timeline.previous("reading"))
        .selectExpr(
            "*",
            "previous.fetched_at AS previous_fetched_at",
            "bigint(stars) - previous.stars AS star_gain",
        )
        .filter(col("fetched_at") - col("previous_fetched_at") <= ALERT_WINDOW)
        .filter(
            (col("star_gain") >= ALERT_MIN_STAR_GAIN)
            & (10 * col("star_gain") >= col("previous.stars"))
        )
        .select(*STAR_ALERTS.names)
    )


def start_star_alerts(
    fetches: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``star_alerts``. A late fetch between two others changes which are compared and may retract an alert.

    A reading can only affect alerts up to ``ALERT_WINDOW`` after it, so only that time range is recomputed.
    """
    readings_table = store.table(STAR_READINGS)
    alerts_table = store.table(STAR_ALERTS)

    def process_batch(batch: MicroBatch) -> None:
        readings_table.upsert(batch.rows)
        readings = batch.touched(
            readings_table.read().filter(
                batch.near("fetched_at", ALERT_WINDOW, ALERT_WINDOW)
            )
        )
        is_affected = batch.near("fetched_at", after=ALERT_WINDOW)
        existing = batch.touched(alerts_table.read().filter(is_affected))
        alerts_table.upsert(
            diff_snapshots(
                existing,
                detect_star_spikes(readings).filter(is_affected),
                STAR_ALERTS.key,
            )
        )

    stream = fetches.filter("stars IS NOT NULL").select(*STAR_READINGS.names)
    return start(
        stream,
        process_batch,
        store,
        STAR_ALERTS.name,
        every,
        prepare=DataFrame.distinct,
    )


def start_daily_snapshots(
    fetches: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_snapshots``: the latest counters per repository and day, with no cutoff for late data."""
    snapshots_table = store.table(LIVE_SNAPSHOTS)

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.withColumnRenamed("fetched_at", "last_fetched_at")
        upserts, _ = resolve_upserts(
            batch.counterparts(snapshots_table),
            incoming,
            LIVE_SNAPSHOTS.key,
            ["last_fetched_at"],
        )
        snapshots_table.upsert(upserts)

    latest_per_day = partial(latest, key=LIVE_SNAPSHOTS.key)
    return start(
        dated_counters(fetches),
        process_batch,
        store,
        LIVE_SNAPSHOTS.name,
        every,
        prepare=latest_per_day,
    )
