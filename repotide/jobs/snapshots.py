"""Maintain the daily snapshot history and the trending alerts derived from it."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql.functions import lit

from repotide.analytics.history import hot_streaks
from repotide.functions.times import utc_date
from repotide.jobs.transform import scores_as_of
from repotide.operators.changes import diff_snapshots
from repotide.plans.cleaning import daily_counters
from repotide.schemas import SNAPSHOT_HISTORY, REPO_SNAPSHOTS, TableSpec
from repotide.sources.daily import DatePartitionedTable
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore
from repotide.sources.tracked import StoreOverlayReader

log = logging.getLogger(__name__)

TRENDING_ALERTS = TableSpec(
    "trending_alerts",
    {
        "repo_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "hot_days": "int",
        "stars_gained": "bigint",
        "peak_gain": "bigint",
    },
    key=("repo_id", "start_date"),
)


def _open_history(data: Inputs, store: TableStore) -> DatePartitionedTable:
    """Open the history table. A new table is seeded from the data folder's snapshots, which have no scores."""
    table = store.daily_table(SNAPSHOT_HISTORY)
    table.start_from(data.read_or_empty(REPO_SNAPSHOTS))
    return table


def record_snapshot(data: Inputs, store: TableStore, as_of: datetime) -> int:
    """Upsert every repository's counters and scores for the ``as_of`` date, writing only that date's partition."""
    columns = (
        "id",
        "stars",
        "forks",
        "open_issues",
        "momentum_score",
        "maintenance_score",
    )
    scored = scores_as_of(data, store, as_of, columns)
    snapshot = scored.withColumnRenamed("id", "repo_id").withColumn(
        "snapshot_date", lit(utc_date(as_of))
    )
    row_count = _open_history(data, store).upsert(snapshot)
    log.info("Recorded %d snapshots", row_count)
    return row_count


def backfill(data: Inputs, store: TableStore) -> int:
    """Insert missing snapshots from the fetch log and return the row count. Existing snapshots are left unchanged."""
    history = _open_history(data, store)
    missing_snapshots = daily_counters(data.raw_repos).join(
        history.read(), list(SNAPSHOT_HISTORY.key), "left_anti"
    )
    row_count = history.upsert(
        missing_snapshots.withColumn("origin", lit("backfilled"))
    )
    log.info("Backfilled %d snapshots", row_count)
    return row_count


def raise_alerts(data: Inputs, store: TableStore) -> int:
    """Sync the alert table with the snapshot history and return the number of alerts inserted, updated or deleted."""
    alerts = store.table(TRENDING_ALERTS)
    streaks = hot_streaks(
        StoreOverlayReader(data.spark, data.folder, store.folder).repo_snapshots
    )
    changed_count = alerts.upsert(
        diff_snapshots(alerts.read(), streaks, TRENDING_ALERTS.key)
    )
    log.info("%d alerts changed", changed_count)
    return changed_count
