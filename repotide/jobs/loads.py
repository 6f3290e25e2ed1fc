"""Incrementally load the append-only fetch logs into keyed tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, substring

from repotide.functions.times import time_literal
from repotide.operators.latest import latest
from repotide.operators.lineage import scratch_folder
from repotide.schemas import RAW_RELEASES, STORED_RELEASES, TableSpec
from repotide.sources.store import TableStore, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """Result of an upsert, with table snapshots before and after. In ``after``, ``in_batch`` flags upserted rows."""

    spec: TableSpec
    rows_written: int
    before: DataFrame
    after: DataFrame

    def actions(self, *compare_cols: str) -> DataFrame:
        """Return the table with the ``action`` taken on each row: ``replaced``, ``inserted`` or ``kept``.

        For each column in ``compare_cols``, ``previous_<column>`` is the value that was replaced.
        """
        key_cols = list(self.spec.key)
        rename_map = {name: f"previous_{name}" for name in compare_cols}
        previous_rows = self.before.select(
            *key_cols, *compare_cols, lit("replaced").alias("action")
        ).withColumnsRenamed(rename_map)
        upserted_rows = (
            self.after.filter("in_batch")
            .join(previous_rows, key_cols, "left")
            .fillna({"action": "inserted"})
        )
        unchanged_rows = self.after.filter("NOT in_batch").withColumn(
            "action", lit("kept")
        )
        all_rows = upserted_rows.unionByName(unchanged_rows, allowMissingColumns=True)
        return all_rows.selectExpr(*self.spec.names, "action", *rename_map.values())


def load_since(fetches: DataFrame, table: VersionedTable, since: datetime) -> Load:
    """Upsert the latest fetch per key at or after ``since``. A new table is first seeded from the earlier fetches."""
    is_recent = col("fetched_at") >= time_literal(since)
    table.start_from(latest(fetches.filter(~is_recent), table.spec.key))
    before = table.read()
    rows_written = table.upsert(latest(fetches.filter(is_recent), table.spec.key))
    log.info("Upserted %d rows into %s", rows_written, table.spec.name)
    return Load(
        table.spec, rows_written, before, table.read(mark_last_write="in_batch")
    )


def _merged_releases(releases: DataFrame) -> DataFrame:
    """Return each release's latest state and first fetch time. The merge is associative, so load order is irrelevant."""
    state = struct(*(name for name in RAW_RELEASES.names if name != "id"))
    return (
        releases.groupBy("id")
        .agg(
            max_by(state, "fetched_at").alias("state"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select("id", "state.*", "first_fetched_at")
    )


def load_releases(raw_releases: DataFrame, store: TableStore) -> list[str]:
    """Merge the release log into the store one calendar month of fetches at a time; return the months merged.

    Each month is marked complete, with its fetch count, in the same commit as its rows. A rerun therefore skips it
    unless it has late-arriving fetches. Regardless of the number of months, the log is scanned twice: once to count
    fetches per month, and once to stage the pending fetches partitioned by month.
    """
    table = store.table(STORED_RELEASES)
    loaded_months = table.progress
    releases_with_month = raw_releases.withColumn(
        "month", substring(col("fetched_at").cast("string"), 1, 7)
    )
    pending_months = {
        month: fetch_count
        for month, fetch_count in releases_with_month.groupBy("month").count().collect()
        if loaded_months.get(month) != fetch_count
    }
    staging_dir = scratch_folder(store.spark, "months")
    releases_with_month.filter(col("month").isin(*pending_months)).write.partitionBy(
        "month"
    ).parquet(staging_dir)
    for month, fetch_count in sorted(pending_months.items()):
        incoming_rows = store.spark.read.schema(raw_releases.schema).parquet(
            f"{staging_dir}/month={month}"
        )
        existing_rows = table.lookup(incoming_rows.select("id").distinct(), fetch_count)
        combined_rows = existing_rows.unionByName(
            incoming_rows.withColumn("first_fetched_at", col("fetched_at"))
        )
        log.info(
            "Load %s: merged %d releases",
            month,
            table.upsert(
                _merged_releases(combined_rows), progress={month: fetch_count}
            ),
        )
    return sorted(pending_months)
