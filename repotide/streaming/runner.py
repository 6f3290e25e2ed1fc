"""Shared streaming utilities: checkpoint locations, triggers and state lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from repotide.functions.times import time_literal
from repotide.operators.joins import filter_by_keys
from repotide.operators.lineage import checkpoint_and_measure
from repotide.sources.store import TableStore, VersionedTable


@dataclass(frozen=True)
class MicroBatch:
    """The checkpointed rows of one trigger, with the batch ID, row count and ``fetched_at`` range."""

    number: int
    rows: DataFrame
    size: int
    first: datetime
    last: datetime

    def touched(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``id`` appears in the batch."""
        return filter_by_keys(df, self.rows.select("id").distinct(), self.size)

    def counterparts(self, table: VersionedTable) -> DataFrame:
        """Look up the batch's keys in ``table``, reading only the parts of its files that may contain them."""
        return table.lookup(self.rows.select(*table.spec.key), self.size)

    def near(
        self,
        time_col: str,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> Column:
        """Build a predicate for the batch's time range, padded on either side. Supports Parquet predicate pushdown."""
        return col(time_col).between(
            time_literal(self.first - before), time_literal(self.last + after)
        )

    def overlaps(self, start_col: str, end_col: str, margin: timedelta) -> Column:
        """Build a predicate for intervals that overlap the batch's time range, padded by ``margin``."""
        return (col(end_col) >= time_literal(self.first - margin)) & (
            col(start_col) <= time_literal(self.last + margin)
        )

    @property
    def progress(self) -> dict[str, int]:
        """Commit metadata used to avoid replaying a non-idempotent write, such as incrementing a count."""
        return {"micro_batch": self.number}

    def is_applied_to(self, table: VersionedTable) -> bool:
        """Return whether a write with this batch's :attr:`progress` is already committed to ``table``."""
        return table.progress.get("micro_batch") == self.number


def start(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    store: TableStore,
    name: str,
    every: str | None,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that applies ``prepare`` to each micro-batch and passes non-empty results to ``process_batch``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the
    available data and terminates. The checkpoint is kept in the store so offsets stay with the tables they describe.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds = {
            "first": F.min("fetched_at").cast("string"),
            "last": F.max("fetched_at").cast("string"),
        }
        df, metrics = checkpoint_and_measure(
            prepare(batch_df), size=count("*"), **bounds
        )
        if metrics["size"]:
            process_batch(
                MicroBatch(
                    batch_id,
                    df,
                    metrics["size"],
                    *(datetime.fromisoformat(metrics[bound]) for bound in bounds),
                )
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.folder}/streams/{name}").start()
