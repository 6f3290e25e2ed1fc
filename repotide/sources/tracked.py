"""Read tables from the store when available, falling back to the input folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from repotide.schemas import SNAPSHOT_HISTORY, REPO_SNAPSHOTS, TableSpec
from repotide.sources.daily import DatePartitionedTable
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore, VersionedTable


@dataclass(frozen=True)
class StoreOverlayReader(Inputs):
    """An input reader that prefers tables written to the store at ``store_dir``, if one is configured."""

    store_dir: str | None = None

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table is available in the store or the input folder."""
        return self._stored(spec) is not None or super().has(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema, preferring the stored version."""
        table = self._stored(spec)
        return super().read(spec) if table is None else table.read().select(spec.names)

    def _stored(self, spec: TableSpec) -> VersionedTable | DatePartitionedTable | None:
        if not self.store_dir:
            return None
        store = TableStore(self.spark, self.store_dir)
        table = (
            store.daily_table(SNAPSHOT_HISTORY)
            if spec is REPO_SNAPSHOTS
            else store.table(spec)
        )
        return table if table.is_written() else None
