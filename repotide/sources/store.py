"""Keyed, merge-on-read Parquet tables with atomic overwrite and upsert.

An upsert writes only its own rows, so its cost scales with the batch rather than the table. Reads merge those changes
with the base (the last full write) using an anti-join, and changes are compacted as they accumulate. Files are sorted
by key, so a lookup of a few keys reads only the Parquet pages that may contain them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from repotide.operators.changes import DELETED
from repotide.operators.joins import broadcast_if_small, filter_by_keys
from repotide.operators.latest import latest
from repotide.operators.lineage import scratch_folder
from repotide.operators.validation import conform_to_schema, empty, enforce_constraints
from repotide.schemas import (
    SNAPSHOT_HISTORY,
    KEYED_TABLES,
    METADATA,
    SCHEMA_VERSION,
    TableSpec,
)
from repotide.sources.daily import DatePartitionedTable
from repotide.sources.files import write_parquet
from repotide.sources.versions import (
    VersionedFolder,
    generate_data_folder_name,
    parse_version,
)

Progress = Mapping[str, Any]

# Changes are compacted before a table exceeds this many change folders.
MAX_CHANGE_FOLDERS = 8

# Progress key that a writer sets when it leaves multiple fetches of the same key in the table.
HAS_DUPLICATES = "has_repeats"

# Maximum number of key ranges per lookup, and the page size in rows that sets Parquet's data skipping granularity.
_LOOKUP_RANGES = 64
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}

_VERSION = "_version"


@dataclass(frozen=True)
class _Manifest:
    """One version's base folder, change folders, row counts and progress metadata."""

    base: str | None = None
    base_rows: int = 0
    changes: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def changed_rows(self) -> int:
        return sum(self.changes.values())


class VersionedTable:
    """A versioned, keyed table. Each write can commit ``progress`` metadata atomically with its rows."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._change_spec = replace(
            spec,
            columns={**spec.columns, DELETED: "boolean"},
            defaults={**spec.defaults, DELETED: False},
        )
        self._versions = VersionedFolder(spark, folder)

    @property
    def progress(self) -> Progress:
        """The progress metadata committed so far, such as which loads have completed."""
        return self._current()[1].progress

    def is_written(self) -> bool:
        """Return whether the table has been written to, even with zero rows, rather than only created."""
        return self._current()[1].base is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self._current()[0] == 0:
            self._publish(1, _Manifest())

    def start_from(self, rows: DataFrame) -> None:
        """Prepare for upserts: seed a new table, or keep the latest fetch per key if it is flagged for duplicates."""
        if not self.is_written():
            self.replace(rows)
        elif self.progress.get(HAS_DUPLICATES):
            self.replace(
                latest(self.read(), self.spec.key), progress={HAS_DUPLICATES: False}
            )

    def read(self, *, mark_last_write: str | None = None) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes.

        If ``mark_last_write`` is set, add a boolean column with that name to flag the rows from the latest write.
        """
        version, manifest = self._current()
        df = self._rows(manifest)
        if mark_last_write:
            df = df.withColumn(mark_last_write, col(_VERSION) == version)
        return df.drop(_VERSION)

    def lookup(self, keys_df: DataFrame, key_count: int) -> DataFrame:
        """Return the rows that match ``keys_df``, which holds at most ``key_count`` keys.

        ``keys_df`` must include the table's first key column, which must be an integer type. Its values are bucketed
        into a few range predicates that are pushed down to the scan.
        """
        key_col = self.spec.key[0]
        keys_df = keys_df.dropna()
        min_key, max_key = (
            keys_df.agg(F.min(key_col), F.max(key_col)).first()
            if self.is_written()
            else (None, None)
        )
        if min_key is None:
            return empty(self.spark, self.spec)
        bucket = expr(
            f"{key_col} div {(max_key - min_key) // (_LOOKUP_RANGES - 1) + 1}"
        )
        ranges = keys_df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
        pruned_df = self.read().filter(
            " OR ".join(
                f"{key_col} >= {low} AND {key_col} <= {high}" for _, low, high in ranges
            )
        )
        return filter_by_keys(pruned_df, keys_df, key_count)

    def replace(
        self,
        rows: DataFrame,
        *,
        validate: bool = False,
        progress: Progress | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count.

        If ``validate`` is true, check the written files against the table's constraints before committing.
        """
        version, previous_manifest = self._current()
        folder_name, row_count = self._write(
            conform_to_schema(rows, self.spec), version + 1
        )
        if validate:
            enforce_constraints(self._scan(folder_name, self.spec), self.spec)
        self._publish(
            version + 1,
            _Manifest(folder_name, row_count, progress=previous_manifest.progress),
            progress,
        )
        return row_count

    def upsert(self, rows: DataFrame, *, progress: Progress | None = None) -> int:
        """Upsert whole rows by key and return the number of rows written.

        Keys must be unique and non-null. A row whose optional ``_deleted`` column is true is a tombstone for its key.
        """
        version, manifest = self._current()
        if not manifest.base_rows and not manifest.changes:
            return self.replace(
                rows.filter(~col(DELETED)) if DELETED in rows.columns else rows,
                progress=progress,
            )
        folder_name, row_count = self._write(
            conform_to_schema(rows, self._change_spec), version + 1
        )
        if row_count:
            if len(manifest.changes) >= MAX_CHANGE_FOLDERS:
                manifest = self._fold(manifest, version)
            manifest = replace(
                manifest, changes={**manifest.changes, folder_name: row_count}
            )
        self._publish(version + 1, manifest, progress)
        return row_count

    def compact(self) -> bool:
        """Merge pending changes into the base so that reads are plain scans. Return whether there were any."""
        has_changes = bool(self._current()[1].changes)
        if has_changes:
            self.replace(self.read())
        return has_changes

    def _current(self) -> tuple[int, _Manifest]:
        version, manifest_fields = self._versions.current()
        return version, _Manifest(**manifest_fields)

    def _publish(
        self, version: int, manifest: _Manifest, progress: Progress | None = None
    ) -> None:
        self._versions.publish(
            version,
            asdict(
                replace(manifest, progress={**manifest.progress, **(progress or {})})
            ),
        )

    def _write(self, rows: DataFrame, version: int) -> tuple[str, int]:
        folder_name = generate_data_folder_name(version)
        output_df = (
            rows.sortWithinPartitions(*self.spec.key)
            if self.spec.is_looked_up
            else rows
        )
        return folder_name, write_parquet(
            output_df, self._versions.data_path(folder_name), _PARQUET_PAGE_OPTIONS
        )

    def _scan(self, folder_name: str, spec: TableSpec) -> DataFrame:
        df = self.spark.read.schema(spec.ddl).parquet(
            self._versions.data_path(folder_name)
        )
        return df.withColumn(_VERSION, lit(parse_version(folder_name)))

    def _all_changes(self, manifest: _Manifest) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                self._scan(folder_name, self._change_spec)
                for folder_name in manifest.changes
            ),
        )

    def _last_changes(self, manifest: _Manifest) -> DataFrame:
        changes_df = self._all_changes(manifest)
        return (
            changes_df
            if len(manifest.changes) == 1
            else latest(changes_df, self.spec.key, [_VERSION])
        )

    def _rows(self, manifest: _Manifest) -> DataFrame:
        """Return the base with its changes applied, tagging each row with the version that wrote it."""
        if manifest.base is None:
            return empty(self.spark, self.spec).withColumn(_VERSION, lit(0))
        base_df = self._scan(manifest.base, self.spec)
        if not manifest.changes:
            return base_df
        key_cols = list(self.spec.key)
        changed_keys_df = broadcast_if_small(
            self._all_changes(manifest).select(*key_cols), manifest.changed_rows
        )
        upserts_df = self._last_changes(manifest).filter(~col(DELETED)).drop(DELETED)
        return upserts_df.unionByName(
            base_df.join(changed_keys_df, key_cols, "left_anti")
        )

    def _fold(self, manifest: _Manifest, version: int) -> _Manifest:
        """Compact the changes into one folder, or into the base if they are large enough to justify rewriting it."""
        if 4 * manifest.changed_rows >= manifest.base_rows:
            return _Manifest(
                *self._write(self._rows(manifest).drop(_VERSION), version),
                progress=manifest.progress,
            )
        folder_name, row_count = self._write(
            self._last_changes(manifest).drop(_VERSION), version
        )
        return replace(manifest, changes={folder_name: row_count})


@dataclass(frozen=True)
class TableStore:
    """A folder with one table per sub-folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> TableStore:
        """Return the store at ``folder``, or a new store in the shared scratch space if no folder is given."""
        return cls(spark, str(folder or scratch_folder(spark, "store")))

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return a handle to a keyed table, which need not exist yet."""
        return VersionedTable(self.spark, f"{self.folder}/{spec.name}", spec)

    def daily_table(self, spec: TableSpec) -> DatePartitionedTable:
        """Return a handle to a date-partitioned table, which need not exist yet."""
        return DatePartitionedTable(self.spark, f"{self.folder}/{spec.name}", spec)

    def initialise(self) -> None:
        """Create any missing tables and record the schema version. Existing rows are preserved."""
        for spec in KEYED_TABLES:
            self.table(spec).create()
        self.daily_table(SNAPSHOT_HISTORY).create()
        metadata = self.table(METADATA)
        if metadata.progress.get("schema_version") != SCHEMA_VERSION:
            version_df = self.spark.sql(
                "SELECT 'schema_version' AS key, :version AS value",
                {"version": SCHEMA_VERSION},
            )
            metadata.upsert(version_df, progress={"schema_version": SCHEMA_VERSION})
