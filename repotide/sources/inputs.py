"""Read the input tables in a data folder using their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from repotide import schemas
from repotide.operators.validation import empty
from repotide.schemas import TableSpec
from repotide.sources.files import HadoopFileSystem

# Maximum files per micro-batch, so that a stream interrupted during a backlog loses only one micro-batch of work.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Inputs:
    """A reader for a folder that holds each table as ``<name>.parquet``, either one file or a folder of files.

    Contributors and releases are optional enrichment data, so they are read as empty when missing. Any other missing
    table, or any table that exists but is unreadable, raises an error.
    """

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        """Return the table's expected path."""
        return f"{self.folder}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the input folder."""
        return HadoopFileSystem(self.spark, self.path(spec)).exists(self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema, without schema inference."""
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame for a missing table. A missing folder is still an error."""
        is_missing = not self.has(spec) and HadoopFileSystem(
            self.spark, str(self.folder)
        ).exists(str(self.folder))
        return empty(self.spark, spec) if is_missing else self.read(spec)

    def read_as_written(self, spec: TableSpec) -> DataFrame:
        """Read the table with the schema inferred from its files rather than the declared one."""
        return self.spark.read.parquet(self.path(spec))

    def stream(
        self, spec: TableSpec, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream that picks up every added file, regardless of its modification time."""
        reader = self.spark.readStream.schema(spec.ddl).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # The file source rejects a literal path to a single file, but accepts a glob that matches only that path.
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.folder))
        return reader.parquet(f"{escaped_folder}/{{{spec.name}.parquet}}")

    @property
    def raw_repos(self) -> DataFrame:
        return self.read(schemas.RAW_REPOS)

    @property
    def raw_contributors(self) -> DataFrame:
        return self.read_or_empty(schemas.RAW_CONTRIBUTORS)

    @property
    def raw_releases(self) -> DataFrame:
        return self.read_or_empty(schemas.RAW_RELEASES)

    @property
    def repo_snapshots(self) -> DataFrame:
        return self.read(schemas.REPO_SNAPSHOTS)

    @property
    def search_pages(self) -> DataFrame:
        return self.read(schemas.SEARCH_PAGES)

    @property
    def readme_payloads(self) -> DataFrame:
        return self.read(schemas.README_PAYLOADS)

    @property
    def package_downloads(self) -> DataFrame:
        return self.read(schemas.PACKAGE_DOWNLOADS)
