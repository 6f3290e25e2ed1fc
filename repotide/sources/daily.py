"""A date-partitioned Parquet table for history that grows indefinitely."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count

from repotide import settings
from repotide.operators.latest import latest
from repotide.operators.lineage import checkpoint_and_measure
from repotide.operators.validation import conform_to_schema, empty
from repotide.schemas import TableSpec
from repotide.sources.versions import VersionedFolder, generate_data_folder_name

DAY = "snapshot_date"


class DatePartitionedTable:
    """A table partitioned by ``snapshot_date``, which must be part of its key.

    An upsert rewrites only the affected partitions and commits them atomically. Each version's manifest maps dates
    to data folders, so a read is a plain scan.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._versions = VersionedFolder(spark, folder)

    def is_written(self) -> bool:
        """Return whether the table has any partitions."""
        return bool(self._versions.current()[1])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self._versions.current()[0] == 0:
            self._versions.publish(1, {})

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with ``df`` if it has no partitions; otherwise do nothing."""
        version, partitions = self._versions.current()
        if not partitions:
            self._versions.publish(
                version + 1, self._write(conform_to_schema(df, self.spec), version + 1)
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._scan(self._versions.current()[1])

    def upsert(self, df: DataFrame) -> int:
        """Upsert whole rows by key and return the input row count. Keys must be unique and non-null."""
        version, partitions = self._versions.current()
        df, metrics = checkpoint_and_measure(
            conform_to_schema(df, self.spec), size=count("*"), days=collect_set(DAY)
        )
        affected_partitions = {
            day: partitions[day]
            for day in map(str, metrics["days"])
            if day in partitions
        }
        if affected_partitions:
            combined_df = df.selectExpr("*", "true AS _is_new").union(
                self._scan(affected_partitions).selectExpr("*", "false")
            )
            df = latest(combined_df, self.spec.key, ["_is_new"]).drop("_is_new")
        self._versions.publish(version + 1, partitions | self._write(df, version + 1))
        return metrics["size"]

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write a new data folder and map each date to its name. Range partitioning splits large days across tasks."""
        folder_name = generate_data_folder_name(version)
        path = self._versions.data_path(folder_name)
        repartitioned_df = df.repartitionByRange(
            settings.get_shuffle_partitions(self.spark), DAY, *self.spec.key
        )
        repartitioned_df.withColumn("day", col(DAY)).write.partitionBy("day").parquet(
            path
        )
        partition_dirs = (
            entry
            for entry in self._versions.files.names(path)
            if entry.startswith("day=")
        )
        return {
            partition_dir.removeprefix("day="): folder_name
            for partition_dir in partition_dirs
        }

    def _scan(self, partitions: Mapping[str, str]) -> DataFrame:
        paths = [
            f"{self._versions.data_path(folder_name)}/day={day}"
            for day, folder_name in partitions.items()
        ]
        return (
            self.spark.read.schema(self.spec.ddl).parquet(*paths)
            if paths
            else empty(self.spark, self.spec)
        )
