"""Export the scored table for consumers that have no access to the store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, length

from repotide.jobs.transform import stored_repos
from repotide.operators.validation import empty
from repotide.schemas import REPOS
from repotide.sources.files import write_parquet
from repotide.sources.store import TableStore
from repotide.sources.versions import VersionedFolder, generate_data_folder_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Path, row count and size of a plain Parquet export."""

    path: str
    rows: int
    size_bytes: int


def export_repos(store: TableStore, export_dir: str) -> ExportReport:
    """Write the scored table below ``export_dir``. Once it is complete, ``current.json`` there points to it."""
    exports = VersionedFolder(store.spark, export_dir)
    version = exports.current()[0] + 1
    folder_name = generate_data_folder_name(version)
    row_count = write_parquet(stored_repos(store), exports.data_path(folder_name))
    exports.publish(version, {"data": folder_name, "rows": row_count})
    exports.advertise()
    report = ExportReport(
        exports.data_path(folder_name),
        row_count,
        exports.files.size_bytes(exports.data_path(folder_name)),
    )
    log.info("%s", report)
    return report


def load_repos(
    spark: SparkSession, store_dir: str | None = None, export_dir: str | None = None
) -> tuple[str, DataFrame]:
    """Return the source name and scored table, trying ``store``, then ``export``, then ``none`` (an empty table)."""
    if store_dir and (table := TableStore(spark, store_dir).table(REPOS)).is_written():
        return "store", table.read()
    if export_dir:
        exports = VersionedFolder(spark, export_dir)
        if folder_name := exports.current()[1].get("data"):
            return "export", spark.read.schema(REPOS.ddl).parquet(
                exports.data_path(folder_name)
            )
    return "none", empty(spark, REPOS)


def control_totals(repos: DataFrame) -> DataFrame:
    """Compute control totals over columns of every type, for reconciling two copies of the scored table."""
    return repos.agg(
        count("*").alias("repos"),
        F.sum("stars").alias("total_stars"),
        F.sum(array_size("topics")).alias("topic_entries"),
        F.sum(length("readme_content")).alias("readme_chars"),
        count("latest_release_date").alias("with_release"),
        F.sum("momentum_score").alias("momentum_sum"),
    ).fillna(0)
