"""Shared helpers for document tables, which have at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit

from repotide.operators.lineage import save_and_count

# Composite document key. Ids may repeat, so it includes the text hash from :func:`variant`.
DOCUMENT_KEY = ["doc_id", "variant"]

# Id sets up to this size (16 MB) are broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns`` for Python workers, replacing null text with an empty string.

    Each Arrow batch is held in several off-heap copies during transfer, so this also sets the session's Arrow batch
    byte limit unless one is already configured.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, "8m")
    return docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def variant() -> Column:
    """Return a text hash that distinguishes rows with the same id. Null text is treated as empty."""
    return F.hash(coalesce("text", lit(""))).alias("variant")


def in_fold(fold: int, fold_count: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``fold_count`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % fold_count).eqNullSafe(
        fold
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` is in the single-column ``ids`` DataFrame and the rest.

    The ids are counted first and broadcast if small enough, which avoids shuffling the texts.
    """
    ids, count = save_and_count(ids.toDF("doc_id").distinct())
    if count <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi"), docs.join(ids, "doc_id", "left_anti")
