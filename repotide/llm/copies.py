"""Replicate rows, spreading heavily replicated ones across tasks to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from repotide import settings


def replicate_rows(df: DataFrame, key: str, at_most: int) -> DataFrame:
    """Repeat each row ``copies`` times (between 1 and ``at_most``), adding a 1-based ``copy`` index.

    Rows with more copies than the hot key threshold are split into chunks and repartitioned by ``key`` and chunk, so
    that several tasks generate the copies. All other rows are replicated without a shuffle.
    """
    copies = col("copies")
    chunk_size = settings.get_hot_key_threshold(df.sparkSession)
    unskewed = df.filter(copies <= chunk_size).withColumn(
        "copy", explode(sequence(lit(1), copies))
    )
    if at_most <= chunk_size:
        return unskewed
    chunks = df.filter(copies > chunk_size).withColumn(
        "copy", explode(sequence(lit(1), copies, lit(chunk_size)))
    )
    repartitioned = chunks.repartition(
        settings.get_shuffle_partitions(df.sparkSession), key, "copy"
    )
    chunk_end = least(col("copy") + chunk_size - 1, copies)
    return unskewed.union(
        repartitioned.withColumn("copy", explode(sequence("copy", chunk_end)))
    )
