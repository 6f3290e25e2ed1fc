"""Compare rows of two DataFrames that share a join key, in tiles whose size is bounded regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from repotide.operators.joins import skew_join
from repotide.operators.lineage import save_and_count


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    row_id: str,
    block_size: int,
    weight: str | None = None,
) -> DataFrame:
    """Apply ``compare`` to pairs of blocks, covering each pair of left and right rows with the same key exactly once.

    Within a key, each side is hash-partitioned by ``row_id`` into blocks of about ``block_size`` rows, or that total
    ``weight``. Each pair of blocks is an independent unit of work. Both inputs are read twice, so should be cheap to compute.
    """
    num_blocks = ceil(F.sum(weight or lit(1)) / block_size)
    grid_sizes = (
        left.groupBy(key)
        .agg(num_blocks.alias("_rows"))
        .join(right.groupBy(key).agg(num_blocks.alias("_columns")), key)
    )
    grid_sizes, num_keys = save_and_count(grid_sizes)
    if not num_keys:
        return left.sparkSession.createDataFrame([], schema).limit(0)

    def group_by_tile(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> GroupedData:
        blocks = skew_join(df, grid_sizes, [key], other_at_most=num_keys)
        blocks = blocks.withColumn(
            partition_axis, pmod(xxhash64(row_id), partition_axis)
        )
        replicated = blocks.withColumn(
            replication_axis, explode(sequence(lit(0), col(replication_axis) - 1))
        )
        # Re-alias the columns, or Spark rejects the cogroup as ambiguous when both sides derive from the same table.
        return replicated.toDF(*replicated.columns).groupBy(key, "_rows", "_columns")

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            compare(left_block, right_block)
            if len(left_block) and len(right_block)
            else pa.table({})
        )

    tiles = group_by_tile(left, "_rows", "_columns").cogroup(
        group_by_tile(right, "_columns", "_rows")
    )
    return tiles.applyInArrow(compare_tile, schema)
