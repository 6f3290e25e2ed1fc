"""Exact ranking and top-k selection, globally or within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from repotide import settings
from repotide.operators.joins import has_fixed_width
from repotide.operators.slices import Order, slice_rows


def descending_key(column: str) -> Column:
    """Return an ascending sort key that orders a numeric column from largest to smallest, with nulls last."""
    return coalesce(-col(column).cast("double"), lit(float("inf")))


def argmax_by(column: str, *, by: str) -> Column:
    """Aggregate to the value of ``column`` on the row with the largest ``by``, breaking ties by smallest value."""
    return min_by(column, struct(descending_key(by), column))


def with_ranks(
    df: DataFrame,
    rank_orders: Mapping[str, Order],
    *,
    within: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based rank within the group for each named sort order, and a group size column if ``size`` names one.

    Large groups are split across tasks; see :mod:`repotide.operators.slices`. The input is checkpointed eagerly and
    shuffled once per sort order, or once in total if it has string or array columns, so drop unused columns first.
    """
    if len(rank_orders) > 1 and not has_fixed_width(df.drop(*within)):
        return _with_joined_ranks(df, rank_orders, within, size)
    sliced = slice_rows(df, *rank_orders.values(), within=within)
    columns = {name: sliced.position(index) for index, name in enumerate(rank_orders)}
    if size:
        columns[size] = sliced.group_size()
    return sliced.with_columns(**columns)


def _with_joined_ranks(
    df: DataFrame,
    rank_orders: Mapping[str, Order],
    within: Sequence[str],
    size: str | None,
) -> DataFrame:
    """Compute each rank by shuffling only the sort keys, then join the ranks back to the full rows.

    The join key is a row id made stable by the checkpoint. Unlike a natural key, it has no nulls, duplicates or skew.
    """
    sliced = slice_rows(
        df.withColumn("_row", monotonically_increasing_id()),
        *rank_orders.values(),
        within=within,
    )
    ranks_df = sliced.unsliced
    for index, name in enumerate(rank_orders):
        ranks_df = sliced.along(index, ranks_df).withColumn(
            name, sliced.position(index)
        )
        if size and index == 0:
            ranks_df = ranks_df.withColumn(size, sliced.group_size())
    added_cols = [*rank_orders, size] if size else list(rank_orders)
    return (
        sliced.unsliced.drop(*added_cols)
        .join(ranks_df.select("_row", *added_cols), "_row")
        .drop("_row")
    )


def top(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Only these go through the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``position``.

    Spark applies a small limit in every task before the shuffle, which mitigates skew. For a larger limit, each group
    is first salted into as many buckets as there are shuffle partitions, and the limit is applied to each bucket.
    """
    return _limit_per_group(df, within, order, limit, "position")


def first_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, using the same strategy as :func:`top_per_group`."""
    return _limit_per_group(df, within, order, 1, "_position").drop("_position")


def _limit_per_group(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    spark = df.sparkSession
    groupings = [within]
    if limit > settings.get_window_group_limit_threshold(spark):
        groupings.insert(
            0,
            [
                *within,
                pmod(
                    xxhash64(*df.columns), lit(settings.get_shuffle_partitions(spark))
                ),
            ],
        )
    for grouping in groupings:
        row_number = F.row_number().over(Window.partitionBy(*grouping).orderBy(*order))
        df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
    return df
