"""Assign values to buckets defined by sorted cut points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import ArrayType

from repotide.functions.constants import constant


def bucketise(df: DataFrame, cuts: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Replace each named column with its bucket index: the number of its ascending ``cuts`` at or below the value.

    Unlike MLlib's ``Bucketizer``, this supports any sortable type, including structs. It runs a binary search with one
    projection per bit of the result, which Spark compiles into a single stage. Each step embeds only the cut points it
    can compare against, so each cut point appears in the plan once.
    """
    schema = df.schema
    bucketed = df.withColumns(
        {f"{name}_value": col(name) for name in cuts} | dict.fromkeys(cuts, lit(0))
    )
    next_bit_sql = "2 * {0} + if(get({0}_cuts, {0}) <= {0}_value, 1, 0)"
    search_step = {name: expr(next_bit_sql.format(name)) for name in cuts}
    for bit in reversed(range(max(map(len, cuts.values())).bit_length())):
        pivots = slice(2**bit - 1, None, 2 ** (bit + 1))
        level = {
            f"{name}_cuts": constant(
                list(cuts[name][pivots]), ArrayType(schema[name].dataType)
            )
            for name in cuts
        }
        bucketed = bucketed.withColumns(level).withColumns(search_step)
    # Predicate pushdown would inline the whole search into a later filter, doubling the expression size at each step.
    # Passing the results through a single-row generator acts as an optimisation barrier.
    other_cols = [name for name in schema.names if name not in cuts]
    return bucketed.select(*other_cols, inline(array(struct(*cuts)))).select(
        *schema.names
    )
