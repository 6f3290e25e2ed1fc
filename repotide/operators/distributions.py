"""Compute exact order statistics from a histogram, so that each distinct value is processed once regardless of skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count
from repotide.operators.slices import slice_rows


def with_rank_counts(
    df: DataFrame, counters: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the group size as ``population``, plus ``<counter>_below`` and ``<counter>_equal`` for each counter.

    These count the rows in the group with a smaller value and with an equal value, the latter including the row itself.
    Values must not be null. The input is checkpointed eagerly.
    """
    df, num_rows = checkpoint_and_count(df)
    values = df.select(*within, posexplode(array(*counters)).alias("counter", "value"))
    bins = slice_rows(
        values.groupBy(*values.columns).count(),
        ["value"],
        within=[*within, "counter"],
        weight="count",
    )
    histograms, num_bins = checkpoint_and_count(
        bins.with_columns(below=bins.position() - 1, population=bins.group_size())
    )
    ranked = df
    for index, counter in enumerate(counters):
        renames = {
            "value": counter,
            "below": f"{counter}_below",
            "count": f"{counter}_equal",
        }
        ranks = (
            histograms.filter(col("counter") == index)
            .drop("counter")
            .withColumnsRenamed(renames)
        )
        ranked = skew_join(
            ranked.drop("population"),
            ranks,
            [*within, counter],
            at_most=num_rows,
            other_at_most=num_bins,
            like=df,
        )
    return ranked
