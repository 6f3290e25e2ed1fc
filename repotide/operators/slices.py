"""Window functions for groups that are too large for one task.

A standard window processes a whole group in one task. This module samples the data to detect large groups and
range-partitions each of them by its sort order into slices of roughly equal size. The window then runs per group *and
slice*. Cross-slice state, such as the number of preceding rows, is derived from one summary row per slice.

Sampling only affects load balancing: results are exact for any slice boundaries. Small groups are not split, so data
without a large group costs one standard window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from repotide import settings
from repotide.functions.constants import constant
from repotide.operators.buckets import bucketise
from repotide.operators.lineage import checkpoint_and_count

# Sort keys, each ascending with nulls first. Together they must be unique within a group.
Order = Sequence[Column | str]

# Cap the sample size regardless of input size. Only one boundary and one summary per slice are collected to the driver.
_MAX_SLICES = 16_000
_SAMPLES_PER_SLICE = 20

# Slices are hash-partitioned across tasks, so several slices per task are needed to balance the load.
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class _SliceSpec:
    """A sort order with its slice id column, its slice boundaries, and the slice id range of each split group."""

    order: Order
    column: str
    cuts: list[dict]
    cut_groups: list[range]

    def lookup(self, values_by_slice: dict[int, object], data_type: DataType) -> Column:
        """Look up the value for the row's slice id, or null if there is none."""
        values = [
            values_by_slice.get(slice_id)
            for slice_id in range(max(values_by_slice, default=0) + 1)
        ]
        return get(constant(values, ArrayType(data_type)), self.column)


@dataclass(frozen=True)
class SlicedRows:
    """Checkpointed ``rows`` with their slice ids, and window functions over them. Created by :func:`slice_rows`.

    ``unsliced`` reads the same checkpoint without computing slice ids.
    """

    rows: DataFrame
    unsliced: DataFrame
    within: Sequence[str]
    slicings: Sequence[_SliceSpec]
    weight: str | None = None

    def position(self, order_index: int = 0) -> Column:
        """Return the row's 1-based position within its group, by the sort order at ``order_index``."""
        spec, offsets = self.slicings[order_index], {}
        for slice_ids in spec.cut_groups:
            for slice_id in slice_ids[1:]:
                offsets[slice_id] = (
                    offsets.get(slice_id - 1, 0)
                    + self._sizes[order_index, slice_id - 1]
                )
        window = self._window(spec)
        local_rank = (
            F.sum(self.weight).over(window) - self._weight + 1
            if self.weight
            else row_number().over(window)
        )
        return local_rank + coalesce(spec.lookup(offsets, LongType()), lit(0))

    def group_size(self) -> Column:
        """Return the number of rows in the row's group."""
        spec, totals = self.slicings[0], {}
        for slice_ids in spec.cut_groups:
            totals |= dict.fromkeys(
                slice_ids, sum(self._sizes[0, slice_id] for slice_id in slice_ids)
            )
        if totals and not self.within:
            return spec.lookup(totals, LongType())
        local_size = F.sum(self._weight).over(
            Window.partitionBy(*self.within, spec.column)
        )
        return coalesce(spec.lookup(totals, LongType()), local_size)

    def previous(self, column: str) -> Column:
        """Return the previous non-null value of ``column`` within the group."""
        return self._nearest(column, earlier=True)

    def following(self, column: str) -> Column:
        """Return the next non-null value of ``column`` within the group."""
        return self._nearest(column, earlier=False)

    def with_columns(self, **columns: Column) -> DataFrame:
        """Add the given columns and drop the internal slice id columns."""
        return self.rows.withColumns(columns).drop(
            *(spec.column for spec in self.slicings)
        )

    def along(self, order_index: int, df: DataFrame) -> DataFrame:
        """Slice and repartition ``df`` (:attr:`unsliced` plus any added columns) for a window over one sort order.

        The partition count is explicit: sort keys alone compress so well that Spark would coalesce to a few partitions.
        """
        spec = self.slicings[order_index]
        num_partitions = settings.get_shuffle_partitions(df.sparkSession)
        keyed_df = df.withColumn(spec.column, _sort_key(self.within, spec.order))
        return bucketise(keyed_df, {spec.column: spec.cuts}).repartition(
            num_partitions, *self.within, spec.column
        )

    def narrowed_to(self, subset_df: DataFrame) -> SlicedRows:
        """Reuse the same slices for a subset of :attr:`rows`, so a second window needs no additional shuffle."""
        return replace(self, rows=subset_df)

    @property
    def _weight(self) -> Column:
        return col(self.weight) if self.weight else lit(1)

    def _window(self, spec: _SliceSpec) -> WindowSpec:
        return Window.partitionBy(*self.within, spec.column).orderBy(*spec.order)

    def _cut_rows(self) -> DataFrame:
        """Return the rows of the split groups. The same groups are split for every sort order."""
        spec = self.slicings[0]
        split_flags = {
            slice_id: 1 for slice_ids in spec.cut_groups for slice_id in slice_ids
        }
        return (
            self.rows.filter(spec.lookup(split_flags, LongType()).isNotNull())
            if self.within
            else self.rows
        )

    @cached_property
    def _sizes(self) -> Counter:
        """Row counts keyed by sort order index and slice id."""
        slice_ids = posexplode(array(*(spec.column for spec in self.slicings)))
        sizes_df = (
            self._cut_rows()
            .select(slice_ids, self._weight.alias("size"))
            .groupBy("pos", "col")
            .sum("size")
        )
        return Counter(
            {
                (order_index, slice_id): size
                for order_index, slice_id, size in sizes_df.collect()
            }
        )

    def _nearest(self, column: str, earlier: bool) -> Column:
        """Return the non-null lag or lead within the slice, falling back to the nearest slice that has a value."""
        spec = self.slicings[0]
        local_value = expr(
            f"{'lag' if earlier else 'lead'}({column}) IGNORE NULLS"
        ).over(self._window(spec))
        if not spec.cut_groups:
            return local_value
        edge_agg = (max_by if earlier else min_by)(column, struct(*spec.order))
        edge_values = dict(
            self._cut_rows()
            .filter(isnotnull(column))
            .groupBy(spec.column)
            .agg(edge_agg)
            .collect()
        )
        fill_values = {}
        for slice_ids in spec.cut_groups:
            nearest = None
            for slice_id in slice_ids if earlier else reversed(slice_ids):
                fill_values[slice_id], nearest = nearest, edge_values.get(
                    slice_id, nearest
                )
        return coalesce(
            local_value, spec.lookup(fill_values, self.rows.schema[column].dataType)
        )


def slice_rows(
    df: DataFrame, *orders: Order, within: Sequence[str] = (), weight: str | None = None
) -> SlicedRows:
    """Checkpoint and sample ``df``, then split its large groups into slices for each of the sort ``orders``.

    Without ``within``, all rows form one group. Null is a valid group key. With a ``weight`` column, each row occupies
    that many positions.
    """
    spark = df.sparkSession
    df, row_count = checkpoint_and_count(df)
    num_slices = min(
        _SLICES_PER_TASK * settings.get_shuffle_partitions(spark), _MAX_SLICES
    )
    hot_key_threshold = settings.get_hot_key_threshold(spark)
    slice_size = max(row_count / num_slices, hot_key_threshold / _SLICES_PER_TASK, 1)
    stride = min(_SAMPLES_PER_SLICE, int(slice_size))

    keys = {
        f"_slice{index}": _sort_key(within, order) for index, order in enumerate(orders)
    }
    keyed_df = df.withColumns(keys)
    sample_df = keyed_df.sample(stride / slice_size, seed=0)
    large_groups = (
        _inner_boundaries(sample_df, within, list(keys), stride)
        if row_count > hot_key_threshold
        else []
    )
    boundaries, specs = {}, []
    for column, order in zip(keys, orders):
        boundaries[column], slice_ranges = _add_outer_boundaries(
            [group[column] for group in large_groups], len(within)
        )
        specs.append(_SliceSpec(order, column, boundaries[column], slice_ranges))
    return SlicedRows(bucketise(keyed_df, boundaries), df, within, specs, weight)


def _sort_key(within: Sequence[str], order: Order) -> Column:
    """Build a struct of group keys, a 0 sentinel and sort keys. A -1 or 1 sentinel sorts before or after the group."""
    parts = [
        col(part) if isinstance(part, str) else part
        for part in (*within, lit(0), *order)
    ]
    return struct(*(part.alias(f"part{index}") for index, part in enumerate(parts)))


def _inner_boundaries(
    sample_df: DataFrame, within: Sequence[str], keys: Sequence[str], stride: int
) -> list[Row]:
    """Collect every ``stride``-th sorted value of each key, for each group with more than ``stride`` sampled rows."""

    def select_boundaries(key: str) -> Column:
        return F.filter(
            sort_array(collect_list(key)),
            lambda _, index: (index > 0) & (index % stride == 0),
        )

    boundaries_df = sample_df.groupBy(*within).agg(
        *(select_boundaries(key).alias(key) for key in keys)
    )
    return boundaries_df.filter(F.size(keys[0]) > 0).select(*keys).collect()


def _add_outer_boundaries(
    inner_boundaries: list[list[Row]], num_group_keys: int
) -> tuple[list[dict], list[range]]:
    """Add each group's lower and upper boundary. Return all boundaries sorted, and each group's slice id range."""
    by_group = {} if num_group_keys else {(): []}
    by_group |= {inner[0][:num_group_keys]: inner for inner in inner_boundaries}
    boundaries, slice_ranges = [], []
    for group, inner in sorted(
        by_group.items(),
        key=lambda item: [(part is not None, part) for part in item[0]],
    ):
        slice_ranges.append(
            range(len(boundaries) + 1, len(boundaries) + len(inner) + 2)
        )
        boundaries += [(*group, -1), *inner, (*group, 1)]
    return [
        {f"part{index}": part for index, part in enumerate(boundary)}
        for boundary in boundaries
    ], slice_ranges
