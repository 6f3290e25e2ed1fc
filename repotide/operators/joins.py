"""Joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from repotide import settings

# Hot keys are detected from a sample sized to contain about this many rows of a key at the hot key threshold.
_SAMPLED_ROWS = 50

# Only this many of the most frequent keys are salted. Any other key has under a ten-thousandth of the rows.
_MAX_HOT_KEYS = 10_000

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def has_fixed_width(df: DataFrame) -> bool:
    """Return whether every column has a fixed-width type (counted as eight bytes), unlike strings or arrays."""
    return all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema)


def fits_broadcast(df: DataFrame, at_most: int | None) -> bool:
    """Return whether ``at_most`` rows of ``df`` are guaranteed to fit within the session's broadcast threshold."""
    if at_most is None or not has_fixed_width(df):
        return False
    return at_most * 8 * (len(df.schema) + 1) <= settings.get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, at_most: int | None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes :func:`fits_broadcast`."""
    return broadcast(df) if fits_broadcast(df, at_most) else df


@dataclass(frozen=True)
class SaltedRows:
    """The large side of a join, with each hot key spread over ``lanes`` salt buckets. See :func:`salt_hot_keys`."""

    rows: DataFrame
    key: tuple[str, ...]
    lanes: Column | None = None

    @property
    def _join_key(self) -> list[str]:
        return list(self.key) if self.lanes is None else [*self.key, "_lane"]

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join, replicating the hot key rows of ``other`` to each salt bucket."""
        if self.lanes is None:
            return self.rows.join(other, self._join_key, how)
        replicated = other.withColumn(
            "_lane", explode(sequence(lit(0), self.lanes - 1))
        )
        return self.rows.join(replicated, self._join_key, how).drop("_lane")

    def with_key_count(self, output_col: str) -> DataFrame:
        """Add the row count per key as ``output_col``. Keys must not be null.

        Rows are shuffled once and counted within their partition. Only hot keys need a separate aggregation.
        """
        counted = self.rows.withColumn(
            output_col, F.count("*").over(Window.partitionBy(*self._join_key))
        )
        if self.lanes is None:
            return counted
        hot_key_totals = (
            self.rows.filter(self.lanes > 1)
            .groupBy(*self.key)
            .agg(F.count("*").alias("_total"))
        )
        counted = replace(self, rows=counted).join(hot_key_totals, "left")
        return counted.withColumn(output_col, coalesce("_total", output_col)).drop(
            "_total"
        )

    def spread(self) -> SaltedRows:
        """Use all shuffle partitions for a fan-out join, which Spark would otherwise size by its small input."""
        num_partitions = settings.get_shuffle_partitions(self.rows.sparkSession)
        return replace(
            self, rows=self.rows.repartition(num_partitions, *self._join_key)
        )

    def cached(self) -> SaltedRows:
        """Repartition and sort by the join key, then cache, so that repeated joins shuffle only the other side."""
        return replace(
            self,
            rows=self.spread().rows.sortWithinPartitions(*self._join_key).persist(),
        )


def salt_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    *,
    at_most: int | None = None,
    like: DataFrame | None = None,
    hot_above: int | None = None,
) -> SaltedRows:
    """Detect the hot keys of ``df`` with a sampling job and salt each according to its frequency.

    The salt is a hash of the row's values and partition id, so duplicate rows are also distributed and a retried task
    assigns the same salts.

    :param at_most: an upper bound on the row count per key, such as the total row count. If it does not exceed the hot
        key threshold, the sampling job is skipped.
    :param like: a DataFrame with the same keys that is cheaper to sample than ``df``.
    :param hot_above: the row count above which a key is hot. Overrides the session setting.
    """
    threshold = hot_above or settings.get_hot_key_threshold(df.sparkSession)
    if at_most is not None and at_most <= threshold:
        return SaltedRows(df, tuple(key))
    # Hash keys as strings so that both sides of the join get the same hash even if their column types differ.
    key_hash = xxhash64(*(col(name).cast("string") for name in key))
    hot_keys = _hot_keys_by_salt_count(
        df if like is None else like, key_hash, threshold
    )
    if not hot_keys:
        return SaltedRows(df, tuple(key))
    salt_count = coalesce(
        *(when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()),
        lit(1),
    )
    salt = pmod(F.hash(spark_partition_id(), *df.columns), salt_count)
    return SaltedRows(df.withColumn("_lane", salt), tuple(key), salt_count)


def _hot_keys_by_salt_count(
    df: DataFrame, key_hash: Column, threshold: int
) -> dict[int, list[int]]:
    """Return the hashes of the hot keys, grouped by their number of salt buckets (a power of four)."""
    sample_threshold = min(threshold, _SAMPLED_ROWS)
    top_keys = (
        df.sample(sample_threshold / threshold, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    hot_keys = defaultdict(list)
    for key, sample_count in top_keys:
        salts_needed = min(
            4 * sample_count / sample_threshold,
            8 * settings.get_shuffle_partitions(df.sparkSession),
        )
        hot_keys[4 ** math.ceil(math.log(salts_needed, 4))].append(key)
    return hot_keys


def skew_join(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
    other_at_most: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform ``df.join(other, key, how)``, handling skewed join keys in ``df``.

    If ``other_at_most`` shows that ``other`` is small enough, it is broadcast and ``df`` is not shuffled. Otherwise
    ``df`` is salted, which costs an extra scan; see :func:`salt_hot_keys` for ``at_most`` and ``like``.
    """
    if fits_broadcast(other, other_at_most):
        return df.join(broadcast(other), list(key), how)
    return salt_hot_keys(df, key, at_most=at_most, like=like).join(other, how)


def filter_by_keys(df: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join ``df`` with at most ``max_keys`` keys. A small key set is broadcast to filter during the scan."""
    return skew_join(df, keys, keys.columns, "left_semi", other_at_most=max_keys)
