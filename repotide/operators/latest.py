"""Deduplicate an append-only log to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by, struct

from repotide.operators.joins import has_fixed_width
from repotide.operators.lineage import checkpoint
from repotide.operators.ordering import first_per_group


def latest(
    log: DataFrame, key: Sequence[str], order: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the latest row for each key according to ``order``. Tied rows must be exact duplicates.

    Each task shuffles at most one row per key, so hot keys do not cause skew. For streaming input, the latest row is
    kept in Spark's state store, and update output mode emits it for each key seen in the micro-batch.
    """
    values = log.drop(*key)
    if log.isStreaming or (len(order) == 1 and has_fixed_width(values)):
        # Fixed-width types allow hash aggregation, which avoids a sort.
        version = struct(*order) if len(order) > 1 else order[0]
        latest_values = (max_by(name, version).alias(name) for name in values.columns)
        return log.groupBy(*key).agg(*latest_values).select(*log.columns)
    return first_per_group(log, key, [desc(name) for name in order])


def resolve_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("fetched_at",),
) -> tuple[DataFrame, DataFrame]:
    """Return the ``incoming`` rows to upsert and the ``stored`` rows they replace.

    Both inputs must have one row per key. An incoming row is upserted if its key is new or the stored row is older.
    Only stored rows with an incoming key are needed, so filter ``stored`` to those keys first.
    """
    version = struct(*order)
    stored_at = col("_stored_at")
    existing = stored.select(
        *key, version.alias("_stored_at"), struct(*stored.columns).alias("_stored")
    )
    upserts = checkpoint(
        incoming.join(existing, list(key), "left").filter(
            stored_at.isNull() | (version > stored_at)
        )
    )
    return upserts.drop("_stored_at", "_stored"), upserts.filter(
        stored_at.isNotNull()
    ).select("_stored.*")
