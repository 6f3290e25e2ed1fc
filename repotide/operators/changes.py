"""Compute the upserts and deletes between two table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

# Tombstone flag: a change row with this column set to true deletes its key.
DELETED = "_deleted"


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows inserted or updated in ``new_df``, plus a tombstone for each key found only in ``old_df``."""
    values = struct(*(name for name in new_df.columns if name not in key))
    return (
        new_df.select(*key, values.alias("_new"))
        .join(old_df.select(*key, values.alias("_old")), list(key), "full")
        .filter("NOT (_new <=> _old)")
        .select(*key, "_new.*", isnull("_new").alias(DELETED))
    )
