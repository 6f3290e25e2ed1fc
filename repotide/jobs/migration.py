"""Migrate raw repository files with legacy schemas into a store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from repotide.operators.validation import conform_to_schema, schema_differences
from repotide.schemas import RAW_REPOS
from repotide.sources.store import HAS_DUPLICATES, TableStore

log = logging.getLogger(__name__)


def migrate_raw_repos(source_dfs: Sequence[DataFrame], store: TableStore) -> int:
    """Overwrite the raw table with the union of ``source_dfs``, one per source schema, and return the row count.

    Columns are matched by name. Missing columns get their declared defaults, while nulls in existing columns are
    preserved; reading all files with one merged schema could not distinguish the two cases. Duplicates are retained
    until the first upsert into the table deduplicates it to the latest fetch of each repository.
    """
    for df in source_dfs:
        for difference in schema_differences(df, RAW_REPOS):
            log.info("Migrating %s", difference)
    migrated = reduce(
        DataFrame.union, (conform_to_schema(df, RAW_REPOS) for df in source_dfs)
    )
    row_count = store.table(RAW_REPOS).replace(
        migrated, progress={HAS_DUPLICATES: True}
    )
    store.initialise()
    log.info("Migrated %d rows", row_count)
    return row_count
