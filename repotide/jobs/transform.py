"""Rebuild the store's scored table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from repotide.functions.times import naive_utc
from repotide.plans.scoring import repos_table, scored_repos
from repotide.schemas import RAW_CONTRIBUTORS, RAW_RELEASES, RAW_REPOS, REPOS, TableSpec
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore
from repotide.sources.tracked import StoreOverlayReader

log = logging.getLogger(__name__)


def raw_table(data: Inputs, store: TableStore, spec: TableSpec) -> DataFrame:
    """Read a raw table from the store, falling back to the data folder if no job has loaded it yet."""
    reader = StoreOverlayReader(data.spark, data.folder, store.folder)
    return reader.read(spec) if spec is RAW_REPOS else reader.read_or_empty(spec)


def run_transform(data: Inputs, store: TableStore, as_of: datetime) -> int:
    """Score every repository, overwrite the ``repos`` table and return the row count.

    Scores are relative to the whole population, so a full refresh is required. A null or duplicate id, or a null
    name, fails validation and leaves the existing table unchanged.
    """
    raw_dfs = (
        raw_table(data, store, spec)
        for spec in (RAW_REPOS, RAW_CONTRIBUTORS, RAW_RELEASES)
    )
    progress = {"as_of": naive_utc(as_of).isoformat()}
    row_count = store.table(REPOS).replace(
        repos_table(*raw_dfs, as_of), validate=True, progress=progress
    )
    log.info("Wrote %d scored repositories", row_count)
    return row_count


def stored_repos(store: TableStore) -> DataFrame:
    """Read the scored table. Raise if it was never written, so that a wrong path cannot wipe the published data."""
    table = store.table(REPOS)
    if not table.is_written():
        raise FileNotFoundError(
            f"{store.folder} has no scored table. Run the transform first."
        )
    return table.read()


def scores_as_of(
    data: Inputs, store: TableStore, as_of: datetime, columns: Sequence[str]
) -> DataFrame:
    """Read a narrow projection of the scored table if it was built for ``as_of``, otherwise recompute it."""
    table = store.table(REPOS)
    if table.progress.get("as_of") == naive_utc(as_of).isoformat():
        return table.read().select(*columns)
    return scored_repos(
        raw_table(data, store, RAW_REPOS),
        raw_table(data, store, RAW_RELEASES),
        as_of,
        columns,
    )
