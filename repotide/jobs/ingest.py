"""Ingest landed responses into the store's raw table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from repotide.functions.times import time_literal
from repotide.ingestion.discovery import POOL_COLUMNS, SearchConfig, select_batch
from repotide.ingestion.readmes import attach_readmes
from repotide.ingestion.search_pages import (
    newest_results,
    quarantine,
    materialize_entries,
)
from repotide.operators.concurrency import run_concurrently
from repotide.operators.joins import filter_by_keys
from repotide.operators.lineage import checkpoint_and_count
from repotide.plans.cleaning import current_repos
from repotide.schemas import RAW_REPOS, README_PAYLOADS, SEARCH_PAGES
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Row counts for one ingest run."""

    rows_ingested: int
    readmes_from_cache: int
    quarantined: int


def open_raw_repos(data: Inputs, store: TableStore) -> VersionedTable:
    """Open the store's raw table. A new table is seeded with the latest logged fetch of each repository."""
    table = store.table(RAW_REPOS)
    table.start_from(current_repos(data.read_or_empty(RAW_REPOS)))
    return table


def run_ingest(
    data: Inputs,
    store: TableStore,
    as_of: datetime,
    search: SearchConfig = SearchConfig(),
) -> IngestReport:
    """Select the top and rising repositories from the landed pages, attach their READMEs and upsert them by id.

    Selection reads only a few columns. The landed results, stored rows and landed READMEs are then filtered to the
    selected ids at scan time, so only the batch's text is shuffled and written.
    """

    def prepare_store() -> VersionedTable:
        store.initialise()
        return open_raw_repos(data, store)

    table, entries = run_concurrently(
        store.spark,
        prepare_store,
        lambda: materialize_entries(data.read_or_empty(SEARCH_PAGES)),
    )
    (rows_written, cache_hits), rows_quarantined = run_concurrently(
        store.spark,
        lambda: _upsert_batch(data, table, entries, as_of, search),
        lambda: quarantine(entries, store),
    )
    report = IngestReport(rows_written, cache_hits, rows_quarantined)
    log.info("%s", report)
    return report


def _upsert_batch(
    data: Inputs,
    table: VersionedTable,
    entries: DataFrame,
    as_of: datetime,
    search: SearchConfig,
) -> tuple[int, int]:
    """Upsert the selected repositories and return the counts of rows written and README cache hits."""
    pool = newest_results(entries).select(*POOL_COLUMNS)
    batch_ids, batch_size = checkpoint_and_count(
        select_batch(pool, search, as_of).select("id")
    )
    batch = newest_results(filter_by_keys(entries, batch_ids, batch_size)).withColumn(
        "fetched_at", time_literal(as_of)
    )
    existing_repos = filter_by_keys(table.read(), batch_ids, batch_size)
    payloads = filter_by_keys(
        data.read_or_empty(README_PAYLOADS), batch_ids.toDF("repo_id"), batch_size
    )
    enriched_batch = attach_readmes(batch, existing_repos, payloads, as_of)

    readme_metrics = Observation()
    rows_written = table.upsert(
        enriched_batch.observe(
            readme_metrics, count_if(col("source") == "cache").alias("cached")
        )
    )
    return rows_written, readme_metrics.get["cached"]
