"""Queries over the landed responses and the fetch log in a data directory.

When ``store_dir`` is provided, tables that jobs have written there take precedence over the landed tables.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.domain import AS_OF, SEED_LANGUAGE, TOP_PER_TOPIC
from repotide.ingestion import discovery, readmes, search_pages
from repotide.ingestion.discovery import SearchConfig
from repotide.operators.lineage import checkpoint
from repotide.plans.cleaning import clean_repos, current_repos
from repotide.schemas import QUARANTINE
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore
from repotide.sources.tracked import StoreOverlayReader

log = logging.getLogger(__name__)


def parse_search_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each search result into a typed repository row and quarantine invalid records."""
    entries = search_pages.materialize_entries(Inputs(spark, data_dir).search_pages)
    search_pages.quarantine(entries, TableStore.at(spark, store_dir))
    return search_pages.distinct_results(entries)


def search_page_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses and results, and return them with their rejection reasons."""
    store = TableStore.at(spark, store_dir)
    search_pages.quarantine(
        search_pages.page_entries(Inputs(spark, data_dir).search_pages), store
    )
    return store.table(QUARANTINE).read().drop("raw_text")


def decode_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed README response. The text is empty if the download or decoding failed."""
    decoded_readmes = readmes.decoded(
        search_pages.distinct_responses(Inputs(spark, data_dir).readme_payloads)
    )
    return decoded_readmes.select(
        "response_id", "repo_id", "fetched_at", "outcome", "readme_content"
    )


def topic_top_repos(
    spark: SparkSession,
    data_dir: str,
    language: str = SEED_LANGUAGE,
    per_topic: int = TOP_PER_TOPIC,
) -> DataFrame:
    """Return the most starred repositories in a language for each seed topic."""
    pool = current_repos(Inputs(spark, data_dir).raw_repos)
    top_starred = discovery.top_repos(pool, SearchConfig(language, per_topic=per_topic))
    return top_starred.select(
        "topic", "position", "id", "full_name", "stars", "is_first"
    )


def rising_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    language: str = SEED_LANGUAGE,
) -> DataFrame:
    """Return the recently created repositories in a language that gain stars fastest across the seed topics."""
    rising = discovery.rising_repos(
        current_repos(Inputs(spark, data_dir).raw_repos), SearchConfig(language), as_of
    )
    return rising.select(
        "position", "id", "full_name", "topic", "stars", "age_days", "proxy_score"
    )


def select_ingest_batch(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    language: str = SEED_LANGUAGE,
    per_topic: int = TOP_PER_TOPIC,
) -> DataFrame:
    """Return the landed repositories an ingest run would select, with the search pass and topic that selected each."""
    latest_results = search_pages.newest_results(
        search_pages.page_entries(Inputs(spark, data_dir).search_pages)
    )
    pool = latest_results.select(*discovery.POOL_COLUMNS, "full_name", "response_id")
    batch = discovery.select_batch(
        pool, SearchConfig(language, per_topic=per_topic), as_of
    )
    return batch.select("id", "source", "topic", "full_name", "stars", "response_id")


def attach_readmes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the cached or downloaded README for every landed repository, and log cache hit and miss counts."""
    reader = StoreOverlayReader(spark, data_dir, store_dir)
    repo_ids = (
        search_pages.results(search_pages.page_entries(reader.search_pages))
        .select("id")
        .distinct()
    )
    repo_readmes = readmes.attach_readmes(
        checkpoint(repo_ids), reader.raw_repos, reader.readme_payloads, as_of
    )
    cache_counts = repo_readmes.selectExpr(
        "count_if(source = 'cache')", "count_if(source != 'cache')"
    ).first()
    log.info("READMEs: %d cached, %d needed a download", *cache_counts)
    return repo_readmes


def readme_download_queue(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the landed repositories whose README the crawler should download next, with the reason for each."""
    reader = StoreOverlayReader(spark, data_dir, store_dir)
    latest_results = search_pages.newest_results(
        search_pages.page_entries(reader.search_pages)
    )
    return readmes.download_queue(
        latest_results, reader.raw_repos, reader.readme_payloads, as_of
    )


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stale_days: int = 7,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the tracked repositories the crawler should refetch because their scores are based on stale metrics."""
    return discovery.refetch_queue(
        clean_repos(StoreOverlayReader(spark, data_dir, store_dir).raw_repos),
        as_of,
        stale_days,
    )


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, duplicate and new crawl results per day, topic and search pass."""
    reader = Inputs(spark, data_dir)
    return search_pages.crawl_audit(reader.search_pages, reader.raw_repos)
