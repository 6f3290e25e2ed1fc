"""Run a streaming query over the files available in a data directory and return its output table.

Calls that share a ``store_dir`` resume from the previous checkpoint and read only new files. Without a ``store_dir``,
the stream starts from the beginning with a new store in the shared scratch space.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.domain import AS_OF
from repotide.jobs.ingest import open_raw_repos
from repotide.schemas import RAW_RELEASES, RAW_REPOS, README_PAYLOADS, SEARCH_PAGES
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore
from repotide.streaming import fetches, releases, responses


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all available search results into the raw table, without per-topic limits."""
    reader = Inputs(spark, data_dir)
    store = TableStore.at(spark, store_dir)
    raw_table = open_raw_repos(reader, store)
    responses.start_ingest(reader.stream(SEARCH_PAGES), store).awaitTermination()
    return raw_table.read()


def stream_category_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return repository, star and archived repository counts per category, based on the latest fetches."""
    store = TableStore.at(spark, store_dir)
    fetches.start_category_counts(
        Inputs(spark, data_dir).stream(RAW_REPOS), store
    ).awaitTermination()
    return store.table(fetches.CATEGORY_COUNTS).read()


def stream_rising_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the top 20 recently created repositories in each category by stars per day."""
    store = TableStore.at(spark, store_dir)
    fetches.start_rising_board(
        Inputs(spark, data_dir).stream(RAW_REPOS), store, as_of=as_of
    ).awaitTermination()
    return store.table(fetches.RISING_BOARD).read()


def stream_star_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the fetches that show a spike in a repository's stars since its previous fetch."""
    store = TableStore.at(spark, store_dir)
    fetches.start_star_alerts(
        Inputs(spark, data_dir).stream(RAW_REPOS), store
    ).awaitTermination()
    return store.table(fetches.STAR_ALERTS).read()


def stream_daily_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return daily snapshots built from the fetch stream. Late-arriving fetches update past days."""
    store = TableStore.at(spark, store_dir)
    fetches.start_daily_snapshots(
        Inputs(spark, data_dir).stream(RAW_REPOS), store
    ).awaitTermination()
    return store.table(fetches.LIVE_SNAPSHOTS).read()


def stream_release_activity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return release counts per sliding seven-day window, using only the latest state of each release."""
    store = TableStore.at(spark, store_dir)
    releases.start_release_activity(
        Inputs(spark, data_dir).stream(RAW_RELEASES), store
    ).awaitTermination()
    return store.table(releases.RELEASE_ACTIVITY).read()


def stream_crawl_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the crawl runs per topic, with counts of successful, throttled and failed requests."""
    store = TableStore.at(spark, store_dir)
    responses.start_crawl_health(
        Inputs(spark, data_dir).stream(SEARCH_PAGES), store
    ).awaitTermination()
    return store.table(responses.CRAWL_RUNS).read()


def stream_readme_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each search result with the first README fetched within the following hour, if any."""
    reader = Inputs(spark, data_dir)
    store = TableStore.at(spark, store_dir)
    responses.start_readme_matches(
        reader.stream(SEARCH_PAGES), reader.stream(README_PAYLOADS), store
    ).awaitTermination()
    return store.table(responses.README_MATCHES).read()
