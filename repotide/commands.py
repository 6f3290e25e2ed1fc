"""CLI entry points for the jobs. Each parameter becomes an option, and each result is printed as JSON."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Literal

from pyspark.sql import SparkSession

from repotide import schemas
from repotide.dashboard.cards import repo_page
from repotide.domain import SEED_LANGUAGE, SEED_TOPICS, TOP_PER_TOPIC
from repotide.ingestion.discovery import SearchConfig
from repotide.jobs import loads, snapshots
from repotide.jobs.daily import run_daily
from repotide.jobs.export import export_repos, load_repos
from repotide.jobs.ingest import open_raw_repos, run_ingest
from repotide.jobs.migration import migrate_raw_repos
from repotide.jobs.publish import publish_views
from repotide.jobs.transform import raw_table, run_transform, stored_repos
from repotide.sources.inputs import FILES_PER_BATCH, Inputs
from repotide.sources.store import TableStore
from repotide.sources.versions import list_unused_data_folders
from repotide.streaming import fetches, releases, responses

# Maps each stream name to its start function and source tables.
STREAMS = {
    "ingest_pages": (responses.start_ingest, schemas.SEARCH_PAGES),
    "category_counts": (fetches.start_category_counts, schemas.RAW_REPOS),
    "rising_board": (fetches.start_rising_board, schemas.RAW_REPOS),
    "star_alerts": (fetches.start_star_alerts, schemas.RAW_REPOS),
    "daily_snapshots": (fetches.start_daily_snapshots, schemas.RAW_REPOS),
    "release_activity": (releases.start_release_activity, schemas.RAW_RELEASES),
    "crawl_health": (responses.start_crawl_health, schemas.SEARCH_PAGES),
    "readme_matches": (
        responses.start_readme_matches,
        schemas.SEARCH_PAGES,
        schemas.README_PAYLOADS,
    ),
}
FETCH_LOGS = {spec.name: spec for spec in (schemas.RAW_REPOS, schemas.RAW_CONTRIBUTORS)}


def daily(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    export_dir: str,
    as_of: datetime,
    language: str = SEED_LANGUAGE,
    topics: Sequence[str] = SEED_TOPICS,
    per_topic: int = TOP_PER_TOPIC,
) -> dict:
    """Ingest the landed responses, rescore every repository and export the scored table."""
    search_config = SearchConfig(language, tuple(topics), per_topic)
    return asdict(
        run_daily(
            Inputs(spark, data_dir),
            TableStore(spark, store_dir),
            export_dir,
            as_of,
            search_config,
        )
    )


def ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    as_of: datetime,
    language: str = SEED_LANGUAGE,
    topics: Sequence[str] = SEED_TOPICS,
    per_topic: int = TOP_PER_TOPIC,
) -> dict:
    """Upsert the top and rising landed repositories, with their READMEs, into the raw table."""
    search_config = SearchConfig(language, tuple(topics), per_topic)
    return asdict(
        run_ingest(
            Inputs(spark, data_dir), TableStore(spark, store_dir), as_of, search_config
        )
    )


def transform(
    spark: SparkSession, data_dir: str, store_dir: str, as_of: datetime
) -> dict:
    """Clean all repositories, compute their metrics, scores and categories, and overwrite the scored table."""
    return {
        "repos_written": run_transform(
            Inputs(spark, data_dir), TableStore(spark, store_dir), as_of
        )
    }


def export(spark: SparkSession, store_dir: str, export_dir: str) -> dict:
    """Export the scored table as plain Parquet."""
    return asdict(export_repos(TableStore(spark, store_dir), export_dir))


def publish(
    spark: SparkSession, data_dir: str, store_dir: str, dashboard_dir: str
) -> dict:
    """Materialise all dashboard views from the current scored table."""
    store = TableStore(spark, store_dir)
    contributors = raw_table(Inputs(spark, data_dir), store, schemas.RAW_CONTRIBUTORS)
    return publish_views(stored_repos(store), contributors, dashboard_dir)


def page(
    spark: SparkSession,
    full_name: str,
    data_dir: str,
    store_dir: str,
    export_dir: str | None = None,
) -> dict | None:
    """Show a repository's metrics, top contributors and README from the scored table, falling back to its export."""
    contributors = raw_table(
        Inputs(spark, data_dir), TableStore(spark, store_dir), schemas.RAW_CONTRIBUTORS
    )
    row = repo_page(
        load_repos(spark, store_dir, export_dir)[1], contributors, [full_name]
    ).first()
    return row and row.asDict()


def snapshot(
    spark: SparkSession, data_dir: str, store_dir: str, as_of: datetime
) -> dict:
    """Add the day's counters and scores to the snapshot history."""
    return {
        "rows_written": snapshots.record_snapshot(
            Inputs(spark, data_dir), TableStore(spark, store_dir), as_of
        )
    }


def backfill(spark: SparkSession, data_dir: str, store_dir: str) -> dict:
    """Backfill missing days in the snapshot history from the fetch log."""
    return {
        "rows_written": snapshots.backfill(
            Inputs(spark, data_dir), TableStore(spark, store_dir)
        )
    }


def alerts(spark: SparkSession, data_dir: str, store_dir: str) -> dict:
    """Sync the trending alerts table with the snapshot history."""
    return {
        "alerts_changed": snapshots.raise_alerts(
            Inputs(spark, data_dir), TableStore(spark, store_dir)
        )
    }


def load_fetches(
    spark: SparkSession,
    table: Literal[*FETCH_LOGS],
    data_dir: str,
    store_dir: str,
    since: datetime,
) -> dict:
    """Upsert repository or contributor records fetched since the given time into their stored table."""
    spec = FETCH_LOGS[table]
    result = loads.load_since(
        Inputs(spark, data_dir).read(spec),
        TableStore(spark, store_dir).table(spec),
        since,
    )
    return {"rows_written": result.rows_written}


def load_releases(spark: SparkSession, data_dir: str, store_dir: str) -> dict:
    """Merge the months of release fetches that are not in the store yet."""
    return {
        "months_merged": loads.load_releases(
            Inputs(spark, data_dir).raw_releases, TableStore(spark, store_dir)
        )
    }


def migrate(spark: SparkSession, layout_dirs: Sequence[str], store_dir: str) -> dict:
    """Overwrite the raw table with rows from Parquet folders, each with its own legacy schema."""
    legacy_dfs = [spark.read.parquet(folder) for folder in layout_dirs]
    return {"rows_written": migrate_raw_repos(legacy_dfs, TableStore(spark, store_dir))}


def stream(
    spark: SparkSession,
    name: Literal[*STREAMS],
    data_dir: str,
    store_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> dict:
    """Process all available files and stop, or keep running with a trigger interval such as '1 minute'."""
    reader = Inputs(spark, data_dir)
    store = TableStore(spark, store_dir)
    start_query, *source_specs = STREAMS[name]
    if start_query is responses.start_ingest:
        open_raw_repos(reader, store)
    query = start_query(
        *(reader.stream(spec, files_per_batch) for spec in source_specs), store, every
    )
    query.awaitTermination()
    return {"last_micro_batch": query.lastProgress and query.lastProgress.batchId}


def compact(spark: SparkSession, store_dir: str) -> dict:
    """Rewrite the batch jobs' tables with their upserts applied, so that reads need only a plain scan."""
    store = TableStore(spark, store_dir)
    return {
        "compacted": [
            spec.name for spec in schemas.KEYED_TABLES if store.table(spec).compact()
        ]
    }


def unused(spark: SparkSession, folders: Sequence[str]) -> dict:
    """List data folders in stores, exports or dashboards referenced only by older versions. Nothing is deleted."""
    return {
        "unused": [
            path
            for folder in folders
            for path in list_unused_data_folders(spark, folder)
        ]
    }
