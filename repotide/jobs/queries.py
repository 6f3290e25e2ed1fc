"""Run a job on a data folder and read back its output.

If ``store_dir`` or another output folder is omitted, the job writes to a new folder in the shared scratch space.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from repotide.domain import AS_OF, SEED_LANGUAGE, TOP_PER_TOPIC
from repotide.ingestion.discovery import SearchConfig
from repotide.jobs import daily, export, ingest, loads, publish, snapshots, transform
from repotide.operators.lineage import scratch_folder
from repotide.schemas import (
    SNAPSHOT_HISTORY,
    RAW_CONTRIBUTORS,
    RAW_REPOS,
    REPO_SNAPSHOTS,
    REPOS,
    STORED_RELEASES,
)
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore

# Repository fetches are loaded in daily batches, contributor fetches in monthly batches.
_LAST_DAY = AS_OF - timedelta(days=1)
_THIS_MONTH = datetime(AS_OF.year, AS_OF.month, 1)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest the landed responses, rescore every repository, export the scored table and return the export."""
    export_dir = export_dir or scratch_folder(spark, "export")
    daily.run_daily(
        Inputs(spark, data_dir), TableStore.at(spark, store_dir), export_dir, as_of
    )
    return export.load_repos(spark, export_dir=export_dir)[1]


def ingest_repos(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
    language: str = SEED_LANGUAGE,
    per_topic: int = TOP_PER_TOPIC,
) -> DataFrame:
    """Upsert the top and rising repositories from the landed data, with their READMEs, and return the raw table."""
    store = TableStore.at(spark, store_dir)
    ingest.run_ingest(
        Inputs(spark, data_dir),
        store,
        as_of,
        SearchConfig(language, per_topic=per_topic),
    )
    return store.table(RAW_REPOS).read()


def build_repos_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Clean every repository, add metrics, scores and categories, and return the refreshed ``repos`` table."""
    store = TableStore.at(spark, store_dir)
    transform.run_transform(Inputs(spark, data_dir), store, as_of)
    return store.table(REPOS).read()


def export_and_load_repos(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Build and export the scored table, then return control totals for each load scenario.

    The scenarios are: both the store and the export available, only the export, and neither.
    """
    store = TableStore.at(spark, store_dir)
    export_dir = export_dir or scratch_folder(spark, "export")
    transform.run_transform(Inputs(spark, data_dir), store, as_of)
    export.export_repos(store, export_dir)
    scenarios = {
        "both": (store.folder, export_dir),
        "export_only": (None, export_dir),
        "neither": (None, None),
    }
    totals = []
    for scenario, folders in scenarios.items():
        source, repos = export.load_repos(spark, *folders)
        label_cols = lit(scenario).alias("situation"), lit(source).alias("source")
        totals.append(export.control_totals(repos).select(*label_cols, "*"))
    return reduce(DataFrame.union, totals)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
    dashboard_dir: str | None = None,
) -> DataFrame:
    """Build the scored table, publish all dashboard views and return the row count of each view."""
    dashboard_dir = dashboard_dir or scratch_folder(spark, "dashboard")
    repos = build_repos_table(spark, data_dir, as_of, store_dir)
    publish.publish_views(
        repos, Inputs(spark, data_dir).raw_contributors, dashboard_dir
    )
    row_counts = [
        view.select(lit(name).alias("view_name"), count("*").alias("row_count"))
        for name, view in publish.published_views(spark, dashboard_dir).items()
    ]
    return reduce(DataFrame.union, row_counts)


def upsert_raw_repos(
    spark: SparkSession,
    data_dir: str,
    since: datetime = _LAST_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert recent repository fetches by id and return the raw table with each row's merge action."""
    table = TableStore.at(spark, store_dir).table(RAW_REPOS)
    return loads.load_since(Inputs(spark, data_dir).raw_repos, table, since).actions()


def merge_contributors(
    spark: SparkSession,
    data_dir: str,
    since: datetime = _THIS_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert recent contributor fetches and return the table with merge actions and previous contribution counts."""
    table = TableStore.at(spark, store_dir).table(RAW_CONTRIBUTORS)
    return loads.load_since(
        Inputs(spark, data_dir).raw_contributors, table, since
    ).actions("contributions")


def merge_releases(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the release log in monthly batches, resuming from unfinished batches, and return the release table."""
    store = TableStore.at(spark, store_dir)
    loads.load_releases(Inputs(spark, data_dir).raw_releases, store)
    return store.table(STORED_RELEASES).read()


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Record a daily snapshot of every repository's counters and scores, and return the full history."""
    store = TableStore.at(spark, store_dir)
    snapshots.record_snapshot(Inputs(spark, data_dir), store, as_of)
    return store.daily_table(SNAPSHOT_HISTORY).read().drop("origin")


def backfill_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing daily snapshots from the fetch log and return the history with each row's ``origin``."""
    store = TableStore.at(spark, store_dir)
    snapshots.backfill(Inputs(spark, data_dir), store)
    return (
        store.daily_table(SNAPSHOT_HISTORY)
        .read()
        .select(*REPO_SNAPSHOTS.names, "origin")
    )


def trending_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Raise one alert per streak of days with star growth far above the prior week's, and return the alert table."""
    store = TableStore.at(spark, store_dir)
    snapshots.raise_alerts(Inputs(spark, data_dir), store)
    return store.table(snapshots.TRENDING_ALERTS).read()
