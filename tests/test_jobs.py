"""Tests for batch job idempotency, failure recovery and handling of missing inputs."""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import udf

from repotide.domain import AS_OF
from repotide.jobs import loads, queries, snapshots, sql
from repotide.jobs.daily import run_daily
from repotide.jobs.export import export_repos, load_repos
from repotide.jobs.ingest import IngestReport, run_ingest
from repotide.jobs.migration import migrate_raw_repos
from repotide.jobs.publish import publish_views, published_views
from repotide.jobs.transform import run_transform
from repotide.schemas import (
    SNAPSHOT_HISTORY,
    METADATA,
    QUARANTINE,
    RAW_CONTRIBUTORS,
    RAW_RELEASES,
    RAW_REPOS,
    README_PAYLOADS,
    REPO_SNAPSHOTS,
    REPOS,
    SEARCH_PAGES,
    STORED_RELEASES,
)
from repotide.sources.inputs import Inputs
from repotide.streaming.queries import stream_ingest_pages
from tests.compare import assert_same_rows, by, column, collect_records, run_sql
from tests.rows import (
    ago,
    make_repo_fetch,
    frame,
    item,
    append_rows,
    make_contributor,
    page,
    payload,
    make_release,
    make_daily_snapshots,
)
from tests.stops import run_with_injected_failures


@pytest.fixture
def data(spark, tmp_path):
    return Inputs(spark, str(tmp_path / "landed"))


def test_daily_run_recovers_from_failure_after_each_commit(
    spark, odd_dir, store, tmp_path
):
    export, failure_count = run_with_injected_failures(
        partial(
            queries.daily_run, spark, odd_dir, AS_OF, store.folder, f"{tmp_path}/out"
        )
    )
    assert failure_count >= 5
    assert_same_rows(export, run_sql(sql.DAILY_RUN, odd_dir))
    assert_same_rows(store.table(RAW_REPOS).read(), run_sql(sql.INGEST_REPOS, odd_dir))
    quarantined = [
        (row["response_id"], row["item_pos"])
        for row in collect_records(store.table(QUARANTINE).read())
    ]
    assert len(quarantined) == len(set(quarantined)) > 0
    assert by(store.table(METADATA).read(), "key", "value") == {
        "schema_version": "0.1.0"
    }


@pytest.mark.parametrize(
    "job, remarks",
    [
        (queries.upsert_raw_repos, ["action"]),
        (queries.merge_contributors, ["action", "previous_contributions"]),
        (queries.merge_releases, []),
        (queries.daily_snapshot, []),
        (queries.backfill_snapshots, []),
        (queries.trending_alerts, []),
    ],
)
def test_job_is_idempotent_across_retries(spark, odd_dir, store, job, remarks):
    stored, failure_count = run_with_injected_failures(
        partial(job, spark, odd_dir, store_dir=store.folder)
    )
    assert failure_count
    assert_same_rows(
        stored.drop(*remarks),
        run_sql(getattr(sql, job.__name__.upper()), odd_dir).drop(remarks),
    )


def test_ingest_upserts_full_rows_and_reports_counts(data, store):
    append_rows(
        data.folder,
        RAW_REPOS,
        [
            make_repo_fetch(
                1, license="MIT", readme_content="kept", fetched_at=ago(0.5)
            ),
            make_repo_fetch(3),
        ],
    )
    append_rows(
        data.folder,
        SEARCH_PAGES,
        [page(1, [item(1), item(2, fork=True), item(None)]), page(2, status=502)],
    )
    append_rows(
        data.folder,
        README_PAYLOADS,
        [payload(1, 1, b"unneeded"), payload(2, 2, b"new")],
    )
    assert run_ingest(data, store, AS_OF) == IngestReport(
        rows_ingested=2, readmes_from_cache=1, quarantined=2
    )
    assert by(
        store.table(RAW_REPOS).read(), "id", "license", "readme_content", "fetched_at"
    ) == {
        1: (None, "kept", AS_OF),
        2: (None, "new", AS_OF),
        3: (None, None, ago(2)),
    }


def test_daily_run_scores_and_exports_without_new_pages(data, store, tmp_path):
    append_rows(
        data.folder, RAW_REPOS, [make_repo_fetch(1), make_repo_fetch(2, is_fork=True)]
    )
    report = run_daily(data, store, f"{tmp_path}/new/folder", AS_OF)
    assert (report.ingest, report.repos_written, report.export.rows) == (
        IngestReport(0, 0, 0),
        1,
        1,
    )
    assert report.export.size_bytes > 0
    assert by(
        data.spark.read.parquet(report.export.path),
        "id",
        "contributor_count",
        "release_count",
    ) == {1: (0, 0)}


def test_refresh_and_export_overwrite_previous_results(spark, store, tmp_path):
    data = Inputs(spark, str(tmp_path))
    export_dir = str(tmp_path / "export")
    for repo_id in (1, 2):
        store.table(RAW_REPOS).replace(
            frame(spark, RAW_REPOS, [make_repo_fetch(repo_id)])
        )
        run_transform(data, store, AS_OF)
        export_repos(store, export_dir)
    for store_dir, expected in (
        (store.folder, "store"),
        (str(tmp_path / "elsewhere"), "export"),
    ):
        source, repos = load_repos(spark, store_dir, export_dir)
        assert (source, column(repos, "id")) == (expected, [2])


def test_manifest_points_external_readers_to_current_export(spark, store, tmp_path):
    for repo_id in (1, 2):
        store.table(REPOS).replace(frame(spark, REPOS, [{"id": repo_id}]))
        export_repos(store, str(tmp_path / "export"))
    manifest = json.loads((tmp_path / "export" / "current.json").read_text())
    assert pq.read_table(tmp_path / "export" / manifest["path"])["id"].to_pylist() == [
        2
    ]


def test_load_without_store_or_export_returns_empty_table_and_writes_nothing(
    spark, tmp_path
):
    source, repos = load_repos(spark, f"{tmp_path}/store", f"{tmp_path}/export")
    assert (source, repos.count(), dict(repos.dtypes)) == ("none", 0, REPOS.columns)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [run_ingest, run_transform])
def test_job_fails_without_writing_when_input_dir_is_missing(data, store, job):
    with pytest.raises(AnalysisException):
        job(data, store, AS_OF)
    assert (
        not store.table(REPOS).is_written() and not store.table(RAW_REPOS).is_written()
    )


def test_export_fails_without_writing_when_store_is_missing(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        export_repos(store, str(tmp_path / "export"))
    assert not list(tmp_path.iterdir())


def test_publish_overwrites_views_and_skips_missing_columns(spark, tmp_path):
    repos = frame(
        spark,
        REPOS,
        [{"id": n, "full_name": "a/b", "category": "NLP", "stars": n} for n in (1, 2)],
    )
    contributors = frame(spark, RAW_CONTRIBUTORS, [make_contributor(1, "ada")])
    assert publish_views(repos, contributors, str(tmp_path))["leaderboard"] == 2
    row_counts = publish_views(
        repos.select("id", "full_name", "category", "stars").limit(1),
        contributors,
        str(tmp_path),
    )
    views = published_views(spark, str(tmp_path))
    assert {name: view.count() for name, view in views.items()} == row_counts
    assert (len(row_counts), row_counts["leaderboard"]) == (8, 1)
    assert views["leaderboard"].columns == [
        "position",
        "id",
        "full_name",
        "category",
        "stars",
    ]


def test_release_load_is_incremental_and_late_data_does_not_overwrite_newer_values(
    data, store
):
    april, may, june = (datetime(2025, month, 1) for month in (4, 5, 6))
    append_rows(
        data.folder,
        RAW_RELEASES,
        [
            make_release(1, 9, may, fetched_at=may),
            make_release(1, 9, None, fetched_at=june),
        ],
    )
    assert loads.load_releases(data.raw_releases, store) == ["2025-05", "2025-06"]
    assert loads.load_releases(data.raw_releases, store) == []
    append_rows(
        data.folder, RAW_RELEASES, [make_release(1, 9, april, fetched_at=april)]
    )
    assert loads.load_releases(data.raw_releases, store) == ["2025-04"]
    stored = store.table(STORED_RELEASES).read()
    assert by(stored, "id", "published_at", "fetched_at", "first_fetched_at") == {
        1: (None, june, april)
    }


def test_release_log_is_scanned_twice_regardless_of_month_count(data, store):
    fetches = [
        make_release(month, 9, None, fetched_at=datetime(2025, month, 1))
        for month in range(1, 6)
    ]
    append_rows(data.folder, RAW_RELEASES, fetches)
    rows_read = data.spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    assert (
        len(loads.load_releases(data.raw_releases.filter(count_rows_udf()), store)) == 5
    )
    assert rows_read.value == 2 * len(fetches)


def test_snapshot_reuses_stored_scores_only_when_as_of_matches(data, store):
    append_rows(data.folder, RAW_REPOS, [make_repo_fetch(1, stars=1)])
    run_transform(data, store, ago(1))
    append_rows(data.folder, RAW_REPOS, [make_repo_fetch(1, stars=2, fetched_at=AS_OF)])
    for as_of in (ago(1), AS_OF):
        snapshots.record_snapshot(data, store, as_of)
    assert column(
        store.daily_table(SNAPSHOT_HISTORY).read(), "stars", "snapshot_date"
    ) == [1, 2]


def test_backfill_does_not_overwrite_existing_snapshots(data, store):
    append_rows(data.folder, REPO_SNAPSHOTS, make_daily_snapshots(1, [None]))
    append_rows(
        data.folder,
        RAW_REPOS,
        [
            make_repo_fetch(1, stars=5, fetched_at=ago(1)),
            make_repo_fetch(1, stars=4, fetched_at=ago(2)),
        ],
    )
    assert [snapshots.backfill(data, store), snapshots.backfill(data, store)] == [1, 0]
    assert column(
        store.daily_table(SNAPSHOT_HISTORY).read(), "stars", "snapshot_date"
    ) == [4, None]


def test_alert_is_raised_once_and_extended_while_streak_continues(data, store):
    series = make_daily_snapshots(1, [100] * 8 + [150, 300])
    append_rows(data.folder, REPO_SNAPSHOTS, series[:-1])
    assert [
        snapshots.raise_alerts(data, store),
        snapshots.raise_alerts(data, store),
    ] == [1, 0]
    append_rows(data.folder, REPO_SNAPSHOTS, series[-1:])
    assert snapshots.raise_alerts(data, store) == 1
    alerts = store.table(snapshots.TRENDING_ALERTS).read()
    assert by(alerts, "repo_id", "hot_days", "stars_gained", "peak_gain") == {
        1: (2, 200, 150)
    }


def test_migration_defaults_missing_columns_and_preserves_nulls(spark, store):
    legacy_df = spark.createDataFrame(
        [("note", 7, 1)] * 2, "remark string, stars bigint, id bigint"
    )
    for _ in range(2):
        assert (
            migrate_raw_repos(
                [legacy_df, frame(spark, RAW_REPOS, [make_repo_fetch(2)])], store
            )
            == 3
        )
    migrated = store.table(RAW_REPOS).read()
    assert migrated.dtypes == list(RAW_REPOS.columns.items())
    assert by(migrated.distinct(), "id", "stars", "watchers", "is_archived") == {
        1: (7, 0, False),
        2: (None,) * 3,
    }
    assert by(store.table(METADATA).read(), "key", "value") == {
        "schema_version": "0.1.0"
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.ingest_repos,
        queries.upsert_raw_repos,
        queries.daily_run,
        stream_ingest_pages,
    ],
)
def test_migrated_and_fresh_stores_produce_same_result(spark, data, store, job):
    fetches = [make_repo_fetch(1, fetched_at=ago(days)) for days in (40, 30, 30, 0)]
    append_rows(
        data.folder,
        RAW_REPOS,
        [
            *fetches,
            make_repo_fetch(2, fetched_at=ago(50)),
            make_repo_fetch(2, fetched_at=ago(40), is_fork=True),
        ],
    )
    append_rows(data.folder, SEARCH_PAGES, [page(1, [item(3)])])
    migrate_raw_repos([data.raw_repos], store)
    assert_same_rows(
        job(spark, data.folder, store_dir=store.folder), job(spark, data.folder)
    )
