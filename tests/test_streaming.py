"""A stream ends with the same table however its rows arrive, and corrects itself when late rows come."""

from __future__ import annotations

import os
from functools import partial

import pytest

from repotide.schemas import (
    QUARANTINE,
    RAW_RELEASES,
    RAW_REPOS,
    README_PAYLOADS,
    SEARCH_PAGES,
)
from repotide.sources.inputs import Inputs
from repotide.streaming import fetches, queries, sql
from tests.compare import assert_same_rows, by, column, run_sql
from tests.odd_tables import odd_tables
from tests.rows import (
    ago,
    make_repo_fetch,
    item,
    append_rows,
    page,
    payload,
    make_release,
)
from tests.stops import run_with_injected_failures

SOURCES_BY_QUERY = {
    queries.stream_ingest_pages: [SEARCH_PAGES],
    queries.stream_category_counts: [RAW_REPOS],
    queries.stream_rising_board: [RAW_REPOS],
    queries.stream_star_alerts: [RAW_REPOS],
    queries.stream_daily_snapshots: [RAW_REPOS],
    queries.stream_release_activity: [RAW_RELEASES],
    queries.stream_crawl_health: [SEARCH_PAGES],
    queries.stream_readme_matches: [SEARCH_PAGES, README_PAYLOADS],
}


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "landed")


@pytest.fixture
def after(spark, data_dir, store):
    """Land some rows, let the stream work them off, and return its table."""
    return lambda stream, spec, rows: stream(
        spark, append_rows(data_dir, spec, rows), store_dir=store.folder
    )


@pytest.mark.parametrize("stream", SOURCES_BY_QUERY)
def test_shuffled_batches_copies_and_stops_do_not_change_the_result(
    spark, data_dir, store, stream
):
    if stream is queries.stream_ingest_pages:
        append_rows(data_dir, RAW_REPOS, odd_tables()["raw_repos"])

    def run_on(part: int):
        for spec in SOURCES_BY_QUERY[stream]:
            append_rows(data_dir, spec, odd_tables()[spec.name][part::3])
        return partial(stream, spark, data_dir, store_dir=store.folder)

    run_on(0)()
    assert run_with_injected_failures(run_on(1))[1] > 0
    assert_same_rows(
        run_on(2)(), run_sql(getattr(sql, stream.__name__.upper()), data_dir)
    )


def test_one_more_fetch_writes_one_more_row(after, store):
    after(
        queries.stream_daily_snapshots,
        RAW_REPOS,
        [make_repo_fetch(repo) for repo in range(2_000)],
    )
    history = after(
        queries.stream_daily_snapshots,
        RAW_REPOS,
        [make_repo_fetch(7, stars=9, fetched_at=ago(2, hours=-1))],
    )
    assert history.selectExpr("count(*)", "sum(stars)").first() == (2_000, 9)
    assert (
        store.spark.read.parquet(f"{store.folder}/live_snapshots/data/*").count()
        == 2_001
    )


def test_a_late_fetch_withdraws_an_alert(after):
    jump = [
        make_repo_fetch(1, stars=100, fetched_at=ago(4)),
        make_repo_fetch(1, stars=160, fetched_at=ago(2)),
    ]
    assert column(after(queries.stream_star_alerts, RAW_REPOS, jump), "star_gain") == [
        60
    ]
    assert after(
        queries.stream_star_alerts,
        RAW_REPOS,
        [make_repo_fetch(1, stars=130, fetched_at=ago(3))],
    ).isEmpty()


def test_a_late_response_joins_two_runs(after):
    apart = [page(1, fetched_at=ago(minutes=60)), page(2, fetched_at=ago(), status=429)]
    assert column(
        after(queries.stream_crawl_health, SEARCH_PAGES, apart), "responses"
    ) == [1, 1]
    runs = after(
        queries.stream_crawl_health,
        SEARCH_PAGES,
        [page(3, fetched_at=ago(minutes=30), status=502), apart[0]],
    )
    assert by(runs, "run_start", "run_end", "succeeded", "throttled", "failed") == {
        ago(minutes=60): (ago(), 1, 1, 1)
    }


def test_the_next_best_moves_up_when_a_leader_falls(after):
    field = [
        make_repo_fetch(repo, stars=100 - repo, created_at=ago(10))
        for repo in range(21)
    ]
    assert column(
        after(queries.stream_rising_board, RAW_REPOS, field), "id", "position"
    ) == list(range(20))
    fallen = [make_repo_fetch(0, stars=1, created_at=ago(10), fetched_at=ago(1))]
    assert column(
        after(queries.stream_rising_board, RAW_REPOS, fallen), "id", "position"
    ) == list(range(1, 21))


def test_a_withdrawn_release_leaves_its_windows(after):
    assert (
        column(
            after(
                queries.stream_release_activity,
                RAW_RELEASES,
                [make_release(1, 9, ago(5))],
            ),
            "repos",
        )
        == [1] * 7
    )
    assert after(
        queries.stream_release_activity,
        RAW_RELEASES,
        [make_release(1, 9, None, fetched_at=ago())],
    ).isEmpty()


def test_a_result_is_completed_by_its_readme_and_corrected_by_an_earlier_one(
    after, data_dir
):
    append_rows(
        data_dir, SEARCH_PAGES, [page(1, [item(7)], fetched_at=ago(minutes=60))]
    )
    matches = partial(after, queries.stream_readme_matches, README_PAYLOADS)
    assert column(
        matches([payload(1, 7, fetched_at=ago(seconds=-1))]), "readme_response_id"
    ) == [None]
    assert column(matches([payload(2, 7, fetched_at=ago())]), "readme_response_id") == [
        2
    ]
    assert column(
        matches([payload(3, 7, fetched_at=ago(minutes=60))]), "readme_response_id"
    ) == [3]


def test_a_late_response_never_overwrites_newer_data(after, store):
    ingest = partial(after, queries.stream_ingest_pages, SEARCH_PAGES)
    ingest([page(5, [item(1, stargazers_count=50)])])
    stored = ingest(
        [
            page(4, [item(1, stargazers_count=40), item(None)]),
            page(6, [item(1)], fetched_at=ago(1)),
        ]
    )
    assert by(stored, "id", "stars") == {1: 50}
    assert column(store.table(QUARANTINE).read(), "reason") == ["no_id"]


def test_a_file_with_an_old_modification_time_still_counts(after, data_dir):
    after(queries.stream_category_counts, RAW_REPOS, [make_repo_fetch(1)])
    append_rows(data_dir, RAW_REPOS, [make_repo_fetch(2)])
    os.utime(f"{data_dir}/raw_repos.parquet/1.parquet", (0, 0))
    assert column(
        after(queries.stream_category_counts, RAW_REPOS, [make_repo_fetch(3)]), "repos"
    ) == [3]


def test_a_stream_with_an_interval_keeps_running(spark, data_dir, store):
    append_rows(data_dir, RAW_REPOS, [make_repo_fetch(1, topics=["nlp"])])
    running = fetches.start_category_counts(
        Inputs(spark, data_dir).stream(RAW_REPOS), store, "200 milliseconds"
    )
    try:
        running.processAllAvailable()
        append_rows(
            data_dir, RAW_REPOS, [make_repo_fetch(1, topics=["yolo"], fetched_at=ago())]
        )
        running.processAllAvailable()
    finally:
        running.stop()
    assert by(store.table(fetches.CATEGORY_COUNTS).read(), "category", "repos") == {
        "Computer Vision": 1
    }
