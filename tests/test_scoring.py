"""Tests for cleaning, metrics and scoring against hand-calculated expected values."""

from __future__ import annotations

from datetime import timedelta, timezone

import pytest

from repotide.domain import AS_OF
from repotide.plans import cleaning, metrics, quality, queries, scoring
from repotide.schemas import RAW_CONTRIBUTORS, RAW_RELEASES, RAW_REPOS
from tests.compare import assert_same_rows, by
from tests.odd_tables import odd_tables
from tests.rows import ago, make_repo_fetch, frame, make_contributor, make_release


def test_cleaning_falls_back_to_latest_valid_fetch(spark):
    rows = [
        make_repo_fetch(1, stars=1, fetched_at=ago(3)),
        make_repo_fetch(1, stars=2, is_fork=True),
        make_repo_fetch(2, stars=3, license="MIT", fetched_at=ago(3)),
        *[make_repo_fetch(2, full_name="")] * 2,
        make_repo_fetch(3, is_fork=None),
        make_repo_fetch(4, full_name=None),
        make_repo_fetch(5, created_at=None),
    ]
    raw_repos = frame(spark, RAW_REPOS, rows)
    cleaned = by(
        cleaning.clean_repos(raw_repos),
        "id",
        "stars",
        "license",
        "description",
        "topics",
    )
    assert cleaned == {1: (1, None, "", []), 2: (0, None, "", [])}
    assert by(
        quality.cleaning_report(raw_repos), "outcome", "row_count", "lost_repos"
    ) == {
        "fork": (1, 0),
        "fork_unknown": (1, 1),
        "no_full_name": (1, 1),
        "no_created_at": (1, 1),
        "kept": (2, 0),
        "repeated": (1, 0),
        "superseded": (1, 0),
    }


def test_cleaning_is_idempotent(spark):
    cleaned = cleaning.clean_repos(frame(spark, RAW_REPOS, odd_tables()["raw_repos"]))
    assert_same_rows(cleaning.clean_repos(cleaned), cleaned)


def test_category_uses_first_known_topic(spark):
    topic_lists = [
        ["llm", "rag"],
        ["cli", None, "rag", "llm"],
        ["LLM", " rag"],
        [],
        None,
    ]
    raw_repos = frame(
        spark,
        RAW_REPOS,
        [
            make_repo_fetch(repo_id, topics=topics)
            for repo_id, topics in enumerate(topic_lists)
        ],
    )
    assert by(
        cleaning.categorised_repos(raw_repos), "id", "matched_topic", "category"
    ) == {
        0: ("llm", "LLM / Language Models"),
        1: ("rag", "RAG / Retrieval"),
        **dict.fromkeys((2, 3, 4), (None, "Other AI")),
    }


def test_category_uses_only_latest_valid_fetch(spark):
    older = [
        make_repo_fetch(repo_id, topics=["nlp"], fetched_at=ago(9))
        for repo_id in (1, 2, 3, None)
    ]
    newer = [
        make_repo_fetch(1, topics=None),
        make_repo_fetch(2, topics=["rag"], is_fork=None),
        *[make_repo_fetch(3, topics=[None, "yolo"])] * 2,
    ]
    actual = by(
        cleaning.categorised_repos(frame(spark, RAW_REPOS, older + newer)),
        "id",
        "topics",
        "category",
    )
    assert actual == {
        1: ([], "Other AI"),
        2: (["nlp"], "NLP"),
        3: ([None, "yolo"], "Computer Vision"),
    }


@pytest.mark.parametrize(
    "as_of", [AS_OF, AS_OF.replace(hour=14, tzinfo=timezone(timedelta(hours=2)))]
)
def test_day_counts_are_24_hour_periods_truncated_toward_zero(strained, as_of):
    timestamps = [
        ago(2),
        ago(2, microseconds=-1),
        ago(0.5),
        ago(-0.5),
        ago(-1.5),
        ago(120),
    ]
    rows = [
        make_repo_fetch(repo_id, created_at=ts, pushed_at=ts)
        for repo_id, ts in enumerate(timestamps)
    ] + [make_repo_fetch(9)]
    metrics_df = metrics.with_activity(
        cleaning.clean_repos(frame(strained, RAW_REPOS, rows)), as_of
    )
    days = by(metrics_df, "id", "repo_age_days", "days_since_push")
    assert days == {
        0: (2, 2),
        1: (1, 1),
        2: (1, 0),
        3: (1, 0),
        4: (1, -1),
        5: (120, 120),
        9: (100, 9999),
    }


def test_metrics_deduplicate_contributors_and_releases_to_latest_record(spark):
    contributors = [
        make_contributor(1, "ada"),
        make_contributor(1, "ada", fetched_at=ago(9)),
        make_contributor(1, "Ada"),
        make_contributor(1, "ci[bot]"),
    ]
    releases = [
        make_release(1, 1, ago(5), fetched_at=ago(4)),
        make_release(1, 1, None),
        make_release(2, 1, ago(30)),
    ]
    metrics_df = metrics.with_metrics(
        cleaning.clean_repos(
            frame(spark, RAW_REPOS, [make_repo_fetch(1), make_repo_fetch(2)])
        ),
        frame(spark, RAW_CONTRIBUTORS, contributors),
        frame(spark, RAW_RELEASES, releases),
        AS_OF,
    )
    counts = by(
        metrics_df, "id", "contributor_count", "release_count", "days_since_release"
    )
    assert counts == {1: (3, 2, 30), 2: (0, 0, None)}


@pytest.mark.parametrize(
    "columns",
    [(), ("id", "momentum_score", "maintenance_score")],
    ids=["joined", "carried"],
)
def test_scores_match_hand_calculated_values(spark, columns):
    repos = [
        make_repo_fetch(1, stars=100, forks=10, open_issues=25, pushed_at=ago(-3)),
        make_repo_fetch(2, stars=100, forks=10, open_issues=25, pushed_at=ago(73)),
        make_repo_fetch(3, stars=10, forks=5, open_issues=50, pushed_at=ago(366)),
        make_repo_fetch(4, stars=0, forks=9),
    ]
    releases = [
        make_release(1, 1, ago(89.9)),
        make_release(2, 2, ago(90)),
        make_release(3, 3, ago(-10)),
    ]
    scored = scoring.scored_repos(
        frame(spark, RAW_REPOS, repos),
        frame(spark, RAW_RELEASES, releases),
        AS_OF,
        columns,
    )
    assert by(scored, "id", "momentum_score", "maintenance_score") == {
        1: pytest.approx(
            (0.4 * 3 / 4 + 0.3 + 0.15 * 2 / 4 + 0.15 * 2 / 4, 0.5 + 0.3 + 0.2 * 0.75)
        ),
        2: pytest.approx(
            (0.4 + 0.3 * 0.8 + 0.15 * 3 / 4 + 0.15 * 3 / 4, 0.5 * 0.8 + 0.2 * 0.75)
        ),
        3: pytest.approx((0.4 * 2 / 4 + 0.15 + 0.15, 0.3)),
        4: pytest.approx((0.7 / 4, 0.2 * 0.5)),
    }


def test_contract_check_warns_on_schema_drift_and_missing_tables(
    spark, tmp_path, caplog
):
    raw_repos = frame(
        spark,
        RAW_REPOS,
        [make_repo_fetch(1), make_repo_fetch(1, full_name=None, fetched_at=AS_OF)],
    )
    raw_repos.withColumn("stars", raw_repos.stars.cast("bigint")).write.parquet(
        f"{tmp_path}/raw_repos.parquet"
    )
    failed_checks = queries.check_contract(spark, str(tmp_path)).filter("NOT passed")
    assert by(failed_checks, "rule", "column_names", "violations") == {
        "key": ("id", 1),
        "not_null": ("full_name", 1),
    }
    assert "raw_repos.stars: declared int, found bigint" in caplog.messages
    assert "raw_releases is missing and counts as empty" in caplog.messages
