"""Test edge cases of the exact analytics queries and error bounds of the approximate ones."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pytest

from repotide.analytics import (
    ecosystem,
    estimates,
    history,
    people,
    queries,
    releases,
    topics,
)
from repotide.domain import AS_OF
from repotide.plans.scoring import RANKED_TERMS
from repotide.plans.sql import CATEGORIZED_REPOS, MEMBERSHIPS, SCORED_REPOS
from repotide.schemas import (
    RAW_CONTRIBUTORS,
    RAW_RELEASES,
    RAW_REPOS,
    REPO_SNAPSHOTS,
    REPOS,
)
from tests.compare import by, column, collect_records, collect_shuffle_metrics, run_sql
from tests.rows import (
    ago,
    make_repo_fetch,
    frame,
    make_contributor,
    make_release,
    make_daily_snapshots,
)


def test_weekly_growth_looks_back_seven_days_not_seven_rows(spark):
    snapshots = make_daily_snapshots(1, [10, 11, 12, 13, 14, 15, 16, 20, 30])
    del snapshots[1]
    growth = history.weekly_star_growth(frame(spark, REPO_SNAPSHOTS, snapshots))
    assert column(growth, "star_gain", "snapshot_date")[-2:] == [10, None]


def test_gaps_are_forward_filled_only(spark):
    filled = history.fill_gaps(
        frame(
            spark,
            REPO_SNAPSHOTS,
            make_daily_snapshots(1, [None, 5, None, None, 9, None]),
        )
    )
    assert column(filled, "stars", "series_date") == [5, 5, 5, 9]
    assert column(filled, "days_stale", "series_date") == [0, 1, 2, 0]


def test_median_release_gap_with_up_to_three_gaps(spark):
    ages = {1: [50], 2: [50, 49], 3: [50, 49, 45], 4: [50, 50, 48, 1]}
    rows = [
        make_release(10 * repo + n, repo, ago(age))
        for repo in ages
        for n, age in enumerate(ages[repo])
    ]
    cadence = releases.release_cadence(frame(spark, RAW_RELEASES, rows), AS_OF)
    expected = {1: (None, False), 2: (1, False), 3: (2.5, True), 4: (2, False)}
    assert by(cadence, "repo_id", "median_gap_days", "overdue") == expected


def test_bus_factor_threshold_is_met_at_exactly_half_of_contributions(spark):
    totals = {1: [5, 5], 2: [3, 3, 3], 3: [4, 2, 2, 1], 4: [1] * 101}
    rows = [
        make_contributor(repo, f"p{n}", total)
        for repo in totals
        for n, total in enumerate(totals[repo])
    ]
    actual = people.contributor_concentration(frame(spark, RAW_CONTRIBUTORS, rows))
    assert by(actual, "repo_id", "bus_factor") == {1: 1, 2: 2, 3: 2, 4: 51}


def test_topic_pairs_count_repo_with_many_unique_topics_without_quadratic_blowup(spark):
    topic_lists = [
        ["A ", "b", "a"],
        ["b", "a"],
        ["a", "b", *(f"spam{i}" for i in range(100_000))],
        ["c"],
        [" "],
    ]
    repos = frame(
        spark,
        RAW_REPOS,
        [make_repo_fetch(i, topics=tags) for i, tags in enumerate(topic_lists)],
    )
    assert topics.topic_pairs(repos).collect() == [("a", "b", 3, 3, 3, 3 * 4 / 9)]


def test_rollup_shuffles_subtotals_once(strained):
    scored = strained.range(100).selectExpr(
        "'NLP'", "'Go'", "'MIT'", "1", "int(id)", "0.5D", "0.25D"
    )
    shuffles = collect_shuffle_metrics(
        lambda: ecosystem.health_rollup(scored.toDF(*ecosystem.ROLLUP_COLUMNS))
    )
    assert [row_count for _, row_count in shuffles if row_count > 100] == [8 * 100]


def test_rollup_counts_duplicates_and_distinguishes_null_keys_from_subtotals(strained):
    rows = [("NLP", None, None, 1, 0, 0.5, 1.0)] * 2 + [
        ("NLP", "Go", None, None, day, 0.25, 0.0) for day in (3, 9999)
    ]
    rollup = ecosystem.health_rollup(
        frame(
            strained, REPOS, [dict(zip(ecosystem.ROLLUP_COLUMNS, row)) for row in rows]
        )
    )
    metrics = {
        "unknown": (2, 2, 0.5, 1.0, 0),
        "go": (2, None, 0.25, 0.0, 5001),
        None: (4, 2, 0.375, 0.5, 1.5),
    }
    assert Counter(rollup.collect()) == Counter(
        (category, language, license_code, *metrics[language])
        for category in ("NLP", None)
        for language in metrics
        for license_code in ("none", None)
    )


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def source(request, datasets):
    return datasets[request.param]


def test_approx_momentum_shares_are_monotonic_and_within_tolerance(source):
    exact = run_sql(SCORED_REPOS, source[1]).to_pylist()
    actual = by(queries.approx_momentum(*source), "id")
    assert {repo: row["push"] for repo, row in actual.items()} == {
        row["id"]: row["push"] for row in exact
    }
    for term, _, metric in RANKED_TERMS:
        pairs = sorted((row[metric], actual[row["id"]][term]) for row in exact)
        values, shares = [value for value, _ in pairs], [share for _, share in pairs]
        assert shares == sorted(shares) and len(set(pairs)) == len(set(values))
        for value, share in pairs:
            low, high = (
                bisect_fn(values, value) / len(values)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert max(low - 0.002, 0) <= share <= min(high + 0.002, 1)
    for row in actual.values():
        score = (
            0.4 * row["stars_share"]
            + 0.3 * row["push"]
            + 0.15 * row["fork_share"]
            + 0.15 * row["issues_share"]
        )
        assert row["momentum_estimate"] == score


def test_approx_contributor_reach_is_within_five_percent(source):
    logins = defaultdict(set)
    contributors_sql = f"SELECT login, category FROM ({MEMBERSHIPS}) JOIN ({CATEGORIZED_REPOS}) ON id = repo_id"
    for row in run_sql(contributors_sql, source[1]).to_pylist():
        logins[row["category"]].add(row["login"])
    expected = {
        (a, b): len(logins[a] | logins[b])
        for a, b in combinations_with_replacement(sorted(logins), 2)
    }
    actual = {
        (a, b): estimate
        for a, b, estimate in queries.approx_contributor_reach(*source).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_star_percentiles_are_within_rank_error_bound(source):
    stars = defaultdict(list)
    for row in run_sql(
        f"SELECT category, stars FROM ({CATEGORIZED_REPOS}) ORDER BY stars", source[1]
    ).to_pylist():
        stars[row["category"]].append(row["stars"])
        stars["All"].append(row["stars"])
    actual = queries.approx_star_percentiles(*source).collect()
    assert sorted(row[:2] for row in actual) == [
        (group, pct) for group in sorted(stars) for pct in (50, 90, 99)
    ]
    for group, pct, size, estimate in actual:
        assert size == len(stars[group]) and estimate in stars[group]
        assert bisect_left(stars[group], estimate) <= (pct / 100 + 0.002) * size
        assert bisect_right(stars[group], estimate) >= (pct / 100 - 0.002) * size


def _assert_frequent_topics(
    estimated_counts: dict[str, int], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {
        topic for topic, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for topic, count in estimated_counts.items():
        assert (
            exact_counts[topic] >= 0.004 * total
            and abs(count - exact_counts[topic]) <= 0.001 * total
        )


def test_approx_frequent_topics_finds_all_heavy_hitters(source):
    topic_lists = run_sql(f"SELECT topics FROM ({CATEGORIZED_REPOS})", source[1])[
        "topics"
    ].to_pylist()
    exact_counts = Counter(
        topic for repo_topics in topic_lists for topic in set(repo_topics) - {None}
    )
    _assert_frequent_topics(
        by(queries.approx_frequent_topics(*source), "topic", "repos_estimate"),
        exact_counts,
    )


def test_frequent_topics_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    repos = spark.range(200_000).selectExpr(
        "array('rare' || id, 'common' || int(sqrt(id % 20000))) AS topics"
    )
    exact_counts = Counter(
        topic for row in collect_records(repos) for topic in row["topics"]
    )
    actual = by(estimates.frequent_topics(repos), "topic", "repos_estimate")
    assert actual
    _assert_frequent_topics(actual, exact_counts)
