"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from repotide.analytics import queries as analytics
from repotide.dashboard import queries as dashboard
from repotide.domain import AS_OF
from repotide.ingestion import search_pages
from repotide.plans import queries as plans
from repotide.plans.scoring import repos_table
from repotide.sources.inputs import Inputs
from tests.compare import get_physical_plan, collect_shuffle_metrics


@pytest.fixture
def source(datasets):
    return datasets["odd"]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\n(.*\n.*)", plan)


def test_cleaning_pushes_down_filters_and_shuffles_once(source):
    plan = get_physical_plan(plans.clean_repos(*source))
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(is_fork,true\)\).*IsNotNull\(created_at\)",
        plan,
    )
    assert len(find_shuffles(plan)) == 1


@pytest.mark.parametrize(
    "query", [plans.repo_categories, plans.repo_metrics, dashboard.category_breakdown]
)
def test_unused_text_columns_are_pruned(source, query):
    assert not re.search(
        "ReadSchema: .*(readme_content|description)", get_physical_plan(query(*source))
    )


@pytest.mark.parametrize("query", [dashboard.leaderboard, analytics.health_rollup])
def test_categorisation_does_not_shuffle_topics(source, query):
    assert not any(
        "topics" in columns
        for columns, _ in collect_shuffle_metrics(lambda: query(*source))
    )


def test_repos_table_shuffles_readmes_once_and_avoids_single_partition(source):
    data = Inputs(*source)
    plan = get_physical_plan(
        repos_table(data.raw_repos, data.raw_contributors, data.raw_releases, AS_OF)
    )
    assert sum("readme_content" in shuffle for shuffle in find_shuffles(plan)) == 1
    assert not re.search(
        "SinglePartition|Python|CartesianProduct|BroadcastNestedLoop", plan
    )


def test_top_n_queries_apply_limit_per_partition(source):
    assert "TakeOrderedAndProject" in get_physical_plan(dashboard.rising_stars(*source))
    assert "row_number(), 10, Partial" in get_physical_plan(
        dashboard.top_contributors(*source)
    )


def test_top_contributors_pushes_down_repo_id_filter(source):
    assert re.search(
        r"PushedFilters: .*EqualTo\(repo_id,7\)",
        get_physical_plan(dashboard.top_contributors(*source, repo_id=7)),
    )


def test_each_page_is_parsed_once(source):
    results = search_pages.results(
        search_pages.page_entries(Inputs(*source).search_pages)
    )
    parsed_fields = re.findall(
        r"from_json\(StructField\((\w+),", get_physical_plan(results)
    )
    # The second and third from_json calls are the per-item fallback, which runs only if the first fails on a page.
    assert parsed_fields == ["documents", "documents", "id"]


def test_response_bodies_are_not_shuffled(source):
    results = search_pages.distinct_results(
        search_pages.page_entries(Inputs(*source).search_pages)
    )
    assert [
        "body" in shuffle for shuffle in find_shuffles(get_physical_plan(results))
    ] == [False]
