"""Test dashboard filtering, ranking and card formatting."""

from __future__ import annotations

import re
from random import Random

import pytest

from repotide.dashboard import cards, lists, queries, sql
from repotide.plans.queries import clean_repos
from repotide.schemas import RAW_CONTRIBUTORS, REPOS
from tests.compare import by, column, collect_records, collect_shuffle_metrics, run_sql
from tests.rows import ago, frame, make_contributor


@pytest.fixture(scope="module")
def repos(spark):
    columns = (
        "id",
        "full_name",
        "category",
        "stars",
        "momentum_score",
        "repo_age_days",
        "description",
    )
    rows = [
        (1, "Lab/a_b", "NLP", 5, 0.5, 7, "x" * 201),
        (2, "lab/axb", "NLP", 9, 0.25, 8, ""),
        (3, "z/100%", "Other AI", 9, 0.75, 400, " "),
        (4, "Lab/a_b", "AI Agents", 1, 0.5, 3, None),
    ]
    return frame(spark, REPOS, [dict(zip(columns, row)) for row in rows])


def test_empty_filter_returns_all_category_repos_but_no_leaderboard_rows(repos):
    assert column(lists.category_repos(repos, []), "id", "position") == [2, 3, 1, 4]
    assert column(lists.category_repos(repos, ["NLP", "NLP"]), "id", "position") == [
        2,
        1,
    ]
    assert not collect_records(lists.leaderboard(repos, []))
    assert column(
        lists.leaderboard(repos, ["NLP", "AI Agents"]), "id", "momentum_position"
    ) == [1, 4, 2]


def test_leaderboard_shuffles_names_once_for_all_three_rankings(strained):
    rows = [
        {"id": i, "full_name": f"owner/repo{i}", "category": "NLP"} for i in range(50)
    ]
    shuffles = collect_shuffle_metrics(
        lambda: lists.leaderboard(frame(strained, REPOS, rows))
    )
    assert [row_count for columns, row_count in shuffles if "full_name" in columns] == [
        50
    ]


def test_leaderboard_assigns_unique_positions_to_null_and_duplicate_ids(strained):
    columns = ("id", "stars", "momentum_score", "maintenance_score")
    values = [
        (1, 9, 0.25, None),
        (1, 5, 0.75, 0.5),
        (None, 5, None, 1.0),
        (None, None, 0.5, 0.25),
    ]
    rows = [
        {"category": "NLP", **dict(zip(columns, row))}
        for row in values + [(2, None, None, None)] * 20
    ]
    leaderboard = lists.leaderboard(frame(strained, REPOS, rows))
    positions = sorted(
        leaderboard.select(
            "position", "momentum_position", "maintenance_position"
        ).collect()
    )
    assert positions[:4] == [(1, 3, 4), (2, 4, 1), (3, 1, 2), (4, 2, 3)]
    assert [sorted(ranking) for ranking in zip(*positions)] == [list(range(1, 25))] * 3


def test_rising_stars_age_limit_is_inclusive_and_validated(repos):
    assert column(lists.rising_stars(repos, 7), "id", "position") == [1, 4]
    with pytest.raises(ValueError):
        lists.rising_stars(repos, 366)


def test_search_terms_are_literal_and_case_insensitive(repos):
    actual = collect_records(
        lists.search_by_name(repos, ["A_B", "%", "a.b", "LAB/", "%"])
    )
    assert sorted((row["term"], row["position"], row["id"]) for row in actual) == [
        ("%", 1, 3),
        ("A_B", 1, 1),
        ("A_B", 2, 4),
        ("LAB/", 1, 2),
        ("LAB/", 2, 1),
        ("LAB/", 3, 4),
    ]


def test_compare_repos_does_not_replace_unmatched_name_with_fifth_name(repos):
    comparison = cards.compare_repos(
        repos, ["lab/axb", "LAB/AXB", "Lab/a_b", "lab/axb", "z/100%"]
    )
    assert by(comparison, "slot", "id", "summary") == {
        1: (2, "N/A"),
        3: (1, "x" * 200 + "…"),
        4: (2, "N/A"),
    }
    assert not collect_records(cards.compare_repos(repos, []))


def test_repo_detail_formats_card_fields(spark):
    repo = {
        "id": 1,
        "full_name": "a/b",
        "stars": 1_234_567,
        "topics": ["x", None, " y"],
        "license": "",
        "homepage": "",
    }
    scores = {
        "momentum_score": 0.0625,
        "maintenance_score": 0.1875,
        "stars_per_day": 12_345.125,
    }
    contributors = [
        make_contributor(1, "b", 5),
        make_contributor(1, "a", 5),
        make_contributor(1, "none", None),
        make_contributor(1, "c", 1),
        make_contributor(2, "other"),
    ]
    contributors.append(make_contributor(1, "c", 99, fetched_at=ago(9)))
    top_contributors = cards.top_contributors(
        frame(spark, RAW_CONTRIBUTORS, contributors), repo_id=1
    )
    [card] = collect_records(
        cards.repo_detail(frame(spark, REPOS, [repo | scores]), top_contributors)
    )
    expected = {
        "url": "https://github.com/a/b",
        "license_text": "N/A",
        "homepage": None,
        "topic_badges": "`x` ` y`",
        "stars_text": "1,234,567",
        "momentum_text": "0.062",
        "maintenance_text": "0.188",
        "stars_per_day_text": "12345.12",
        "archived_text": "No",
        "top_logins": ["a", "b", "c", "none"],
    }
    assert {field: card[field] for field in expected} == expected


def _rewrite_links_reference(full_name: str, readme: str | None) -> tuple[str, int]:
    """Rewrite relative image links with Python's ``re`` module; return the expected text and replacement count."""
    text = readme or ""
    total = 0
    base_url = f"https://raw.githubusercontent.com/{full_name}/HEAD/"
    for prefix, suffix in (
        (r"!\[[^\]]*\]\(", r"[^)]+\)"),
        (r'<img[^>]*?\bsrc="', r'[^"]+"'),
    ):
        text, count = re.subn(
            f"({prefix})(?!https?://)({suffix})",
            lambda match: base_url.join(match.groups()),
            text,
        )
        total += count
    return text, total


def test_link_rewriting_matches_reference_on_malformed_markup(spark):
    # Synthetic READMEs, generated from random markup fragments.
    tokens = (
        "![",
        "](",
        "![a](",
        ")",
        "]",
        "<img",
        "<IMG ",
        ' src="',
        'src="',
        '"',
        ">",
        "'",
        "\r\n",
    )
    tokens += (
        "x.png",
        "/",
        "é",
        "http://",
        "https://",
        "HTTPS://",
        "data-",
        "$1",
        "\\",
        "́",
        "²",
        "_",
    )
    rng = Random(3)
    texts = [None, "", *("".join(rng.choices(tokens, k=40)) for _ in range(1_500))]
    rows = [
        {"id": i, "full_name": "o$0/\\n", "readme_content": text}
        for i, text in enumerate(texts)
    ]
    actual = by(
        cards.rewrite_readme_links(frame(spark, REPOS, rows)),
        "id",
        "readme_content",
        "links_rewritten",
    )
    assert actual == {
        row["id"]: _rewrite_links_reference(row["full_name"], row["readme_content"])
        for row in rows
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
def test_link_rewriting_matches_reference_on_full_datasets(datasets, dataset):
    originals = by(clean_repos(*datasets[dataset]), "id", "full_name", "readme_content")
    actual = by(
        queries.rewrite_readme_links(*datasets[dataset]),
        "id",
        "readme_content",
        "links_rewritten",
    )
    assert actual == {
        repo: _rewrite_links_reference(*original)
        for repo, original in originals.items()
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
def test_repo_page_joins_scored_row_detail_card_and_readme(datasets, dataset):
    rows, details = (
        by(run_sql(query, datasets[dataset][1]), "id")
        for query in (sql.LOOKUP_BY_NAME, sql.REPO_DETAIL)
    )
    pages = by(queries.repo_page(*datasets[dataset]), "id")
    assert pages.keys() == rows.keys()
    contributors = collect_records(
        run_sql(
            f"FROM ({sql.TOP_CONTRIBUTORS}) ORDER BY position", datasets[dataset][1]
        )
    )
    for repo, page in pages.items():
        readme, link_count = _rewrite_links_reference(
            rows[repo]["full_name"], rows[repo]["readme_content"]
        )
        expected = (
            rows[repo]
            | details[repo]
            | {"readme_content": readme, "links_rewritten": link_count}
        )
        expected["top_contributions"] = [
            row["contributions"] for row in contributors if row["repo_id"] == repo
        ]
        assert (
            page == {name: expected[name] for name in page}
            and page.keys() > details[repo].keys()
        )
