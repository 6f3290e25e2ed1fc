"""Test the graph queries against brute-force reference implementations in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import count
from random import Random
from unittest import mock

import pytest

from repotide.analytics.sql import TOPIC_PAIRS
from repotide.analytics.topics import topic_pairs
from repotide.graph import queries
from repotide.graph.related import related_repos
from repotide.graph.similar import similar_repos
from repotide.graph.themes import MIN_COVERAGE, MIN_LIFT, topic_communities
from repotide.operators.lineage import checkpoint_and_count
from repotide.plans.cleaning import memberships
from repotide.plans.sql import CATEGORIZED_REPOS, COMMIT_TOTALS, MEMBERSHIPS
from repotide.schemas import RAW_CONTRIBUTORS, RAW_REPOS
from tests.compare import (
    assert_same_rows,
    by,
    collect_records,
    collect_shuffle_metrics,
    run_sql,
)
from tests.rows import make_repo_fetch, frame, make_contributor


class ReferenceGraph:
    """In-memory bipartite graph of a dataset. Repository nodes are integer IDs; contributor nodes are login strings."""

    def __init__(self, spark, data_dir):
        self.source = spark, data_dir
        self.repos = {row["id"]: row for row in self.rows(CATEGORIZED_REPOS)}
        self.links = defaultdict(set)
        for row in self.rows(MEMBERSHIPS):
            self.links[row["repo_id"]].add(row["login"])
            self.links[row["login"]].add(row["repo_id"])

    def rows(self, sql):
        return run_sql(sql, self.source[1]).to_pylist()

    def distances(self, start):
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbour in self.links[node].difference(distances):
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
        return distances


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def graph(request, datasets):
    return ReferenceGraph(*datasets[request.param])


def test_repo_influence_matches_weighted_pagerank(graph):
    weights = defaultdict(dict)
    for row in graph.rows(COMMIT_TOTALS):
        weights[row["repo_id"]][row["login"]] = weights[row["login"]][
            row["repo_id"]
        ] = row["contributions"]
    ranks = dict.fromkeys(weights, 1.0)
    for _ in range(20):
        rank_per_weight = {
            node: ranks[node] / sum(edges.values()) for node, edges in weights.items()
        }
        ranks = {
            node: 0.15
            + 0.85
            * sum(
                rank_per_weight[neighbour] * weight
                for neighbour, weight in edges.items()
            )
            for node, edges in weights.items()
        }
    repos = (node for node in weights if isinstance(node, int))
    expected = [
        {"repo_id": repo, "influence": ranks[repo], "people": len(weights[repo])}
        for repo in repos
    ]
    assert_same_rows(queries.repo_influence(*graph.source), expected)


def test_repo_communities_match_connected_components(graph):
    expected = {}
    for row in graph.rows("SELECT DISTINCT repo_id FROM raw_contributors"):
        if row["repo_id"] not in expected:
            nodes = graph.distances(row["repo_id"])
            repos = [node for node in nodes if isinstance(node, int)]
            expected |= dict.fromkeys(
                repos, (min(repos), len(repos), len(nodes) - len(repos))
            )
    actual = queries.repo_communities(*graph.source)
    assert (
        by(actual, "repo_id", "community_id", "community_repos", "community_people")
        == expected
    )


def test_contributor_core_matches_k_core(graph):
    core = set(graph.links)
    while low_degree_nodes := {
        node for node in core if len(graph.links[node] & core) < 3
    }:
        core -= low_degree_nodes
    repos = (node for node in core if isinstance(node, int))
    expected = {
        repo: (len(graph.links[repo] & core), len(graph.links[repo])) for repo in repos
    }
    assert (
        by(
            queries.contributor_core(*graph.source),
            "repo_id",
            "core_people",
            "all_people",
        )
        == expected
    )


def test_collaboration_distance_matches_bfs(graph):
    flagships = sorted(
        graph.repos, key=lambda repo: (-graph.repos[repo]["stars"], repo)
    )[:10]
    dists = {flagship: graph.distances(flagship) for flagship in flagships}
    expected = {
        repo: min(
            (
                (dists[start][repo] // 2, start)
                for start in dists
                if repo in dists[start]
            ),
            default=(None, None),
        )
        for repo in graph.repos
    }
    assert (
        by(queries.collaboration_distance(*graph.source), "id", "hops", "flagship_id")
        == expected
    )


def test_propagated_categories_match_reference_label_propagation(graph):
    labels = {
        repo: (row["category"], 0)
        for repo, row in graph.repos.items()
        if row["category"] != "Other AI"
    }
    for iteration in count(1):
        new_labels = {}
        for repo in graph.repos.keys() - labels.keys():
            neighbours = (
                other
                for login in graph.links[repo]
                for other in graph.links[login]
                if other in labels
            )
            if votes := Counter(labels[neighbour][0] for neighbour in neighbours):
                new_labels[repo] = max(sorted(votes), key=votes.get), iteration
        if not new_labels:
            break
        labels |= new_labels
    expected = dict.fromkeys(graph.repos, ("Other AI", None)) | labels
    assert (
        by(queries.propagate_categories(*graph.source), "id", "category", "labelled_in")
        == expected
    )


def test_approx_similar_repos_reach_90_percent_of_optimal_similarity(graph):
    sets = {
        repo: topics
        for repo, row in graph.repos.items()
        if len(topics := set(row["topics"]) - {None}) >= 3
    }
    matches = defaultdict(list)
    for row in sorted(
        collect_records(queries.approx_similar_repos(*graph.source)),
        key=lambda row: row["position"],
    ):
        matches[row["id"]].append((-row["similarity"], row["similar_id"]))
        assert row["position"] == len(matches[row["id"]]) <= 5
    actual_total = optimal_total = 0
    for repo, left in sets.items():
        exact = {
            (-len(left & right) / len(left | right), other)
            for other, right in sets.items()
            if other != repo
        }
        exact = {pair for pair in exact if pair[0] <= -0.5}
        assert matches[repo] == sorted(exact.intersection(matches[repo]))
        actual_total -= sum(similarity for similarity, _ in matches[repo])
        optimal_total -= sum(similarity for similarity, _ in sorted(exact)[:5])
    assert matches.keys() == sets.keys() and actual_total >= 0.9 * optimal_total


def test_similar_repos_with_long_topic_lists(spark):
    rng, sets = Random(0), []

    def pad_topics(topics: set, size: int) -> set:
        while len(topics) < size:
            topics.update(
                rng.choices(
                    [f"t{rank}" for rank in range(60)],
                    [1 / rank for rank in range(1, 61)],
                )
            )
        return topics

    for size in rng.choices(range(12, 21), k=750):
        base_topics = pad_topics(set(), size)
        sets += [
            base_topics,
            pad_topics(set(rng.sample(sorted(base_topics), round(0.7 * size))), size),
        ]
    repos = frame(
        spark,
        RAW_REPOS,
        [
            make_repo_fetch(repo, topics=sorted(topics))
            for repo, topics in enumerate(sets)
        ],
    )
    exact = (
        [len(left & right) / len(left | right) for right in sets if right is not left]
        for left in sets
    )
    optimal_total = sum(
        similarity
        for row in exact
        for similarity in sorted(row)[-5:]
        if similarity >= 0.5
    )
    assert (
        sum(row["similarity"] for row in collect_records(similar_repos(repos)))
        >= 0.95 * optimal_total
    )


@pytest.mark.parametrize("vocabulary, shortest", [(60, 12), (300, 3)])
def test_similar_repos_match_exact_top_k_jaccard_scores(spark, vocabulary, shortest):
    rng, sets, actual = Random(1), [], defaultdict(list)
    for size in rng.choices(range(shortest, 21), k=2_500):
        sets.append(
            set(
                sorted(
                    range(1, vocabulary + 1), key=lambda rank: rng.expovariate(1 / rank)
                )[:size]
            )
        )
    sets += sets[:20] + sets[:5] * 7
    rows = [(repo, [f"t{rank}" for rank in topics]) for repo, topics in enumerate(sets)]
    for row in sorted(
        similar_repos(
            spark.createDataFrame(rows, "id long, topics array<string>")
        ).collect()
    ):
        actual[row.id].append(row.similarity)
    for repo, left in enumerate(sets):
        exact = [
            (overlap := len(left & right)) / (len(left) + len(right) - overlap)
            for right in sets
        ]
        assert (
            actual[repo]
            == sorted(
                (similarity for similarity in exact if similarity >= 0.5), reverse=True
            )[1:6]
        )


def test_similar_repos_find_best_match_among_many_ties(spark):
    repos = spark.range(20_000).selectExpr(
        "id", "array('a', 'b', 'c', string(nullif(id, 777))) AS topics"
    )
    actual = (
        similar_repos(repos)
        .filter("id != 777")
        .selectExpr("similar_id = 777 AS is_core", "similarity")
    )
    assert set(actual.groupBy(*actual.columns).count().collect()) == {
        (True, 0.75, 19_999),
        (False, 0.6, 4 * 19_999),
    }


def compute_expected_similar_teams(
    teams: dict[int, set], min_shared: int
) -> list[tuple]:
    expected = []
    for repo, left in teams.items():
        pairs = [
            (len(left & right), len(left | right), other)
            for other, right in teams.items()
            if other != repo
        ]
        ranked = sorted(
            (-shared / union, -shared, other)
            for shared, union, other in pairs
            if shared >= min_shared
        )
        expected += [
            (repo, rank, other, -shared, -score)
            for rank, (score, shared, other) in enumerate(ranked[:5], 1)
        ]
    return expected


@pytest.mark.parametrize(
    "min_shared, hub_degree, giants, listed",
    [(2, 8, 3, 2), (1, 8, 10, 256), (2, 1, 0, 4)],
)
def test_related_repos_are_exact_across_hub_settings(
    strained, min_shared, hub_degree, giants, listed
):
    rng = Random(hub_degree + giants)
    probabilities = {"all": 0.9, "half": 0.5, "third": 0.33} | {
        f"p{i}": 0.2 * 0.9**i for i in range(30)
    }
    teams = {
        repo: {login for login, prob in probabilities.items() if rng.random() < prob}
        for repo in range(120)
    }
    members = frame(
        strained,
        RAW_CONTRIBUTORS,
        [make_contributor(repo, login) for repo in teams for login in teams[repo]],
    )
    actual = related_repos(
        memberships(members),
        members.count(),
        5,
        min_shared,
        hub_degree=hub_degree,
        giants=giants,
        listed_hubs=listed,
    )
    assert sorted(actual.collect()) == compute_expected_similar_teams(teams, min_shared)


def test_checkpointed_rows_scale_linearly_with_repo_count_given_random_hubs(spark):
    checkpoint_totals = []

    def checkpoint_spy(df):
        df, row_count = checkpoint_and_count(df)
        checkpoint_totals[-1] += row_count
        return df

    for repo_count in (600, 1_200):
        rng = Random(repo_count)
        teams = {
            repo: {f"hub{hub}" for hub in range(100) if rng.random() < 0.08}
            for repo in range(repo_count)
        }
        members = frame(
            spark,
            RAW_CONTRIBUTORS,
            [make_contributor(repo, login) for repo in teams for login in teams[repo]],
        )
        checkpoint_totals.append(0)
        with mock.patch("repotide.graph.related.checkpoint", checkpoint_spy):
            assert sorted(
                related_repos(memberships(members), members.count()).collect()
            ) == compute_expected_similar_teams(teams, 2)
    assert checkpoint_totals[1] < 2.2 * checkpoint_totals[0]


def test_contributors_shared_by_all_repos_do_not_cause_cartesian_product(spark):
    members = spark.range(100_000).selectExpr(
        "id AS repo_id", "explode(array('a', 'b', string(id % 200))) AS login"
    )
    actual = related_repos(members, 300_000).selectExpr(
        "count(*)", "min(similarity)", "max(related_id)"
    )
    assert actual.first() == (500_000, 1.0, 1_199)


def test_single_repo_contributors_are_shuffled_once(strained):
    # Only two contributors belong to more than one repository; they share the first two.
    members = strained.range(3_000).selectExpr(
        "id div 2 AS repo_id", "string(if(id < 4, id % 2, id)) AS login"
    )
    shuffles = collect_shuffle_metrics(lambda: related_repos(members, 3_000))
    assert (
        3_000
        <= sum(row_count for cols, row_count in shuffles if "login" in cols)
        < 3_100
    )


def test_pairs_below_min_shared_are_shuffled_only_for_counting(strained):
    # On a grid, each repository shares one contributor with those in its row and another with those in its column.
    teams = {repo: {f"row{repo // 8}", f"column{repo % 8}"} for repo in range(64)}
    teams |= {repo: {"hub", f"own{repo}"} for repo in range(100, 110)}
    members = frame(
        strained,
        RAW_CONTRIBUTORS,
        [make_contributor(repo, login) for repo in teams for login in teams[repo]],
    )
    shuffles = collect_shuffle_metrics(
        lambda: related_repos(memberships(members), members.count(), hub_degree=8)
    )
    pairs = 16 * math.comb(8, 2)
    assert (
        pairs
        <= sum(
            row_count
            for cols, row_count in shuffles
            if {"repo_id", "other_repo_id"} <= cols
        )
        < 2 * pairs
    )


@pytest.mark.parametrize("hub_degree", [2, 99])
def test_null_login_counts_towards_team_size_but_null_keys_never_match(
    strained, hub_degree
):
    teams = {repo: {None, f"p{repo // 2}", f"q{repo // 4}"} for repo in range(40)}
    rows = [(repo, login) for repo in teams for login in teams[repo]] + [
        (None, "p0"),
        (None, "q0"),
        (None, None),
    ]
    members = strained.createDataFrame(rows, "repo_id bigint, login string")
    actual = related_repos(members, len(rows), hub_degree=hub_degree, giants=2)
    teams_with_placeholders = {
        repo: {login or f"unknown{repo}" for login in team}
        for repo, team in teams.items()
    }
    assert sorted(actual.collect()) == compute_expected_similar_teams(
        teams_with_placeholders, 2
    )


def test_topic_shared_by_all_repos_does_not_merge_communities(spark):
    topic_lists = (
        [["yolo", "camera", "lens"]] * 6
        + [["audio", "speech"]] * 5
        + [["camera"], ["speech"]]
        + [["solo"]] * 9
    )
    repos = frame(
        spark,
        RAW_REPOS,
        [
            make_repo_fetch(i, topics=[*topics, "python"])
            for i, topics in enumerate(topic_lists)
        ],
    )
    assert by(
        topic_communities(topic_pairs(repos)),
        "topic",
        "theme",
        "theme_topics",
        "mapped_category",
    ) == {
        **dict.fromkeys(("yolo", "camera", "lens"), ("camera", 3, "Computer Vision")),
        **dict.fromkeys(("audio", "speech"), ("speech", 2, None)),
    }


def test_topic_communities_follow_highest_weight_edge_per_topic(graph):
    weights, freq = defaultdict(dict), {}
    for pair in graph.rows(TOPIC_PAIRS):
        for src, dst in ("ab", "ba"):
            topic, freq[topic] = pair[f"topic_{src}"], pair[f"repos_{src}"]
            if (
                pair["lift"] >= MIN_LIFT
                and pair["repos_both"] >= MIN_COVERAGE * freq[topic]
            ):
                weights[topic][pair[f"topic_{dst}"]] = pair["repos_both"] * math.log(
                    pair["lift"]
                )
    neighbours = {
        topic: sorted(weights[topic].keys() & weights.keys()) for topic in weights
    }
    closest = {
        topic: max(neighbours[topic], key=weights[topic].get)
        for topic in weights
        if neighbours[topic]
    }
    groups = {topic: {topic} for topic in weights}
    for topic, neighbour in closest.items():
        merged = groups[topic] | groups[neighbour]
        groups |= dict.fromkeys(merged, merged)
    expected = {
        topic: (
            max(sorted(groups[topic] & closest.keys()), key=freq.get),
            closest[topic],
        )
        for topic in closest
    }
    assert (
        by(queries.topic_communities(*graph.source), "topic", "theme", "closest_topic")
        == expected
    )
