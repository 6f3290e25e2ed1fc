"""Test nearest-neighbour search and embedding deduplication against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from repotide.llm import queries, sql
from repotide.llm.descent import DescentConfig, Nodes, run_nn_descent
from repotide.llm.embedding_dedup import find_embedding_duplicates
from repotide.llm.multiprobe import HashTables
from repotide.llm.neighbours import nearest_neighbours
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import load_sample_rows, find_connected_components

INVALID_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [0.0, -0.0]),
    (-4, [1.0, None]),
    (-5, [float("nan"), 1.0]),
    (-6, [float("-inf"), 1.0]),
]


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    return df.withColumns(
        dict.fromkeys(("vector", "score", "node", "copies", "cell"), lit("extra"))
    )


def compute_search_recall(neighbours_df, rows, query_ids, k):
    """Validate ranks and scores, then return the mean recall@k."""
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    neighbours_by_query = defaultdict(list)
    for row in neighbours_df.orderBy("rank").collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == set(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        expected_ids = sorted(
            set(vectors) - {query_id},
            key=lambda vec_id: (-(vectors[vec_id] @ vectors[query_id]), vec_id),
        )[:k]
        hits += len(set(expected_ids) & {row.vec_id for row in neighbours})
    return hits / k / len(neighbours_by_query)


def test_search_recall_with_varying_norms_and_heavily_duplicated_vector(strained):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 24))[np.arange(1500) % 30] + rng.normal(
        0, 0.5, (1500, 24)
    )
    points *= rng.uniform(0.5, 2, (1500, 1))
    points[::3] = 1.5 * points[1]
    rows = list(enumerate(points.tolist()))
    df = embeddings(strained, [*rows, *rows[:50], *INVALID_VECTORS, (None, rows[0][1])])
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0 OR vec_id < 0"), 10, cell_values=24 * 200
    )
    assert compute_search_recall(neighbours_df, rows, range(0, 1500, 20), 10) >= 0.9


def test_search_recall_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rows = load_sample_rows(spark, data_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert (
        compute_search_recall(
            queries.nearest_embeddings(spark, data_dir), rows, query_ids, 20
        )
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = embeddings(
        spark,
        [
            (0, [1.0, 0.0]),
            (3, [2.0, 5.0]),
            (2, [2.0]),
            (1, [-1.0, 0.0]),
            *INVALID_VECTORS,
        ],
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id <= 0"))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    single_valid_df = df.filter("vec_id <= 0")
    assert (
        nearest_neighbours(single_valid_df, single_valid_df).collect()
        == nearest_neighbours(df.limit(0), df).collect()
        == []
    )


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    hash_tables = HashTables.draw(16, 1, 8, 3.0, 0)
    points = rng.normal(size=(4000, 16))
    probes = hash_tables.probes(points, 32)[:, 0]
    hits = (
        probes == hash_tables.buckets(points + rng.normal(0, 0.2, points.shape))
    ).sum(axis=0)
    assert all(len(set(row)) == 32 for row in probes)
    assert hits[0] > hits[1:4].mean() > hits[4:12].mean() > hits[12:].mean() > 0


def compute_expected_duplicates(rows):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (points @ points.T >= 0.9) & (ids[:, None] != ids)
    components = find_connected_components(ids, ids[np.argwhere(adjacency)].tolist())
    return {
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }


def generate_clustered_vectors():
    """Generate singletons, pairs, exact duplicates, and tight and loose clusters larger than any neighbour list."""
    rng = np.random.default_rng(1)
    clusters = (
        [(1, 0)] * 500
        + [(2, 0.25)] * 60
        + [(40, 0), (12, 0.1), (150, 0.05), (120, 0.33)]
    )
    points = np.concatenate(
        [
            rng.normal(size=32) + rng.normal(0, stddev, (size, 32))
            for size, stddev in clusters
        ]
    )
    return list(
        enumerate(rng.permutation(np.concatenate((points, points[-130::7]))).tolist())
    )


def test_degrees_and_components_match_brute_force_on_synthetic_clusters(strained):
    rows = generate_clustered_vectors()
    df = embeddings(
        strained, [*rows, *rows[:9], *INVALID_VECTORS, (None, rows[0][1]), (5, None)]
    )
    result = find_embedding_duplicates(df, DescentConfig(group_size=64), block_rows=50)
    assert result.recall == 1
    assert set(map(tuple, result.rows.collect())) == compute_expected_duplicates(
        rows
    ) | {(row[0], 0, row[0], True) for row in INVALID_VECTORS}


def test_connects_tight_clusters_with_saturated_neighbour_lists(spark):
    rng = np.random.default_rng(3)
    centres = np.pad([[1, 0], [0.93, 0.36]], ((0, 0), (0, 30)))
    rows = list(
        enumerate(
            (np.repeat(centres, 100, axis=0) + rng.normal(0, 0.002, (200, 32))).tolist()
        )
    )
    result_df = find_embedding_duplicates(embeddings(spark, rows)).rows
    assert set(map(tuple, result_df.collect())) == {
        (vec_id, 199, 0, vec_id == 0) for vec_id in range(200)
    }


def test_finds_bridge_edge_between_large_clusters(spark):
    rng = np.random.default_rng(4)
    angles = np.radians([0] * 600 + [65] * 600 + [20, 45])
    points = np.pad(
        np.column_stack((np.cos(angles), np.sin(angles))), ((0, 0), (0, 30))
    )
    rows = list(enumerate((points + rng.normal(0, 0.002, points.shape)).tolist()))
    result_df = find_embedding_duplicates(embeddings(spark, rows)).rows
    assert set(map(tuple, result_df.collect())) == {
        (n, 600 + (n >= 1200), 0, n == 0) for n in range(1202)
    }


def test_nn_descent_adds_edges_and_grows_saturated_neighbour_lists(spark):
    rows = generate_clustered_vectors()
    nodes = Nodes(
        spark.createDataFrame(rows, "node long, vector array<double>"), len(rows), 32
    )
    initial_df, refined_df = (
        run_nn_descent(
            nodes, DescentConfig(groupings=2, group_size=8, most_steps=steps), 0
        )
        for steps in (0, 3)
    )
    assert (
        refined_df.filter("cosine >= 0.9").count()
        > 1.2 * initial_df.filter("cosine >= 0.9").count()
    )
    assert {size for _, size in refined_df.groupBy("node").count().collect()} >= {
        8,
        16,
        32,
    }


def test_low_audit_recall_triggers_retry(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(400, 64)), 2, axis=0) + rng.normal(
        0, 0.25, (800, 64)
    )
    df = embeddings(spark, list(enumerate(points.tolist())))
    low_recall_config = DescentConfig(groupings=1, group_size=8, most_steps=0)
    initial_recall, retry_recall = (
        find_embedding_duplicates(df, low_recall_config, attempts=attempts).recall
        for attempts in (1, 2)
    )
    assert initial_recall < retry_recall < 1


def generate_near_threshold_pairs(rng, num_pairs):
    """Generate pairs of 64-dimensional vectors with a cosine similarity of 0.905."""
    axes = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2))).Q * rng.choice(
        [-1, 1], (num_pairs, 1, 1)
    )
    return np.concatenate((axes[:, :, 0], axes @ [0.905, np.sqrt(1 - 0.905**2)]))


@pytest.mark.parametrize("count", [1, 50_000, 3_000_000, 100_000_000])
def test_miss_probability_stays_bounded_as_row_count_grows(count):
    collision_probability = (1 - np.arccos(0.9) / np.pi) ** DescentConfig().bits(count)
    assert (1 - collision_probability) ** DescentConfig().groupings_for(count) <= 1e-4


def test_finds_near_threshold_pairs_with_many_hyperplanes_and_large_cluster(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate(
        (generate_near_threshold_pairs(rng, 1000), rng.normal(1, 0.01, (1000, 64)))
    )
    result = find_embedding_duplicates(
        embeddings(spark, list(enumerate(points.tolist()))),
        DescentConfig(group_size=2),
        attempts=1,
    )
    expected_pair_rows = {(n, 1, n % 1000, n < 1000) for n in range(2000)}
    assert set(map(tuple, result.rows.collect())) == expected_pair_rows | {
        (n, 999, 2000, n == 2000) for n in range(2000, 3000)
    }


def test_large_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(6)
    point_sets = (
        generate_near_threshold_pairs(rng, 20),
        rng.normal(1, 0.01, (1500, 64)),
        rng.normal(size=(3000, 64)),
    )
    df = embeddings(spark, list(enumerate(np.concatenate(point_sets).tolist())))
    result = find_embedding_duplicates(
        df, DescentConfig(groupings=1, most_steps=0), attempts=1
    )
    assert (
        result.recall
        == result.rows.filter("vec_id < 40 AND n_links = 1").count() / 40
        < 0.9
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(1, [1.0])]])
def test_input_without_pairs_yields_singleton_components(spark, rows):
    assert set(
        map(tuple, find_embedding_duplicates(embeddings(spark, rows)).rows.collect())
    ) == {(row[0], 0, row[0], True) for row in rows}


def test_report_matches_sql_on_synthetic_clusters(spark, tmp_path):
    embeddings(spark, [*generate_clustered_vectors(), *INVALID_VECTORS]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_same_rows(report_df, run_sql(sql.NEAR_DUPLICATE_EMBEDDINGS, tmp_path))


def test_report_matches_brute_force_and_sql_on_sample_data(spark, sample_dir):
    rows = load_sample_rows(spark, sample_dir, "embeddings", "vec_id", "embedding")
    report_df = queries.near_duplicate_embeddings(spark, sample_dir)
    assert set(map(tuple, report_df.collect())) == compute_expected_duplicates(rows)
    assert_same_rows(report_df, run_sql(sql.NEAR_DUPLICATE_EMBEDDINGS, sample_dir))
