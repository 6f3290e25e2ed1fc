"""Test MinHash near-duplicate components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from repotide.llm import queries, sql
from repotide.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from repotide.llm.stars import star_components
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_words,
    load_sample_rows,
    find_connected_components,
)


def compute_expected_components(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = split_lowercase_words(text)
        shingles[doc_id] = {
            " ".join(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a] and 0.8 <= len(shingles[b]) / len(shingles[a]) <= 1.25
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    components = find_connected_components(shingles, edges)
    return {
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    }


def collect_components(df):
    return set(
        map(tuple, df.select("doc_id", "n_shingles", "component_id", "kept").collect())
    )


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def build_adversarial_corpus():
    template = generate_words("template", 150)
    passage = generate_words("passage", 80)
    chain = generate_words("chain", 400)
    threshold_words = generate_words("exactly", 103, 10**9)
    word_lists = [
        *(apply_random_edits(template, variant % 9, variant) for variant in range(120)),
        *(
            passage + apply_random_edits(generate_words(group, 40), variant, variant)
            for group in range(40)
            for variant in range(group % 3 + 1)
        ),
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        threshold_words,
        threshold_words[:83],
        threshold_words[21:],
        generate_words("long", 30_000),
        apply_random_edits(generate_words("long", 30_000), 300, 0),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a b",
        "é A B",
        "a\tb  c",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize("block_shingles", [1_000_000, 15_000])
def test_components_match_brute_force_on_adversarial_corpus(strained, block_shingles):
    rows = build_adversarial_corpus()
    result_df = find_near_duplicates(
        documents(strained, rows),
        MinHashConfig(shingle_words=4),
        block_shingles=block_shingles,
    )
    assert collect_components(result_df) == compute_expected_components(rows, 4)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 200))
    other_text = " ".join(generate_words(2, 200))
    expected_rows = [
        (1, text),
        (3, other_text),
        (4, None),
        (5, ""),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        spark,
        [
            *expected_rows,
            (1, text),
            (2, text.upper() + " more"),
            (3, "a shorter text"),
            (4, None),
        ],
    )
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        documents(spark, expected_rows).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_star_components_finds_min_node_in_paths_and_hubs(strained):
    path = random.Random(0).sample(range(100, 200), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (5, 6),
        (6, 5),
        (None, 1),
    ]
    expected = find_connected_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    actual = star_components(
        strained.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_report_matches_brute_force_and_sql_on_sample_data(spark, sample_dir):
    rows = load_sample_rows(spark, sample_dir, "documents", "doc_id", "text")
    report_df = queries.near_duplicate_documents(spark, sample_dir)
    assert collect_components(report_df) == compute_expected_components(rows, 4)
    assert_same_rows(report_df, run_sql(sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir))
