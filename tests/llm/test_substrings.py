"""Test seed-and-extend substring deduplication against a brute-force sliding-window lookup."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from repotide import settings
from repotide.llm import queries, sql, substrings
from repotide.llm.substrings import remove_repeats, find_repeated_spans
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_rows,
    words,
)


def deduplicate_brute_force(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        results[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ], len(removed_positions)
    return results


def build_adversarial_corpus():
    """Build a corpus with small vocabularies so that many anchors recur in different contexts.

    Extending from an anchor's first occurrence is not enough to resolve these matches.
    """
    rng = random.Random(0)
    passage = generate_words("passage", 70)
    long_doc = generate_words("long", 5000)
    word_lists = [
        *(generate_words(seed, rng.randrange(400), vocabulary=2) for seed in range(40)),
        *(
            generate_words(seed, 9)
            + passage[rng.randrange(40) :][: rng.randrange(15, 50)]
            + generate_words(-seed, 3, 3)
            for seed in range(80)
        ),
        long_doc,
        long_doc[:2000] + ["changed"] + long_doc[2001:] + long_doc[100:160],
        ["same"] * 300,
        ["tick", "tock", "é" * 50] * 90,
        *(
            (
                generate_words(seed, seed % 4, 3)
                + generate_words(seed % 5, 1 + seed % 7) * rng.randrange(2, 30)
            )
            * 2
            for seed in range(70)
        ),
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(("min_words", "anchor_words"), [(20, 8), (13, 2), (3, 8)])
def test_remove_repeats_matches_brute_force(strained, min_words, anchor_words):
    rows = build_adversarial_corpus()
    deduplicated_rows = remove_repeats(
        documents(strained, rows), min_words, anchor_words, count_as="size"
    ).collect()
    assert len(deduplicated_rows) == len(rows)
    assert {
        row.doc_id: (words(row.text), row.size) for row in deduplicated_rows
    } == deduplicate_brute_force(rows, min_words)


def test_excerpt_requests_for_hot_document_are_split_into_bounded_chunks(
    strained, monkeypatch
):
    def extract_with_size_check(
        batches,
        extract_excerpts=substrings._excerpts,
        max_requests=3 * settings.get_hot_key_threshold(strained),
    ):
        for batch in batches:
            if max(batch["asked"].value_lengths().to_pylist()) > max_requests:
                raise MemoryError
            yield from extract_excerpts([batch])

    monkeypatch.setattr(substrings, "_excerpts", extract_with_size_check)
    source_words = generate_words("book", 4000)
    rows = [
        (0, " ".join(source_words)),
        *(
            (start, " ".join(source_words[start : start + 30]))
            for start in range(1, 3900, 13)
        ),
    ]
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_repeated_spans(documents(strained, rows), 20).collect()
    }
    assert spans_by_id == {doc_id: [(0, 30)] for doc_id, _ in rows[1:]}


def test_spans_are_maximal(spark):
    passage = generate_words(0, 3000)
    docs_df = documents(
        spark,
        [
            (1, " ".join(passage)),
            (2, " ".join(["new", *passage, "new", *passage[5:55]])),
        ],
    )
    assert [
        (row.doc_id, row.spans) for row in find_repeated_spans(docs_df).collect()
    ] == [(2, [(1, 3001), (3002, 3052)])]


def test_long_periodic_repeats_merge_into_one_span(spark):
    docs_df = documents(
        spark,
        [
            (1, "spam " * 1_000_000),
            (2, "top " + "tick tock " * 100_000 + "end"),
            (3, "spam " * 99),
        ],
    )
    spans_by_id = {
        row.doc_id: row.spans for row in find_repeated_spans(docs_df).collect()
    }
    assert spans_by_id == {1: [(1, 1_000_000)], 2: [(3, 200_001)], 3: [(0, 99)]}


def test_preserves_whitespace_other_columns_and_edge_case_rows(spark):
    passage = " ".join(generate_words(0, 60))
    unchanged_rows = [
        (1, f" {passage}\n"),
        (1, f" {passage}\n"),
        (2, None),
        (2, "another\ttext"),
        (None, passage),
    ]
    docs_df = documents(
        spark,
        [*unchanged_rows, *[(2, f"Top\n\n{passage} \nbottom\n")] * 2, (3, passage)],
    )
    expected_df = documents(
        spark, [*unchanged_rows, *[(2, "Top\n\nbottom\n")] * 2, (3, "")]
    )
    assert Counter(remove_repeats(docs_df).drop("n_chars").collect()) == Counter(
        expected_df.drop("n_chars").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_brute_force_and_sql_on_sample_data(spark, sample_dir):
    expected = deduplicate_brute_force(
        load_sample_rows(spark, sample_dir, "documents", "doc_id", "text"), 20
    )
    report_df = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(report_df, run_sql(sql.REPEATED_PASSAGES, sample_dir))
    assert set(map(tuple, report_df.collect())) == {
        (
            doc_id,
            len(retained_words) + num_removed,
            num_removed,
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, (retained_words, num_removed) in expected.items()
    }
