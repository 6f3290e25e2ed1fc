"""Tests for the class model: exact counts, normalized probabilities and generalization to unseen text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from repotide.llm import queries
from repotide.llm.class_model import RARE, fit_class_model
from repotide.llm.exchange import likelihood_gains, log_likelihood
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_words,
    load_sample_rows,
)


def tokens(text):
    return [*split_lowercase_words(text), None]


def assert_counts_are_exact(scored, rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))

    def compute_base_score(doc_tokens):
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )

    total = counts.total()
    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            compute_base_score(doc_tokens),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in rows)
    ]
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored]
    assert sorted(actual, key=str) == [
        pytest.approx(row) for row in sorted(expected, key=str)
    ]


def sentence(seed):
    """Generate a sentence that cycles through three word classes in a fixed order."""
    rng = random.Random(seed)
    return " ".join(
        f"{word_class}{rng.randrange(6)}"
        for _ in range(8)
        for word_class in ("Who", "does", "what")
    )


TRAINING_TEXTS = [*map(sentence, range(150)), *EDGE_CASE_TEXTS, "rare rare word"]


@pytest.fixture(scope="module")
def model(strained):
    return fit_class_model(
        documents(strained, list(enumerate(TRAINING_TEXTS))), classes=6, rounds=8
    )


def test_scores_every_row_with_exact_counts(strained, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "RARE unseen"),
        (50, "RARE unseen"),
        (50, "word"),
        (None, " ".join(generate_words(0, 50_000))),
    ]
    scored = model.score(documents(strained, rows)).collect()
    assert_counts_are_exact(scored, rows, TRAINING_TEXTS)
    assert all(
        -math.inf < row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored
    )


def test_learns_synthetic_word_classes(strained, model):
    rows = [(1, sentence(1000)), (2, " ".join(reversed(sentence(1000).split())))]
    original_row, reversed_row = (
        model.score(documents(strained, rows)).orderBy("doc_id").collect()
    )
    assert original_row.perplexity < 7 and reversed_row.perplexity > 100


def test_next_token_probabilities_sum_to_one_for_each_class(model):
    tables = model.tables
    emission_probs = 10 ** tables.log_emissions()
    emission_probs[RARE] *= 1 + sum(
        row["count"] + 1 for row in model.rare_counts.collect()
    )
    assert tables.transitions.sum() == model.tokens
    assert 10 ** tables.log_transitions()[
        :, tables.classes
    ] @ emission_probs == pytest.approx(1)


def test_gains_match_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    sequence = rng.integers(12, size=500)
    classes = np.arange(12) % 4
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (sequence, np.roll(sequence, 1)), 1)

    def count_transitions(assignments):
        return np.eye(4)[assignments].T @ bigrams @ np.eye(4)[assignments]

    off_diag = bigrams - np.diag(bigrams.diagonal())
    gains = likelihood_gains(
        count_transitions(classes),
        classes,
        off_diag @ np.eye(4)[classes],
        off_diag.T @ np.eye(4)[classes],
        bigrams.diagonal(),
    )
    for word, target in np.ndindex(gains.shape):
        expected_gain = log_likelihood(
            count_transitions(np.where(np.arange(12) == word, target, classes))
        ) - log_likelihood(count_transitions(classes))
        assert gains[word, target] - gains[word, classes[word]] == pytest.approx(
            expected_gain, abs=1e-8
        )


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_class_model(documents(spark, []), rounds=1)
    assert model.score(documents(spark, [])).collect() == []
    [row] = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.perplexity) == (
        3,
        0,
        0,
        pytest.approx(2),
    )


def test_class_model_scores_on_sample_data(spark, sample_dir):
    rows = load_sample_rows(spark, sample_dir, "documents", "doc_id", "text")
    training_docs = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    scored = queries.class_model_scores(spark, sample_dir).collect()
    assert_counts_are_exact(scored, rows, training_docs.values())
    assert {row.doc_id for row in scored if not row.held_out} == set(training_docs)
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(text)) for text in training_docs.values())
    }
    held_out = [row for row in scored if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )
