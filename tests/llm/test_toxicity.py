"""Test that the toxicity classifier learns from its labels and scores texts without truncation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from repotide.llm import gru, queries
from repotide.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_rows,
)

# Made-up words stand in for insults.
INSULTS = [f"grumbl{suffix}" for suffix in ("ix", "or", "ant", "ush", "ek")]


def text(seed, length, insult=None, position=0):
    tokens = generate_words(seed, length, 2000)
    if insult:
        tokens[position % length] = insult
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, text(n, 20 + n % 200, INSULTS[n % 5] if n % 4 == 0 else None, n))
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (n, 0) for n in range(1000, 1020)
    ]
    labels += [(0, 0), (1, None), (None, 1)]
    docs_df = documents(
        spark,
        [*rows, *rows[:5], *enumerate(EDGE_CASE_TEXTS, start=1000), (None, "no id")],
    )
    return fit_toxicity(docs_df, create_labels_df(spark, labels))


def scores(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    positions = [0, 79, 80, 95, 96, 15_000, -1]
    assert (
        min(
            scores(
                spark,
                model,
                [text(9000, 30_001, "GRUMBLOR!", position) for position in positions],
            )
        )
        >= 0.7
    )


def test_character_features_generalize_to_unseen_words(spark, model):
    unseen_score, clean_score = scores(
        spark, model, [text(9001, 100, "grumblest", 50), text(9001, 100)]
    )
    assert unseen_score > 10 * clean_score


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text(9000, 30_001)),
        (None, "a b"),
        (None, "a b"),
    ]
    filtered_df = drop_toxic(
        documents(spark, [*clean_rows, (60, text(9002, 30, INSULTS[0]))], 1), model
    )
    assert filtered_df.collect() == documents(spark, clean_rows, 1).collect()
    assert scores(spark, model, [None, "", "?!"]) == [0, 0, 0]
    assert scores(spark, model, []) == []


def test_learns_from_cjk_text_without_spaces(spark):
    def generate_cjk_text(seed, is_toxic):
        # Random CJK characters, with a four-character placeholder insult in toxic texts.
        rng = random.Random(seed)
        chars = [chr(0x4E00 + rng.randrange(40)) for _ in range(800)]
        chars.insert(rng.randrange(800), "咕噜咕哝" * is_toxic)
        return "".join(chars)

    docs_df = documents(
        spark, [(n, generate_cjk_text(n, n % 4 == 0)) for n in range(400)]
    )
    model = fit_toxicity(
        docs_df, create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    held_out_scores = scores(
        spark, model, [generate_cjk_text(1000 + n, n % 2 == 0) for n in range(40)]
    )
    assert [score >= 0.7 for score in held_out_scores] == [True, False] * 20


def test_empty_training_set_yields_zero_score(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert scores(spark, model, ["anything at all"]) == [pytest.approx(0, abs=1e-6)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in gru.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    word_mask = np.arange(6)[:, None] < [6, 1, 3, 6, 4]
    labels = np.array([1, 0, 0, 1, 0])

    def compute_loss():
        toxic_probs = 0.1 + 0.9 * gru.sigmoid(
            gru.compute_logits(weights, inputs, word_mask)
        )
        return -np.log(np.where(labels, toxic_probs, 1 - toxic_probs)).mean()

    weight_grads, input_grads = gru.compute_gradients(
        weights, inputs, word_mask, labels, noise=0.1
    )
    for value, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        step = rng.normal(0, 1e-7, value.shape)
        loss_before = compute_loss()
        value += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels = dict(load_sample_rows(spark, data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    positive_rate_by_label = [
        np.mean(
            [
                row.predicted
                for row in scored_rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.9
