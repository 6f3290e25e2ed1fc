"""Toxicity scoring with a bidirectional GRU over overlapping windows of each text.

A document's score is the maximum of its window scores. Training follows the same rule: Spark mines the highest-scoring
window of each labelled document, the network is fitted to those windows in NumPy, and both steps are repeated with the
updated network. Clean windows from earlier rounds are retained as hard negatives. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, sqrt, xxhash64

from repotide.llm import gru
from repotide.llm.arrays import (
    BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    numbers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from repotide.llm.documents import split_by_ids, select_texts
from repotide.llm.shingle_sets import shingle_sets
from repotide.llm.word_inputs import (
    EMBEDDING_ROWS,
    EMBEDDING_SIZE,
    INPUT_SIZE,
    MIN_TOXIC_DOCS,
    FeatureStats,
    FeatureStatsLookup,
    WordFeatures,
    embed,
    feature_counts,
    update_embeddings,
    quote,
    extract_word_features,
)
from repotide.operators.lineage import save, save_and_measure
from repotide.operators.ordering import first_per_group

WINDOW_WORDS = 96
STRIDE_WORDS = 80

_HIDDEN_SIZE = 12
_INFERENCE_BATCH_SIZE = 1024

# Probability that a clean window is used as a toxic example, due to a wrong label or a wrongly selected window.
_LABEL_NOISE_RATE = 0.03

_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05


class _Windows(NamedTuple):
    """Window ``j`` covers words ``[starts[j], ends[j])``. The windows of text ``i`` begin at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A model trained by :func:`fit_toxicity`, at most a few megabytes in size."""

    evidence: FeatureStats
    embeddings: np.ndarray
    weights: gru.Weights

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity probability over the text's windows, or 0 if it is null or has no words.

        The score depends only on the text, so duplicate rows score the same and other columns have no effect.
        """

        @arrow_udf("double")
        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup = FeatureStatsLookup(self.evidence)
            for texts in text_batches:
                chunks = rebatch_by_bytes(
                    [pa.record_batch({"text": texts})], size=2 * BATCH_BYTES
                )
                yield pa.array(
                    np.concatenate(
                        [[], *(self._scores(lookup, chunk["text"]) for chunk in chunks)]
                    )
                )

        return toxicity(text)

    def window_logits(
        self, features: WordFeatures, word_stats: np.ndarray, windows: _Windows
    ) -> np.ndarray:
        """Compute the network's logit for each window, given the feature statistics of each distinct word."""
        word_embeddings = embed(
            self.embeddings, features.distinct, features.grams, features.gram_offsets
        )
        input_table = np.pad(
            np.column_stack((word_stats, word_embeddings)), ((0, 1), (0, 0))
        )
        logits = np.zeros(len(windows.starts))
        for start in range(0, len(logits), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            index_matrix = _word_index_matrix(
                features, windows.starts[batch_slice], windows.ends[batch_slice]
            )
            logits[batch_slice] = gru.compute_logits(
                self.weights,
                input_table.take(index_matrix, axis=0).transpose(0, 2, 1),
                index_matrix >= 0,
            )
        return logits

    def _scores(self, lookup: FeatureStatsLookup, texts: pa.Array) -> np.ndarray:
        features = extract_word_features(texts)
        windows = _sliding_windows(features)
        scores = np.zeros(len(texts))
        probabilities = gru.sigmoid(
            self.window_logits(features, lookup.of(features), windows)
        )
        np.maximum.at(scores, parent_indices(windows.offsets), probabilities)
        return scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs_per_label: int = 5000,
    max_features: int = 200_000,
    rounds: int = 2,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most ``max_docs_per_label`` labelled documents from each class.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and ids are ignored, and a document is toxic if any row labels it
    so. Exact duplicates and most near-duplicates count once. With no toxic examples, every score is close to 0.

    Every word and n-gram is fed to the network as an embedding. The sample's ``max_features`` most predictive ones also
    contribute their log-odds. Only those features and one window per document per round are collected to the driver.
    """
    sample, counts = save_and_measure(
        _sample_training_docs(docs, labels, max_docs_per_label, seed),
        toxic=F.sum("label"),
        all=count("*"),
    )
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        _collect_feature_stats(
            sample, ((counts["toxic"] or 0) + 1) / (counts["all"] + 2), max_features
        ),
        0.01 * rng.standard_normal((EMBEDDING_SIZE, EMBEDDING_ROWS), np.float32),
        gru.init_weights(INPUT_SIZE, _HIDDEN_SIZE, rng),
    )
    examples = None
    for round_index in range(rounds):
        mined_windows = sample.mapInArrow(
            partial(_most_toxic_windows, model, round_index > 0),
            "label int, text string",
        )
        previous_negatives = (
            [examples.filter(numbers(examples["label"]) == 0)] if round_index else []
        )
        examples = pa.concat_tables([mined_windows.toArrow(), *previous_negatives])
        if not numbers(examples["label"]).any():
            model.weights["output"][:], model.weights["output_bias"][:] = 0, -20
            break
        _train(
            model,
            examples.sort_by([("text", "ascending"), ("label", "ascending")]),
            steps,
            rng,
        )
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _sliding_windows(features: WordFeatures) -> _Windows:
    """Build overlapping windows that cover every word. Each text's last window is shifted back to make it full length."""
    offsets = features.words.offsets
    word_counts = np.diff(offsets)
    max_starts = np.maximum(word_counts - WINDOW_WORDS, 0)
    window_offsets = sizes_to_offsets((word_counts > 0) - (-max_starts // STRIDE_WORDS))
    rows = parent_indices(window_offsets)
    starts = offsets[rows] + np.minimum(
        (np.arange(len(rows)) - window_offsets[rows]) * STRIDE_WORDS, max_starts[rows]
    )
    return _Windows(
        starts, np.minimum(starts + WINDOW_WORDS, offsets[rows + 1]), window_offsets
    )


def _word_index_matrix(
    features: WordFeatures, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distinct-word index at each time step of each window, padded with -1."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return np.where(positions < ends, features.numbers.take(positions, mode="clip"), -1)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs_per_label: int, seed: int
) -> DataFrame:
    """Sample the training documents and return their ``label`` and ``text``.

    A large cluster of near-duplicates would make all of its words look predictive, so each class is deduplicated by
    minimum shingle hash and then by maximum shingle hash.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampling_hash = xxhash64(lit(seed), "doc_id")
    clean, toxic = (
        doc_labels.filter(col("label") == label)
        .orderBy(sampling_hash)
        .limit(max_docs_per_label)
        for label in (0, 1)
    )
    sampled_labels = save(clean.union(toxic))

    def add_min_max_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], 4)
            non_empty = np.flatnonzero(np.diff(offsets))
            min_shingles, max_shingles = (
                pa.array(shingles.view(np.int64)[indices])
                for indices in (offsets[non_empty], offsets[non_empty + 1] - 1)
            )
            yield batch.take(non_empty).append_column(
                "smallest", min_shingles
            ).append_column("largest", max_shingles)

    texts, _ = split_by_ids(select_texts(docs), sampled_labels.select("doc_id"))
    sample = texts.mapInArrow(
        add_min_max_shingles, "doc_id long, text string, smallest long, largest long"
    )
    sample = sample.join(sampled_labels, "doc_id")
    for shingle_col in ("smallest", "largest"):
        sample = first_per_group(sample, ["label", shingle_col], ["doc_id", "text"])
    return sample.select("label", "text").repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )


def _split_by_label(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    for batch in rebatch_by_bytes(batches, size=2 * BATCH_BYTES):
        for label in (0, 1):
            yield label, batch["text"].filter(numbers(batch["label"]) == label)


def _collect_feature_stats(
    sample: DataFrame, toxic_prior: float, max_features: int
) -> FeatureStats:
    def count_features(batches: Batches) -> Batches:
        for label, texts in _split_by_label(batches):
            features, counts = feature_counts(texts)
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": counts * label,
                    "clean": counts * (1 - label),
                }
            )

    counts = sample.mapInArrow(
        count_features, "feature long, toxic long, clean long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Subtract one to allow for leave-one-out lookups, which exclude a clean training document's own count.
    expected = (col("toxic") + col("clean") - 1) * toxic_prior
    residual = (col("toxic") - expected) / sqrt(expected + 1)
    ranked_features = counts.filter(
        (col("toxic") >= MIN_TOXIC_DOCS) & (residual > 0)
    ).orderBy(residual.desc(), "feature")
    return FeatureStats(
        *map(numbers, ranked_features.limit(max_features).toArrow().columns),
        toxic_prior,
    )


def _most_toxic_windows(
    model: ToxicityModel, is_trained: bool, batches: Batches
) -> Batches:
    """Yield each document's top window, ranked by logit or, if the network is untrained, by feature statistics."""
    lookup = FeatureStatsLookup(model.evidence)
    for label, texts in _split_by_label(batches):
        features = extract_word_features(texts)
        windows = _sliding_windows(features)
        word_stats = lookup.of(features, label)
        if is_trained:
            window_scores = model.window_logits(features, word_stats, windows)
        else:
            index_matrix = _word_index_matrix(features, windows.starts, windows.ends)
            window_scores = np.append(word_stats.sum(axis=1), 0)[index_matrix].max(
                axis=0
            )
        order = np.lexsort((-window_scores, parent_indices(windows.offsets)))
        top_windows = order[windows.offsets[:-1][np.diff(windows.offsets) > 0]]
        excerpts = quote(
            features.words, windows.starts[top_windows], windows.ends[top_windows]
        )
        yield pa.record_batch(
            {"label": np.full(len(top_windows), label, np.int32), "text": excerpts}
        )


def _rotate_windows(index_matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a random circular shift to each window so that the network cannot memorise word positions."""
    sizes = (index_matrix >= 0).sum(axis=0)
    positions = (np.arange(len(index_matrix))[:, None] + rng.integers(sizes)) % sizes
    return np.where(
        index_matrix >= 0, np.take_along_axis(index_matrix, positions, axis=0), -1
    )


def _train(
    model: ToxicityModel, examples: pa.Table, steps: int, rng: np.random.Generator
) -> None:
    """Train the model in place on single-window examples, linearly decaying the network's learning rate."""
    features = extract_word_features(examples["text"].combine_chunks())
    labels = numbers(examples["label"])
    lookup = FeatureStatsLookup(model.evidence)
    optimiser = gru.Adam(model.weights)
    word_stats = np.stack([lookup.of(features, label) for label in (0, 1)])
    # Sample classes by the square root of their frequency, oversampling the minority class while keeping it the rarer one.
    sampling_weights = np.bincount(labels)[labels] ** -0.5
    for step in range(steps):
        batch_indices = rng.choice(
            len(labels), _TRAIN_BATCH_SIZE, p=sampling_weights / sampling_weights.sum()
        )
        index_matrix = _rotate_windows(
            _word_index_matrix(
                features,
                features.words.offsets[batch_indices],
                features.words.offsets[batch_indices + 1],
            ),
            rng,
        )
        is_word = index_matrix >= 0
        word_ids = index_matrix[is_word]
        word_labels = np.broadcast_to(labels[batch_indices], index_matrix.shape)[
            is_word
        ]
        ngram_counts = (
            features.gram_offsets[word_ids + 1] - features.gram_offsets[word_ids]
        )
        ngrams = features.grams[
            concat_ranges(features.gram_offsets[word_ids], ngram_counts)
        ]
        embedding_args = (
            features.distinct[word_ids],
            ngrams,
            sizes_to_offsets(ngram_counts),
        )

        inputs = np.zeros((*index_matrix.shape, INPUT_SIZE), np.float32)
        inputs[is_word] = np.column_stack(
            (
                word_stats[word_labels, word_ids],
                embed(model.embeddings, *embedding_args),
            )
        )
        weight_grads, input_grads = gru.compute_gradients(
            model.weights,
            inputs.transpose(0, 2, 1),
            is_word,
            labels[batch_indices],
            _LABEL_NOISE_RATE,
        )
        embedding_grads = input_grads.transpose(0, 2, 1)[is_word][
            :, -2 * EMBEDDING_SIZE :
        ]
        optimiser.step(weight_grads, _LEARNING_RATE * (1 - step / steps))
        update_embeddings(
            model.embeddings,
            *embedding_args,
            -_EMBEDDING_LEARNING_RATE * embedding_grads,
        )
