"""A Brown class bigram model: P(word | previous word) = P(class | previous class) P(word | class).

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the context of the first
word. All counts cover the whole training corpus. Frequent words are assigned a class by exchange clustering. Rare words
share one class with unseen words but keep their own counts. Those counts stay in a distributed table and are joined in
when scoring, so the vocabulary can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, xxhash64

from repotide.llm.arrays import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    rebatch_by_bytes,
    numbers,
    sizes_to_offsets,
    segment_sums,
)
from repotide.llm.documents import select_texts
from repotide.llm.exchange import count_bigrams_by_shard, cluster_words, shard_count
from repotide.llm.words import split_words
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save_and_count, save_and_measure

# Reserved ids for the rare-word bucket and the end token, used as both word ids and class ids.
RARE, END = 0, 1

_END_FINGERPRINT = 0


@dataclass(frozen=True)
class ClassTables:
    """The model's bounded-size tables. Word ``i + 1`` has fingerprint ``frequent[i]``, starting with the end token."""

    frequent: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    rare_words: int

    def log_transitions(self) -> np.ndarray:
        """Return log10 P(class | previous class), interpolated with class frequencies (Witten-Bell smoothing)."""
        totals = self.transitions.sum(axis=1)
        prior = totals + np.isin(np.arange(len(totals)), (RARE, END))
        num_successors = np.maximum(np.count_nonzero(self.transitions, axis=1), 1)[
            :, None
        ]
        probs = (self.transitions + num_successors * prior / prior.sum()) / (
            totals[:, None] + num_successors
        )
        return np.log10(probs, out=np.full_like(probs, -np.inf), where=probs > 0)

    def log_emissions(self) -> np.ndarray:
        """Return log10 P(word | class). Rare words use add-one smoothing; the ``RARE`` entry is for an unseen word."""
        counts = np.maximum(self.counts, 1)
        totals = np.maximum(self.transitions.sum(axis=1), 1)
        counts[RARE], totals[RARE] = (
            1,
            self.transitions[RARE].sum() + self.rare_words + 1,
        )
        return np.log10(counts / totals[self.classes])


@dataclass(frozen=True)
class ClassModel:
    """A model fitted by :func:`fit_class_model`, with corpus size ``tokens`` and vocabulary size ``distinct``."""

    tables: ClassTables
    rare_counts: DataFrame
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under an add-one unigram
        baseline. Null or blank text consists of just the end token. Each input row produces one output row, even with
        a null or duplicate id; other columns are ignored.
        """
        texts = select_texts(docs, xxhash64("text").alias("content"))
        schema = "doc_id long, content long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"
        scored, num_docs = save_and_count(
            texts.mapInArrow(partial(_score_frequent, self.tables), schema)
        )

        keys = ["content", "n_tokens"]
        rare = (
            scored.select(*keys, "rare")
            .dropDuplicates(keys)
            .select(*keys, explode("rare").alias("word"))
        )
        seen = skew_join(
            rare,
            self.rare_counts,
            ["word"],
            like=scored.select(explode("rare").alias("word")),
        )
        deltas = seen.groupBy(keys).agg(
            count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("extra")
        )
        joined = skew_join(
            scored.drop("rare"), deltas, keys, "left", at_most=num_docs
        ).fillna(0, ["known", "extra"])

        score = col("score") + col("extra")
        baseline = (
            col("log_counts")
            + col("extra")
            - col("n_tokens") * math.log10(self.tokens + self.distinct + 1)
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("known")).alias("n_known"),
            baseline.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )


def fit_class_model(
    docs: DataFrame,
    *,
    classes: int = 64,
    rounds: int = 6,
    min_count: int = 5,
    min_share: float = 2.5e-7,
) -> ClassModel:
    """Fit a model on the ``text`` column. Duplicate rows each count, and empty input yields a uniform model.

    A word is clustered if it occurs at least ``min_count`` times and makes up at least ``min_share`` of the tokens, so
    at most ``1 / min_share`` words (18 bytes each) are collected to the driver or sent to tasks. ``classes`` must be
    at least 3.
    """
    texts = select_texts(docs).select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "word long, count long")
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary, totals = save_and_measure(
        word_counts, tokens=F.sum("count"), distinct=count("*")
    )
    num_tokens = totals["tokens"] or 0
    vocab_size = totals["distinct"]

    is_frequent = (col("count") >= max(min_count, min_share * num_tokens)) | (
        col("word") == _END_FINGERPRINT
    )
    words, counts = map(numbers, vocabulary.where(is_frequent).toArrow().columns)
    is_end = words == _END_FINGERPRINT
    order = np.lexsort((words, -counts, ~is_end))[is_end.sum() :]
    frequent = np.append(_END_FINGERPRINT, words[order])
    counts = np.append([0, counts[is_end].sum()], counts[order])

    num_shards = shard_count(num_tokens, len(counts))

    def count_bigrams(batches: Batches) -> Batches:
        return count_bigrams_by_shard(
            (np.append(END, ids) for *_, ids in _index_tokens(frequent, batches)),
            num_shards,
        )

    bigrams = texts.mapInArrow(count_bigrams, "shard long, counts binary")
    word_classes, transitions = cluster_words(
        bigrams, num_shards, len(counts), classes, rounds
    )
    tables = ClassTables(
        frequent, counts, word_classes, transitions, rare_words=vocab_size - len(words)
    )
    return ClassModel(tables, vocabulary.where(~is_frequent), num_tokens, vocab_size)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token fingerprints and per-text offsets, appending an end token to each text."""
    words = split_words(pc.ascii_lower(texts))
    fingerprints = np.insert(
        words.fingerprints().view(np.int64), words.offsets[1:], _END_FINGERPRINT
    )
    return fingerprints, words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, size=16 * BATCH_BYTES):
        fingerprints = np.concatenate(
            [_tokenize(chunk["text"])[0] for chunk in rebatch_by_bytes([batch])]
        )
        yield pa.record_batch(
            list(np.unique(fingerprints, return_counts=True)), ["word", "count"]
        )


def _index_tokens(
    frequent: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch with the fingerprints, offsets and word ids of its tokens."""
    index = pd.Index(frequent)
    for batch in rebatch_by_bytes(batches):
        fingerprints, offsets = _tokenize(batch["text"])
        yield batch, fingerprints, offsets, index.get_indexer(fingerprints) + 1


def _score_frequent(tables: ClassTables, batches: Batches) -> Batches:
    """Score each text with its rare words treated as unseen, and list those words in the ``rare`` column."""
    transitions = tables.log_transitions()
    emissions = tables.log_emissions()
    log_counts = np.log10(tables.counts + 1)
    for batch, fingerprints, offsets, ids in _index_tokens(tables.frequent, batches):
        classes = tables.classes[ids]
        is_rare = ids == RARE
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(tables.counts[ids] > 0, offsets),
                "log_counts": segment_sums(log_counts[ids], offsets),
                "score": segment_sums(
                    transitions[np.append(END, classes[:-1]), classes] + emissions[ids],
                    offsets,
                ),
                "rare": to_list_array(
                    fingerprints[is_rare],
                    sizes_to_offsets(segment_sums(is_rare, offsets)),
                ),
            }
        )
