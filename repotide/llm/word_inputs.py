"""Word-level and character n-gram input features for the toxicity network.

Both levels provide a learned embedding and *log-odds ratios* from the labelled documents, which measure how much more
often toxic documents contain the word or its highest-scoring character n-gram (Wang and Manning, 2012). Labels are
document-level and may be due to one word in a thousand, which training would rarely identify without these ratios.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from repotide.llm.arrays import (
    to_string_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from repotide.llm.words import Words, span_fingerprints, split_words

EMBEDDING_SIZE = 4
EMBEDDING_ROWS = 1 << 16

# Ratios are computed at two smoothing levels, each a pseudocount of documents of average toxicity with the feature.
_SMOOTHINGS = np.array([4.0, 40.0])

INPUT_SIZE = 2 * (len(_SMOOTHINGS) + EMBEDDING_SIZE)

# Features that occur in fewer toxic documents than this get a log-odds ratio of zero.
MIN_TOXIC_DOCS = 2

# Character n-gram sizes in bytes. Words are padded with one space on each side.
_GRAM_BYTES = np.array([5, 8])

# Longer words, including scripts without spaces, are split into chunks that overlap enough to preserve every n-gram.
_WORD_BYTES = 32
_PIECE_STRIDE = 18


class WordFeatures(NamedTuple):
    """Tokenised texts, with each word's vocabulary index and the fingerprints of the vocabulary and its n-grams."""

    words: Words
    numbers: np.ndarray
    distinct: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray


def extract_word_features(texts: pa.Array) -> WordFeatures:
    """Extract lowercase words and their n-grams, dropping ASCII punctuation. A short word is its own n-gram."""
    words = _split_long_words(
        split_words(pc.utf8_lower(texts), string.whitespace + string.punctuation)
    )
    word_ids, vocabulary = pd.factorize(words.fingerprints().view(np.int64))
    occurrence_idx = np.zeros(len(vocabulary), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    sizes = words.ends[occurrence_idx] - words.starts[occurrence_idx] + 2
    offsets = sizes_to_offsets(sizes)
    data = words.data.take(
        concat_ranges(words.starts[occurrence_idx] - 1, sizes), mode="clip"
    )
    data[offsets[:-1]] = data[offsets[1:] - 1] = ord(" ")
    widths = np.minimum(sizes[:, None], _GRAM_BYTES)
    counts = sizes[:, None] - widths + 1
    starts = concat_ranges(np.repeat(offsets[:-1], len(_GRAM_BYTES)), counts.ravel())
    # Invert the bits so that an n-gram does not collide with a word that has the same bytes.
    ngrams = ~span_fingerprints(
        data, starts, np.repeat(widths.ravel(), counts.ravel())
    ).view(np.int64)
    return WordFeatures(
        words, word_ids, vocabulary, ngrams, sizes_to_offsets(counts.sum(axis=1))
    )


def quote(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Convert each span of words back to text, using at most 33 bytes per word.

    :func:`extract_word_features` tokenises the result into the same words.
    """
    indices = concat_ranges(starts, ends - starts)
    sizes = words.ends[indices] - words.starts[indices] + 1
    data = words.data.take(concat_ranges(words.starts[indices], sizes), mode="clip")
    offsets = sizes_to_offsets(sizes)
    data[offsets[1:] - 1] = ord(" ")
    return to_string_array(data, offsets[sizes_to_offsets(ends - starts)])


def _split_long_words(words: Words) -> Words:
    """Split long words into overlapping chunks aligned to UTF-8 character boundaries."""
    excess = np.maximum(words.ends - words.starts - _WORD_BYTES, 0)
    if not excess.any():
        return words
    chunk_offsets = sizes_to_offsets(1 - (-excess // _PIECE_STRIDE))
    word_idx = parent_indices(chunk_offsets)
    starts = (
        words.starts[word_idx]
        + (np.arange(len(word_idx)) - chunk_offsets[word_idx]) * _PIECE_STRIDE
    )
    ends = np.minimum(starts + _WORD_BYTES, words.ends[word_idx])
    is_continuation = np.append(words.data >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return Words(words.data, starts, ends, chunk_offsets[words.offsets])


def feature_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and document frequency of every word and n-gram."""
    features = extract_word_features(texts)
    feature_ids, fingerprints = pd.factorize(
        np.concatenate((features.distinct, features.grams))
    )
    doc_ids, word_ids = np.divmod(
        pd.unique(parent_indices(features.words.offsets) << 32 | features.numbers),
        1 << 32,
    )
    sizes = np.diff(features.gram_offsets)[word_ids]
    ngram_ids = feature_ids[
        len(features.distinct) + concat_ranges(features.gram_offsets[word_ids], sizes)
    ]
    doc_ngrams = pd.unique(np.repeat(doc_ids, sizes) << 32 | ngram_ids) & (1 << 32) - 1
    return fingerprints, np.bincount(
        np.concatenate((feature_ids[word_ids], doc_ngrams)), minlength=len(fingerprints)
    )


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature ``toxic`` and ``clean`` document frequencies, and the overall ``share`` of toxic documents."""

    features: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float

    def strengths(self, label: int | None = None) -> np.ndarray:
        """Return one row of log-odds ratios per feature, plus a final row of zeros for unknown features.

        For a training document, pass its ``label`` to use leave-one-out counts, so that it is scored as if unseen.
        """
        toxic = (self.toxic - (label == 1))[:, None]
        clean = np.maximum(self.clean - (label == 0), 0)[:, None]
        ratios = np.log1p(toxic / (_SMOOTHINGS * self.share)) - np.log1p(
            clean / (_SMOOTHINGS * (1 - self.share))
        )
        return np.pad(
            np.where(toxic >= MIN_TOXIC_DOCS, np.maximum(ratios, 0), 0),
            ((0, 1), (0, 0)),
        ).astype(np.float32)


class FeatureStatsLookup:
    """Lookup table for the log-odds ratios of words. It builds hash tables, so create one instance per task."""

    def __init__(self, stats: FeatureStats):
        self._index = pd.Index(stats.features)
        self._strengths = {label: stats.strengths(label) for label in (None, 0, 1)}

    def of(self, features: WordFeatures, label: int | None = None) -> np.ndarray:
        """Return each distinct word's log-odds ratios and the maximum ratios over its n-grams."""
        log_odds = self._strengths[label]
        ngram_idx = self._index.get_indexer(features.grams)
        ngram_maxima = [
            np.maximum.reduceat(column[ngram_idx], features.gram_offsets[:-1])
            for column in log_odds.T
        ]
        return np.column_stack(
            (log_odds[self._index.get_indexer(features.distinct)], *ngram_maxima)
        )


def embed(
    table: np.ndarray, words: np.ndarray, ngrams: np.ndarray, ngram_offsets: np.ndarray
) -> np.ndarray:
    """Return each word's hashed embedding and mean n-gram embedding. ``table`` has one row per component."""
    buckets = ngrams % EMBEDDING_ROWS
    sizes = np.diff(ngram_offsets).astype(np.float32)
    means = [
        np.add.reduceat(component[buckets], ngram_offsets[:-1]) / sizes
        for component in table
    ]
    return np.column_stack((table[:, words % EMBEDDING_ROWS].T, *means))


def update_embeddings(
    table: np.ndarray,
    words: np.ndarray,
    ngrams: np.ndarray,
    ngram_offsets: np.ndarray,
    delta: np.ndarray,
) -> None:
    """Backpropagate a gradient descent step on the output of :func:`embed`, updating ``table`` in place."""
    sizes = np.diff(ngram_offsets)
    for component, word_delta, ngram_delta in zip(table, *np.split(delta.T, 2)):
        component += np.bincount(words % EMBEDDING_ROWS, word_delta, EMBEDDING_ROWS)
        component += np.bincount(
            ngrams % EMBEDDING_ROWS,
            np.repeat(ngram_delta / sizes, sizes),
            EMBEDDING_ROWS,
        )
