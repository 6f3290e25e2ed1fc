"""Test token counts and BPE encodings against the tokenizer library's output on unsplit texts."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from repotide.llm import bpe, queries
from repotide.llm.arrays import balanced_ranges, text_bytes
from repotide.llm.token_counts import segment_offsets, token_count
from repotide.llm.tokenizing import BatchEncoder, honours_boundaries, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_rows,
)

TOKENIZER_PATHS = [
    tokenizer_path(queries.COUNTING_TOKENIZER),
    tokenizer_path(queries.ENCODING_TOKENIZER),
]
TOKENIZERS = {path: Tokenizer.from_file(path) for path in TOKENIZER_PATHS}
LONG_TEXT = " ".join(generate_words(0, 4000))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, LONG_TEXT),
    (50, LONG_TEXT),
    (50, LONG_TEXT[::-1]),
    (None, LONG_TEXT),
    (None, "no id"),
]

FRAGMENTS = [
    *" \n\t'!1aé\u0301\u00a0\u2028中",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "a" * 40,
    " " * 70,
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", TOKENIZER_PATHS)
def test_token_counts_match_tokenizer_with_small_batches(spark, path):
    counts_df = documents(spark, ROWS).select(
        "doc_id", token_count("text", path, batch_bytes=500, segment_bytes=60)
    )
    expected = [
        (doc_id, len(encode_text(TOKENIZERS[path], text))) for doc_id, text in ROWS
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


@pytest.mark.parametrize("path", TOKENIZER_PATHS)
def test_encode_and_decode_match_tokenizer_with_small_leaves(spark, path):
    tokenizer = TOKENIZERS[path]
    encoded_df = bpe.encode(
        documents(spark, ROWS), path, leaf_chars=90, round_trip=True
    )
    reference_encodings = [
        (doc_id, encode_text(tokenizer, text)) for doc_id, text in ROWS
    ]
    expected = [
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in reference_encodings
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()
    ) == Counter(expected)
    assert Counter(map(tuple, bpe.decode(encoded_df, path).collect())) == Counter(
        row[::2] for row in expected
    )


@pytest.mark.parametrize("path", TOKENIZER_PATHS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=TEXT_STRATEGY, leaf_chars=st.integers(1, 200))
def test_splitting_into_leaves_or_at_safe_boundaries_preserves_encoding(
    path, text, leaf_chars
):
    tokenizer = TOKENIZERS[path]
    leaves = [
        bpe.EncodedText(leaf, np.array(encode_text(tokenizer, leaf), np.int32))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    assert bpe.merge_encodings(leaves, tokenizer).ids.tolist() == encode_text(
        tokenizer, text
    )
    unique_encodings, segment_indices, _ = BatchEncoder(
        tokenizer, lambda encoding: encoding.ids
    ).encode(pa.array([text, text]))
    assert [
        token for index in segment_indices for token in unique_encodings[index]
    ] == 2 * encode_text(tokenizer, text)


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(spark, tmp_path):
    assert all(map(honours_boundaries, TOKENIZERS.values()))
    tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    assert not honours_boundaries(tokenizer)
    rows = (
        documents(spark, ROWS)
        .select("text", token_count("text", path, segment_bytes=60))
        .collect()
    )
    assert all(count == len(encode_text(tokenizer, text)) for text, count in rows)


def test_long_text_is_split_into_balanced_batches():
    offsets = segment_offsets(*text_bytes(pa.array(["short", LONG_TEXT, "short"])), 100)
    batch_sizes = [
        offsets[stop] - offsets[start]
        for start, stop in balanced_ranges(np.diff(offsets), 5000)
    ]
    assert len(batch_sizes) == 5 and max(batch_sizes) - min(batch_sizes) < 250


def test_decode_skips_invalid_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [320, None, -1, 10**6, 320])],
        "doc_id long, token_ids array<int>",
    )
    assert sorted(map(tuple, bpe.decode(encoded_df, TOKENIZER_PATHS[1]).collect())) == [
        (1, ""),
        (2, "a</w> a</w>"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        documents(spark, []).select(token_count("text", TOKENIZER_PATHS[0])).collect()
        == []
    )
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), TOKENIZER_PATHS[1]), TOKENIZER_PATHS[1]
        ).collect()
        == []
    )


def test_reports_match_tokenizers_on_sample_data(spark, sample_dir):
    counting_tokenizer, encoding_tokenizer = TOKENIZERS.values()
    expected_counts, expected_digests = set(), set()
    for doc_id, text in load_sample_rows(
        spark, sample_dir, "documents", "doc_id", "text"
    ):
        count = len(encode_text(counting_tokenizer, text))
        ids = encode_text(encoding_tokenizer, text)
        expected_counts.add((doc_id, len(text.encode()), count, count > 1024))
        hash_inputs = " ".join(map(str, ids)), encoding_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected_digests.add(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert (
        set(map(tuple, queries.token_counts(spark, sample_dir).collect()))
        == expected_counts
    )
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect()))
        == expected_digests
    )
