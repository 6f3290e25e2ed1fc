"""Tests that heavily duplicated rows keep their row count and are distributed across tasks."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from repotide.llm import bpe, warc
from repotide.llm.copies import replicate_rows
from repotide.llm.mixing import mix_sources, named_weights
from repotide.llm.queries import ENCODING_TOKENIZER
from repotide.llm.tokenizing import tokenizer_path
from tests.llm.corpora import documents, generate_words

TEXT = " ".join(generate_words(0, 40))
ROWS = [(1, TEXT)] * 200 + [(2, "other words")]


def assert_complete_and_distributed(df):
    doc_partitions = df.select("doc_id", spark_partition_id()).collect()
    assert Counter(doc_id for doc_id, _ in doc_partitions) == {1: 200, 2: 1}
    assert max(Counter(doc_partitions).values()) < 200


def test_replicate_rows_numbers_copies_sequentially(strained):
    counts = (1, 12, 13, 24, 100)
    df = strained.createDataFrame([(count,) for count in counts], "copies long")
    expected = [
        (count, copy_index + 1) for count in counts for copy_index in range(count)
    ]
    assert sorted(replicate_rows(df, "copies", max(counts)).collect()) == expected


def test_resample_preserves_and_distributes_duplicates(strained):
    docs = documents(strained, ROWS)
    assert_complete_and_distributed(
        mix_sources(docs, named_weights({"web": 1})).resample(docs)
    )


def test_long_text_encoding_preserves_and_distributes_duplicates(strained):
    assert_complete_and_distributed(
        bpe.encode(
            documents(strained, ROWS, 8),
            tokenizer_path(ENCODING_TOKENIZER),
            leaf_chars=90,
        )
    )


def test_warc_archive_preserves_and_distributes_duplicates(strained, tmp_path):
    pages = documents(strained, ROWS).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    warc.write_archive(pages, str(tmp_path), datetime(2025, 1, 1))
    index = warc.read_index(strained, str(tmp_path)).filter("page_id = 1")
    records = warc.read_records(index, str(tmp_path)).collect()
    assert Counter(record.record_type for record in records) == {
        "response": 1,
        "revisit": 199,
    }
    assert (
        len({record.record_id for record in records}) == 200
        and index.select("bundle").distinct().count() > 1
    )
