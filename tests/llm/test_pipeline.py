"""Test that each corpus pipeline stage applies its transformation and passes documents downstream."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from repotide.llm.queries import ENCODING_TOKENIZER
from repotide.llm.tokenizing import tokenizer_path
from repotide.operators.lineage import save
from tests.llm.corpora import documents, generate_words, words

# "grumblix" is a made-up insult.
SHARED_PASSAGE = " ".join(generate_words("passage", 60))
CLEAN_DOCS = [(n, " ".join(generate_words(n, 80)), "ab"[n % 2]) for n in range(200)]
TOXIC_DOCS = [
    (n, " ".join([*generate_words(n, 40), "grumblix", *generate_words(-n, 30)]), "a")
    for n in range(200, 260)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "a"),
    (301, CLEAN_DOCS[2][1] + " more", "a"),
    CLEAN_DOCS[4],
]
SHARED_PASSAGE_DOCS = [
    (n, f"{' '.join(generate_words(n, 70))}\n{SHARED_PASSAGE}", "a")
    for n in range(400, 403)
]
EDGE_CASE_DOCS = [
    (500, None, None),
    (501, "", "a"),
    (None, "without an id", "a"),
    (502, " ".join(generate_words("long", 9000)), "a"),
]


def write_documents(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (row[0], int(row in TOXIC_DOCS))
        for row in rows
        if row[0] is not None and row[0] % 3
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_documents(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + EDGE_CASE_DOCS,
    )
    stage_outputs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = save(
            stage(spark, list(stage_outputs.values())[-1], data_dir)
        )
    return stage_outputs


def ids(table):
    return Counter(
        row[0] for row in (table if isinstance(table, list) else table.collect())
    )


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )


def test_removes_toxic_documents_then_near_duplicates(results):
    assert ids(results["toxicity"]) == ids(
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )
    assert ids(results["minhash_near_dedup"]) == ids(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )


def test_substring_dedup_keeps_only_first_occurrence(results):
    deduplicated_df = results["substring_dedup"]
    assert ids(deduplicated_df) == ids(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )
    assert ids(deduplicated_df.filter(col("text").contains(SHARED_PASSAGE))) == {400: 1}
    assert deduplicated_df.filter("n_chars != length(text)").isEmpty()


def test_mix_matches_source_weights_and_is_bpe_encoded(results):
    rows = results["source_mixing"].collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += len(words(row.text))
    total_words = sum(
        len(words(row.text)) for row in results["substring_dedup"].collect()
    )
    assert (
        abs(sampled_words["b"] - total_words * 2 / 7) <= 41
        and abs(sampled_words["a"] - total_words * 5 / 7) <= 4501
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    expected = Counter((row.doc_id, *tokenizer.encode(row.text).ids) for row in rows)
    assert (
        Counter(
            (row.doc_id, *row.token_ids) for row in results["bpe_encoding"].collect()
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
