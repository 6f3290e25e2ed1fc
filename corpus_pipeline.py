"""Pipeline that turns raw documents into training tokens: toxicity filtering, deduplication, mixing and encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the documents schema. See the operator docstrings for the handling of nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from repotide.llm.bpe import encode
from repotide.llm.documents import read_table
from repotide.llm.minhash import drop_near_duplicates
from repotide.llm.mixing import mix_sources, round_robin_weights
from repotide.llm.queries import ENCODING_TOKENIZER, SOURCE_WEIGHTS
from repotide.llm.substrings import remove_repeats
from repotide.llm.tokenizing import tokenizer_path
from repotide.llm.toxicity import drop_toxic, fit_toxicity
from repotide.operators.lineage import save


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence. Documents left empty are retained."""
    deduplicated = remove_repeats(docs, min_words=50)
    return deduplicated.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source reaches its target share of the word count."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).resample(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    tokens = encode(docs, tokenizer_path(ENCODING_TOKENIZER), round_trip=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return tokens.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("minhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
