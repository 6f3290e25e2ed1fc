"""Reports that each apply one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    when,
)

from repotide.domain import AS_OF
from repotide.llm import bpe, minhash, mixing, substrings, warc
from repotide.llm.class_model import fit_class_model
from repotide.llm.documents import in_fold, read_table, select_texts
from repotide.llm.embedding_dedup import find_embedding_duplicates
from repotide.llm.neighbours import nearest_neighbours
from repotide.llm.token_counts import token_count
from repotide.llm.tokenizing import tokenizer_path
from repotide.llm.toxicity import fit_toxicity
from repotide.llm.words import normalise_whitespace
from repotide.operators.lineage import scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    counts = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read it back, and report each payload's size and digest."""
    archive_dir = scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir, AS_OF)
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    size = length("payload").cast("long")
    return warc.resolve_revisits(
        records, payload_bytes=size, payload_digest=sha2("payload", 256)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).usage()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner product neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings")).rows


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of four-word shingles, and flag the ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=4)
    ).drop("variant")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word spans, and compute a digest of the remaining text."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    deduped = substrings.remove_repeats(
        docs, min_words=20, count_as="n_removed"
    ).withColumn("text", normalise_whitespace("text"))
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    n_words = col("n_removed") + when(col("text") == "", 0).otherwise(n_spaces + 1)
    return deduped.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model trained with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_class_model(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": lit(model.tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity using a neural network trained on the labels with one of three folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))
