"""Near-duplicate document detection with MinHash and LSH banding.

1. Compute a sketch of each text before any shuffle. Documents with identical shingle sets share one canonical id.
2. Split signatures into bands and bucket by band hash. Verify each member's signature only against the bucket's
   representative (its smallest id). The connected components of the verified pairs are the candidate *clusters*.
3. This misses pairs of other members that end up in different clusters, such as when thousands of documents share a
   passage. An exact prefix filter over only those documents merges the clusters that may still contain a match.
4. Within each cluster, link documents by exact Jaccard similarity and compute the final connected components.

No step enumerates all pairs in a bucket or cluster, and only candidate texts are shuffled. With the default bands, the
false negative rate is about one in eight million at exactly 80% similarity, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from repotide.llm.arrays import (
    Batches,
    to_list_array,
    rebatch_by_bytes,
    numbers,
    text_bytes,
)
from repotide.llm.documents import DOCUMENT_KEY, split_by_ids, select_texts, variant
from repotide.llm.shingle_sets import (
    intersection_sizes,
    shingle_sets,
    minhash_signatures,
    spanning_links,
)
from repotide.llm.stars import star_components, with_component
from repotide.llm.tiles import compare_in_tiles
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save, save_and_count, save_and_measure

# Target number of shingles per exact comparison block, including a fixed overhead per document.
_BLOCK_SHINGLES = 1_000_000
_DOCUMENT_OVERHEAD = 1_000

# Probability that signature verification rejects a pair at exactly the similarity threshold.
_VERIFICATION_MISS_PROBABILITY = 1e-9

_LINK_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. ``percent`` is the Jaccard similarity threshold, and the bands control candidate generation."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching hash values, which a pair at the threshold almost certainly reaches."""
        n, p = self.hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > _VERIFICATION_MISS_PROBABILITY
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    *,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id) and a ``kept`` flag for each ``doc_id``.

    Null or blank texts have no shingles and never match. Rows with the same id count as one document, represented by
    the text with the most shingles, whose ``variant`` is also returned. Rows with a null id cannot be linked and are
    dropped. Other columns are ignored, and empty input returns no rows. ``block_shingles`` does not affect the result.
    """
    texts = select_texts(docs, variant()).filter("doc_id IS NOT NULL")
    sketch_schema = (
        "doc_id long, variant int, n_shingles long, digest binary, signature binary"
    )
    sketches = save(
        texts.mapInArrow(partial(_compute_sketches, similarity), sketch_schema)
    )
    documents = _with_canonical_id(sketches)
    canonical_docs = documents.filter("doc_id = twin AND n_shingles > 0").select(
        *DOCUMENT_KEY, "n_shingles"
    )
    signatures = save(
        _deduplicate_documents(
            sketches.select(*DOCUMENT_KEY, "signature"), canonical_docs
        )
    )

    bucket_pairs = _bucket_candidates(signatures, similarity)
    clusters = star_components(_verify_candidates(bucket_pairs, signatures, similarity))
    unresolved = _unresolved_documents(bucket_pairs, clusters)
    candidate_ids = clusters.select(explode(array("node", "component"))).union(
        unresolved.select("doc_id")
    )
    candidates = save(
        _deduplicate_documents(split_by_ids(texts, candidate_ids)[0], canonical_docs)
    )
    clusters = _merged(
        clusters,
        _prefix_filter_links(candidates.join(unresolved, "doc_id"), similarity),
    )

    components = _confirmed_components(candidates, clusters, similarity, block_shingles)
    labelled = with_component(documents, "twin", components, "component_id")
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "variant",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, plus all null-id rows, with all columns."""
    rows = docs.select("doc_id", variant(), struct("*").alias("row"))
    decisions = find_near_duplicates(docs, similarity).join(
        rows.groupBy("doc_id").count(), "doc_id"
    )
    decisions = save(decisions.filter("NOT kept OR count > 1"))
    affected, unaffected = split_by_ids(rows, decisions.select("doc_id"))
    return unaffected.select("row.*").union(
        _deduplicate_documents(affected, decisions.filter("kept")).select("row.*")
    )


def _compute_sketches(similarity: MinHashConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "signature": list(
                    map(bytes, minhash_signatures(shingles, offsets, similarity.hashes))
                ),
            }
        )


def _join_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, how: str = "inner"
) -> DataFrame:
    """Group by ``key`` and join back the ``size`` and ``aggregates`` of each group with at least two rows.

    The groups are materialised first. This shows whether any key needs salting and lets Spark split skewed join
    partitions, which it cannot do directly after an aggregation.
    """
    groups = (
        df.groupBy(key).agg(F.count("*").alias("size"), *aggregates).filter("size > 1")
    )
    groups, stats = save_and_measure(groups, count=F.count("*"), largest=F.max("size"))
    return skew_join(
        df,
        groups,
        [key],
        how,
        at_most=stats["largest"] or 0,
        other_at_most=stats["count"],
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Return one row per id, with ``twin`` set to the smallest id that has the same shingle set."""
    largest_variant = F.max(struct("n_shingles", "variant", "digest")).alias("chosen")
    documents = (
        sketches.groupBy("doc_id").agg(largest_variant).select("doc_id", "chosen.*")
    )
    canonical_id = F.min(when(col("n_shingles") > 0, col("doc_id"))).alias("twin")
    joined = _join_group_aggregates(documents, "digest", canonical_id, how="left")
    return save(
        joined.select(
            *DOCUMENT_KEY, "n_shingles", coalesce("twin", "doc_id").alias("twin")
        )
    )


def _deduplicate_documents(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each of ``documents``. Deduplicating before the join reduces the shuffle."""
    return df.dropDuplicates(DOCUMENT_KEY).join(documents, DOCUMENT_KEY)


def _bucket_candidates(signatures: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Pair the representative (``first``) of each LSH ``bucket`` with the ``doc_id`` of every other member."""
    band_bytes = 2 * similarity.band_rows
    starts = range(1, 2 * similarity.hashes, band_bytes)
    bands = ", ".join(
        f"xxhash64({start}, substr(signature, {start}, {band_bytes}))"
        for start in starts
    )
    members = signatures.select(
        "doc_id", explode(expr(f"array({bands})")).alias("bucket")
    )
    return save(
        _join_group_aggregates(members, "bucket", F.min("doc_id").alias("first"))
        .filter("doc_id != first")
        .drop("size")
    )


def _verify_candidates(
    bucket_pairs: DataFrame, signatures: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the (member, representative) pairs whose full signatures have enough matching hash values."""
    num_hashes = similarity.hashes
    min_matches = similarity.least_agreement

    @arrow_udf("boolean")
    def signatures_match(left: pa.Array, right: pa.Array) -> pa.Array:
        lhs, rhs = (
            text_bytes(column)[0].view("<u2").reshape(-1, num_hashes)
            for column in (left, right)
        )
        return pa.array((lhs == rhs).sum(axis=1) >= min_matches)

    pairs = (
        bucket_pairs.select("doc_id", "first")
        .distinct()
        .join(signatures.select("doc_id", "signature"), "doc_id")
    )
    representatives = signatures.selectExpr("doc_id AS first", "signature AS other")
    signature_pairs = skew_join(pairs, representatives, ["first"], like=bucket_pairs)
    return signature_pairs.filter(signatures_match("signature", "other")).select(
        "doc_id", "first"
    )


def _unresolved_documents(bucket_pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``cluster`` for non-representative members that share a bucket across clusters."""
    labelled = with_component(bucket_pairs, "doc_id", clusters, "cluster")
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("cluster") < F.max("cluster")).alias("mixed"))
        .filter("mixed")
    )
    members = skew_join(
        labelled, mixed_buckets, ["bucket"], "left_semi", like=bucket_pairs
    )
    return save(members.select("doc_id", "cluster").distinct())


def _prefix_filter_links(documents: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return links between clusters whose documents share one of their rarest shingles.

    Shingles are ordered by document frequency. A document lacks at most ``100 - percent`` percent of a near duplicate's
    shingles, so their rarest shared shingle falls within a prefix of that many shingles, plus one, in both documents.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(shingles.view(np.int64), offsets)
            )

    schema = "doc_id long, cluster long, n_shingles long, shingles array<long>"
    texts = documents.select("doc_id", "cluster", "n_shingles", "text")
    doc_shingles = save(texts.mapInArrow(extract_shingles, schema))
    postings = doc_shingles.withColumn("shingle", explode("shingles")).drop("shingles")
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "shingle")
    )
    prefixes = save(
        _join_group_aggregates(postings, "shingle")
        .withColumn("place", frequency_rank.cast("long"))
        .filter(100 * col("place") >= similarity.percent * col("n_shingles"))
        .select("shingle", "cluster")
        .distinct()
    )
    shared_prefixes = _join_group_aggregates(
        prefixes, "shingle", F.min("cluster").alias("first")
    )
    return shared_prefixes.filter("cluster != first").select("cluster", "first")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Return the connected components after adding ``links``."""
    links, link_count = save_and_count(links)
    return star_components(components.union(links)) if link_count else components


def _confirmed_components(
    candidates: DataFrame,
    clusters: DataFrame,
    similarity: MinHashConfig,
    block_size: int,
) -> DataFrame:
    """Compute connected components within each cluster using exact Jaccard similarity.

    A cluster too large for one task is partitioned into blocks by two independent hashes, which connects nearly all of
    a duplicate group. Only documents outside its largest component are then compared with the whole cluster.
    """
    membership = clusters.selectExpr(
        "explode(array(node, component)) AS doc_id", "component AS cluster"
    ).distinct()
    weight = (col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
    members = candidates.select("doc_id", "text", weight).join(membership, "doc_id")
    sizes, count = save_and_count(
        members.groupBy("cluster").agg(
            ceil(F.sum("weight") / block_size).alias("blocks")
        )
    )
    members = skew_join(
        members, sizes, ["cluster"], other_at_most=count, like=membership
    )
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    replicated = replicated.withColumn(
        "block", pmod(xxhash64("doc_id", "deal"), "blocks")
    )
    blocks = replicated.groupBy("cluster", "deal", "block")
    components = star_components(
        blocks.applyInArrow(
            lambda block: _link_blocks(similarity, block, block), _LINK_SCHEMA
        )
    )
    if sizes.filter("blocks > 1").isEmpty():
        return components

    oversized = save(
        with_component(members.filter("blocks > 1"), "doc_id", components, "component")
    )
    doc_counts = oversized.groupBy("cluster", "component").count()
    largest = doc_counts.groupBy("cluster").agg(
        max_by("component", struct("count", "component")).alias("component")
    )
    remaining = save(
        skew_join(oversized, largest.select("component"), ["component"], "left_anti")
    )
    compare = partial(_link_blocks, similarity)
    links = compare_in_tiles(
        remaining,
        oversized,
        "cluster",
        compare,
        _LINK_SCHEMA,
        row_id="doc_id",
        block_size=block_size,
        weight="weight",
    )
    return _merged(components, links)


def _link_blocks(
    similarity: MinHashConfig, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Compare two blocks by exact Jaccard similarity and return enough links to preserve connectivity."""
    left_sets = shingle_sets(left["text"].combine_chunks(), similarity.shingle_words)
    right_sets = (
        left_sets
        if right is left
        else shingle_sets(right["text"].combine_chunks(), similarity.shingle_words)
    )
    overlaps = intersection_sizes(left_sets, right_sets)
    union_sizes = np.diff(left_sets[1])[:, None] + np.diff(right_sets[1]) - overlaps
    is_match = 100 * overlaps >= similarity.percent * union_sizes
    return pa.table(
        spanning_links(numbers(left["doc_id"]), numbers(right["doc_id"]), is_match),
        ["a", "b"],
    )
