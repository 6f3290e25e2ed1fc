"""Find the repositories with the most similar topics.

A cheap first pass gives each topic set a similarity lower bound (``floor``) that further matches must exceed. A prefix
filter then finds every set that could exceed it. The bounds only prune work: a loose bound never loses a match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from repotide.functions.topics import topic_set
from repotide.operators.joins import salt_hot_keys, skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count
from repotide.operators.ordering import top_per_group, with_ranks

MAX_SIMILAR_REPOS = 5
MIN_TOPICS = 3
MIN_SIMILARITY = 0.5

# Keep one extra candidate at every stage, since a repository may match itself.
_TOP_K_WITH_SELF = MAX_SIMILAR_REPOS + 1

# Lower bound settings: the number of MinHash orderings and the number of neighbours compared on either side.
_MINHASH_ORDERINGS = 8
_NEIGHBOUR_WINDOW = 4
_MIN_LOWER_BOUND = math.nextafter(MIN_SIMILARITY, 0)

# A set's signature is its size plus a bitmap of 64-bit words, in which each topic sets one bit.
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
_SIGNATURE_COLUMNS = ["set_id", "size", *_BITMAP_COLUMNS]

# Sets that share a topic are compared in tiles of roughly this many sets per side.
_SETS_PER_TILE = 1_000


def similar_repos(repos: DataFrame) -> DataFrame:
    """Return up to five matches per repository whose topics have a Jaccard ``similarity`` of at least 0.5.

    Repositories with identical topics are deduplicated into one set. Similarities use all topics, and both the scores
    and the top-k selection are exact. Ties are broken arbitrarily but deterministically.
    """
    repo_topics = repos.select("id", topic_set().alias("topics")).filter(
        size("topics") >= MIN_TOPICS
    )
    repo_topics, repo_count = checkpoint_and_count(repo_topics)
    topic_sets, set_count = checkpoint_and_count(
        top_per_group(repo_topics, ["topics"], ["id"], _TOP_K_WITH_SELF)
        .groupBy("topics")
        .agg(F.min("id").alias("set_id"), collect_list("id").alias("ids"))
    )
    signatures = checkpoint(_build_signatures(topic_sets))
    initial = checkpoint(
        _top_matches(_minhash_neighbour_pairs(signatures), topic_sets, set_count)
    )
    lower_bounds = initial.filter(col("position") == _TOP_K_WITH_SELF).selectExpr(
        "set_id", "similarity AS floor"
    )
    candidates = _generate_candidate_pairs(signatures, lower_bounds, set_count).union(
        initial.select("set_id", "other_id")
    )
    matches_by_set = (
        _top_matches(candidates, topic_sets, set_count)
        .groupBy("set_id", "topics")
        .agg(
            sort_array(
                collect_list(struct("position", "similar_id", "similarity"))
            ).alias("best")
        )
    )
    matches = F.slice(
        F.filter("best", lambda candidate: candidate.similar_id != col("id")),
        1,
        MAX_SIMILAR_REPOS,
    )
    return (
        skew_join(repo_topics, matches_by_set, ["topics"], at_most=repo_count)
        .select("id", posexplode(matches).alias("index", "partner"))
        .selectExpr(
            "id", "index + 1 AS position", "partner.similar_id", "partner.similarity"
        )
    )


def _top_matches(
    candidates: DataFrame, topic_sets: DataFrame, set_count: int
) -> DataFrame:
    """Return the most similar repositories for each ``set_id`` from its candidate sets (``other_id``)."""
    candidates, candidate_count = checkpoint_and_count(candidates.distinct())
    other_sets = topic_sets.selectExpr(
        "set_id AS other_id", "topics AS other_topics", "ids"
    )
    scored = (
        skew_join(
            candidates,
            other_sets,
            ["other_id"],
            at_most=min(candidate_count, set_count),
        )
        .join(topic_sets.drop("ids"), "set_id")
        .withColumn("shared", size(array_intersect("topics", "other_topics")))
        .withColumn(
            "similarity", expr("shared / (size(topics) + size(other_topics) - shared)")
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
        .select(
            "set_id",
            "other_id",
            "topics",
            "similarity",
            explode("ids").alias("similar_id"),
        )
    )
    return top_per_group(
        scored, ["set_id"], [desc("similarity"), "similar_id"], _TOP_K_WITH_SELF
    )


def _build_signatures(topic_sets: DataFrame) -> DataFrame:
    """Return each set's ``topics`` with its signature (size and bitmap)."""
    bits = transform(
        "topics", lambda topic: pmod(F.hash(topic), lit(64 * len(_BITMAP_COLUMNS)))
    )
    bitmap_exprs = (
        f"aggregate(filter(bits, b -> b DIV 64 = {index}), 0L, (word, b) -> word | shiftleft(1L, b % 64)) AS {name}"
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    return topic_sets.withColumn("bits", bits).selectExpr(
        "set_id", "topics", "size(topics) AS size", *bitmap_exprs
    )


def _other_aliases(*names: str) -> list[Column]:
    return [
        col(name).alias("other_id" if name == "set_id" else f"other_{name}")
        for name in names
    ]


def _overlap_upper_bound() -> Column:
    """Return an upper bound on two sets' overlap. Each differing signature bit implies a topic only one of them has."""
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    return shiftright(col("size") + col("other_size") - hamming_distance, 1)


def _similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _generate_candidate_pairs(
    signatures: DataFrame, lower_bounds: DataFrame, set_count: int
) -> DataFrame:
    """Pair each set with all sets that could exceed its lower bound, or reach ``MIN_SIMILARITY`` if it has none.

    Two sets join on their rarest shared topic, and their overlap cannot exceed either suffix length (``rest``) from
    that topic onward. Sets are blocked by size and suffix length, so blocks that could only tie are pruned whole.
    """
    prefixes = checkpoint(_prefixes(signatures, set_count))
    block_keys = ["topic", "size", "rest"]
    blocks = (
        with_ranks(prefixes, {"place": ["set_id"]}, within=block_keys)
        .groupBy(*block_keys, ceil(col("place") / _SETS_PER_TILE))
        .agg(
            collect_list(struct(*_other_aliases("set_id", *_BITMAP_COLUMNS))).alias(
                "others"
            )
        )
        .select("topic", *_other_aliases("size", "rest"), "others")
    )
    probes = (
        prefixes.join(lower_bounds, "set_id", "left")
        .fillna({"floor": _MIN_LOWER_BOUND})
        .filter("rest / size > floor")
    )
    return (
        salt_hot_keys(probes, ["topic"], at_most=set_count, hot_above=_SETS_PER_TILE)
        .spread()
        .join(blocks)
        .filter(_similarity(least("rest", "other_rest")) > col("floor"))
        .select(*_SIGNATURE_COLUMNS, "floor", "other_size", inline("others"))
        .filter(_similarity(_overlap_upper_bound()) > col("floor"))
        .select("set_id", "other_id")
    )


def _prefixes(signatures: DataFrame, set_count: int) -> DataFrame:
    """Return one signature row per prefix ``topic``, with the suffix length (``rest``) from that topic onward.

    A set's prefix contains the topics that could be the rarest one it shares with a match.
    """
    exploded = signatures.select("set_id", explode("topics").alias("topic"))
    topics_by_frequency = (
        skew_join(
            exploded, exploded.groupBy("topic").count(), ["topic"], at_most=set_count
        )
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("count", "topic"))).alias("uses"))
    )
    return (
        topics_by_frequency.join(signatures, "set_id")
        .select(*_SIGNATURE_COLUMNS, posexplode("uses").alias("index", "use"))
        .filter("use.count > 1")
        .selectExpr(*_SIGNATURE_COLUMNS, "use.topic", "size - index AS rest")
        .filter(col("rest") >= MIN_SIMILARITY * col("size"))
    )


def _minhash_neighbour_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each topic set with itself and with its neighbours in each of several MinHash orderings.

    Each ordering ranks the sets by their sorted topic hashes. Two sets agree on each successive hash with a probability
    close to their similarity, so similar sets tend to be adjacent. This resembles an LSH band that adds rows until its
    bucket is small, so topics shared by millions of sets cost no more than rare ones.
    """
    hashes = sort_array(transform("topics", lambda topic: F.hash("ordering", topic)))
    replicated = signatures.withColumn(
        "ordering", explode(sequence(lit(1), lit(_MINHASH_ORDERINGS)))
    )
    sort_keys = ["ordering", "hashes", "set_id"]
    ranked = with_ranks(
        replicated.select("ordering", hashes.alias("hashes"), *_SIGNATURE_COLUMNS),
        {"place": sort_keys},
    )
    ranked_signatures = checkpoint(ranked.select(*_SIGNATURE_COLUMNS, "place"))
    window_ranks = sequence(
        col("place") - _NEIGHBOUR_WINDOW, col("place") + _NEIGHBOUR_WINDOW
    )
    neighbours = ranked_signatures.select(
        *_other_aliases(*_SIGNATURE_COLUMNS), explode(window_ranks).alias("place")
    )
    pairs = ranked_signatures.join(neighbours, "place").filter(
        _similarity(_overlap_upper_bound()) >= MIN_SIMILARITY
    )
    return pairs.select("set_id", "other_id")
