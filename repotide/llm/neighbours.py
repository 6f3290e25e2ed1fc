"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to minimum distance
search. Each vector is then hashed into several tables, whose buckets are partitioned into *cells*. Each query is routed
to the cells containing the buckets it probes and scored exactly against their members. Candidates from all tables are
merged to produce the result.

Bucket granularity and probe count are tuned automatically. Exact neighbours are first computed by brute force for a
sample of queries, and the most selective tables that reach the target recall are used.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    desc,
    hypot,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from repotide.llm.arrays import (
    Batches,
    to_list_array,
    flat,
    numbers,
    sizes_to_offsets,
    concat_ranges,
)
from repotide.llm.multiprobe import HashTables
from repotide.llm.tiles import compare_in_tiles
from repotide.llm.vectors import to_matrix, l2_normalise, clean_vectors
from repotide.operators.lineage import save, save_and_count, save_and_measure
from repotide.operators.ordering import top_per_group

log = logging.getLogger(__name__)

# Average number of vector components per cell.
_CELL_VALUES = 1 << 21

# Slot width as a multiple of the 90th percentile distance to true neighbours.
_WIDTH_PER_DISTANCE = 2.0

_SLOT_CHOICES = (24, 20, 17, 14, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class _LshIndex:
    """Hash tables and probe count for vectors with up to ``dimensions`` components and a norm of up to ``length``."""

    dimensions: int
    length: float
    tables: HashTables
    probes: int

    def points(self, vectors: pa.Array) -> np.ndarray:
        scaled = to_matrix(vectors, self.dimensions) / self.length
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        return l2_normalise(to_matrix(vectors, self.dimensions + 1))


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.96,
    num_tables: int = 12,
    max_probes: int = 96,
    tuning_queries: int = 200,
    cell_values: int = _CELL_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and gets
    all candidates if there are fewer than ``k``. Ties go to the smaller id. The search is tuned to reach ``recall`` on
    ``tuning_queries`` sampled queries. See :func:`clean_vectors` for how invalid rows and duplicate ids are handled.
    Shorter vectors are zero-padded. Returns no rows if either input is empty.
    """
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    metrics = {
        "count": F.count("*"),
        "dimensions": F.max(size("vector")),
        "length": F.max(norm),
    }
    # Ties go to the smaller id, so duplicates of a vector beyond the first k + 1 can never appear in a result.
    pruned = top_per_group(
        clean_vectors(embeddings).dropna(), ["vector"], ["vec_id"], k + 1
    ).drop("position")
    vectors, vector_stats = save_and_measure(pruned, **metrics)
    query_vectors, query_stats = save_and_measure(
        clean_vectors(queries).dropna(), **metrics
    )
    if not vector_stats["count"] or not query_stats["count"]:
        return embeddings.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    dimensions = max(vector_stats["dimensions"], query_stats["dimensions"])
    exhaustive = _LshIndex(
        dimensions,
        vector_stats["length"],
        HashTables.draw(dimensions + 1, 1, 0, 1.0, seed),
        1,
    )
    sample = (
        query_vectors.orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(tuning_queries)
        .toArrow()
    )
    index = _tune_index(
        exhaustive,
        *_exact_neighbours(vectors, sample, exhaustive, k),
        recall,
        num_tables,
        max_probes,
        seed,
    )

    search = partial(
        _search, vectors, vector_stats["count"], k, max(cell_values // dimensions, 1)
    )
    results = save(search(query_vectors, index))
    complete_ids = results.filter(size("ids") == k).selectExpr("query_id AS vec_id")
    incomplete_queries, count = save_and_count(
        query_vectors.join(complete_ids, "vec_id", "left_anti")
    )
    if count:
        results = results.filter(size("ids") == k).union(
            search(incomplete_queries, exhaustive)
        )
    ranked = results.select(
        "query_id", "scores", posexplode("ids").alias("place", "vec_id")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
    )


def _exact_neighbours(
    vectors: DataFrame, sample: pa.Table, index: _LshIndex, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the sampled queries' exact neighbours in one scan and return aligned query and neighbour points."""
    query_ids = numbers(sample["vec_id"])
    query_matrix = to_matrix(sample["vector"], index.dimensions)

    def top_k_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            is_self = query_ids[:, None] == numbers(batch["vec_id"])
            scores = np.where(
                is_self,
                -np.inf,
                query_matrix @ to_matrix(batch["vector"], index.dimensions).T,
            )
            top_indices = np.argsort(-scores, axis=1)[:, :k]
            query = np.repeat(np.arange(len(query_ids)), top_indices.shape[1])
            row = top_indices.ravel()
            matches = batch.take(row).append_column("query", pa.array(query))
            yield matches.append_column("score", pa.array(scores[query, row])).filter(
                ~is_self[query, row]
            )

    candidates = vectors.mapInArrow(
        top_k_per_batch, f"{vectors.schema.toDDL()}, query long, score double"
    )
    pairs = top_per_group(candidates, ["query"], [desc("score"), "vec_id"], k).toArrow()
    return index.query_points(sample["vector"])[numbers(pairs["query"])], index.points(
        pairs["vector"]
    )


def _tune_index(
    exhaustive: _LshIndex,
    queries: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
    num_tables: int,
    max_probes: int,
    seed: int,
) -> _LshIndex:
    """Return the index with the most slots, and then the fewest probes, that reaches ``target_recall``."""
    if not len(queries):
        return exhaustive
    width = _WIDTH_PER_DISTANCE * max(
        np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9), 1e-6
    )
    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    for num_slots in _SLOT_CHOICES:
        tables = HashTables.draw(queries.shape[1], num_tables, num_slots, width, seed)
        hits = (
            tables.probes(unique_queries, max_probes)[inverse]
            == tables.buckets(neighbours)[..., None]
        ).any(axis=1)
        recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall[-1] >= target_recall:
            probes = int(np.argmax(recall >= target_recall)) + 1
            log.info(
                "%d slots and %d probes a table give a recall of %.3f",
                num_slots,
                probes,
                recall[probes - 1],
            )
            return replace(exhaustive, tables=tables, probes=probes)
    return exhaustive


def _search(
    vectors: DataFrame,
    count: int,
    k: int,
    cell_rows: int,
    queries: DataFrame,
    index: _LshIndex,
) -> DataFrame:
    """Return the top ``k`` candidate ``ids`` and ``scores`` across all tables for each ``query_id``, best first."""
    cells = -(-count // cell_rows)

    @arrow_udf("array<long>")
    def compute_buckets(column: pa.Array) -> pa.Array:
        bucket_ids = index.tables.buckets(index.points(column))
        return to_list_array(
            bucket_ids.ravel(), np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1]
        )

    members = save(vectors.withColumn("buckets", compute_buckets("vector"))).select(
        "vec_id", "vector", posexplode("buckets").alias("table", "bucket")
    )
    members = members.withColumn(
        "cell", col("table") * lit(cells).cast("long") + pmod("bucket", lit(cells))
    )
    probe_schema = f"{queries.schema.toDDL()}, visits array<struct<cell: long, buckets: array<long>>>"
    cell_probes = save(
        queries.mapInArrow(partial(_plan_probes, index, cells), probe_schema)
    )
    cell_probes = cell_probes.select("vec_id", "vector", inline("visits"))

    schema = "query_id long, ids array<long>, scores array<double>"
    score = partial(_score_cell, index.dimensions, k)
    candidates = compare_in_tiles(
        cell_probes,
        members.drop("table"),
        "cell",
        score,
        schema,
        row_id="vec_id",
        block_size=2 * cell_rows,
    )
    grouped = candidates.groupBy("query_id").agg(
        collect_list(struct("ids", "scores")).alias("offers")
    )
    merged = grouped.selectExpr(
        "query_id", "flatten(offers.ids) AS ids", "flatten(offers.scores) AS scores"
    )
    return merged.mapInArrow(partial(_merge_tables, k), schema)


def _plan_probes(index: _LshIndex, cells: int, batches: Batches) -> Batches:
    """Add a ``visits`` column listing the buckets each query probes, grouped by cell."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            queries = batch.slice(start, _QUERIES_PER_BATCH)
            probes = index.tables.probes(
                index.query_points(queries["vector"]), index.probes
            )
            probes = np.take_along_axis(
                probes, np.argsort(probes % cells, axis=2, kind="stable"), axis=2
            )
            cell_ids = np.arange(probes.shape[1])[:, None] * cells + probes % cells
            is_first = np.diff(cell_ids, axis=2, prepend=-1) != 0
            buckets = to_list_array(
                probes.ravel(), np.append(np.flatnonzero(is_first), probes.size)
            )
            cell_probes = pa.StructArray.from_arrays(
                [cell_ids[is_first], buckets], ["cell", "buckets"]
            )
            yield queries.append_column(
                "visits",
                to_list_array(cell_probes, sizes_to_offsets(is_first.sum(axis=(1, 2)))),
            )


def _score_cell(
    dimensions: int, k: int, queries: pa.Table, members: pa.Table
) -> pa.Table:
    members = members.sort_by("bucket")
    ids = numbers(members["vec_id"])
    buckets = numbers(members["bucket"])
    matrix = to_matrix(members["vector"], dimensions)
    probes, offsets = flat(queries["buckets"].combine_chunks())
    bucket_starts = np.searchsorted(buckets, probes)
    bucket_sizes = np.searchsorted(buckets, probes, side="right") - bucket_starts
    query_ids = numbers(queries["vec_id"])
    results = []
    for query_id, vector, (start, end) in zip(
        query_ids, to_matrix(queries["vector"], dimensions), pairwise(offsets)
    ):
        rows = concat_ranges(bucket_starts[start:end], bucket_sizes[start:end])
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so duplicate vectors get identical scores.
        results.append(
            _top_k(
                ids[rows], np.einsum("ij,j->i", matrix.take(rows, axis=0), vector), k
            )
        )
    return pa.table(_as_columns(query_ids, results))


def _merge_tables(k: int, batches: Batches) -> Batches:
    for batch in batches:
        (ids, offsets), (scores, _) = flat(batch["ids"]), flat(batch["scores"])
        distinct = [
            start + np.unique(ids[start:end], return_index=True)[1]
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            _as_columns(
                batch["query_id"],
                [_top_k(ids[rows], scores[rows], k) for rows in distinct],
            )
        )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _as_columns(
    query_ids: np.ndarray | pa.Array, results: list[tuple[np.ndarray, np.ndarray]]
) -> dict:
    ids, scores = zip(*results)
    offsets = sizes_to_offsets(list(map(len, ids)))
    return {
        "query_id": query_ids,
        "ids": to_list_array(np.concatenate(ids), offsets),
        "scores": to_list_array(np.concatenate(scores), offsets),
    }
