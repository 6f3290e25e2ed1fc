"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each iteration therefore runs a local join, comparing a
node's forward and reverse neighbours with each other, and every node keeps its best candidates. Neighbour lists are
initialised from small groups of nodes that share a region, i.e. a random-hyperplane LSH bucket. Larger inputs need more
hyperplanes, which separate more pairs, so they also use more groupings (LSH hash tables).

A *link* is a pair whose cosine similarity is at or above the threshold. A list containing only links is saturated: the
node may have more links than fit. Its capacity is doubled until it has spare room or reaches the maximum. A list that
is still full keeps a random sample of links, as the nearest would all lie in one tight cluster and hide outgoing links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from repotide.llm.arrays import (
    Batches,
    to_list_array,
    balanced_ranges,
    numbers,
    sizes_to_offsets,
)
from repotide.llm.vectors import to_matrix, l2_normalise
from repotide.llm.words import mix64
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save, save_and_measure
from repotide.operators.ordering import top_per_group

# Converged once an iteration adds at most this fraction of new links, both overall and in lists that were not enlarged.
_MIN_GAIN = 0.001

_MIN_GROUPINGS = 16

# Each grouping shuffles a copy of the vectors, so limit how many are processed at once.
_GROUPINGS_PER_PASS = 16

_MEMBERS_PER_BATCH = 8192
_NO_FLOOR = -2.0


@dataclass(frozen=True)
class DescentConfig:
    """Neighbour list sizes, and the number and size of the random groups used for initialisation.

    Unless ``groupings`` is set, it is chosen so that a pair at the threshold shares no region with probability at most
    ``miss_chance``, regardless of table size.
    """

    threshold: float = 0.9
    neighbours: int = 8
    most_neighbours: int = 32
    groupings: int | None = None
    group_size: int = 256
    most_steps: int = 12
    miss_chance: float = 1e-4

    @property
    def largest_group(self) -> int:
        """The node count above which a region is considered dense and is split into several groups."""
        return 2 * self.group_size

    def bits(self, node_count: int) -> int:
        """Return the number of hyperplanes needed for regions of about ``group_size`` nodes."""
        return max(math.ceil(math.log2(node_count / self.group_size)), 0)

    def groupings_for(self, node_count: int) -> int:
        """Return the number of LSH groupings to use for ``node_count`` nodes."""
        if self.groupings is not None:
            return self.groupings
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.bits(
            node_count
        )
        required = (
            math.log(self.miss_chance) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return max(math.ceil(required), _MIN_GROUPINGS)

    def regions(self, node_count: int) -> int:
        """Return the total number of regions across all groupings."""
        return self.groupings_for(node_count) << self.bits(node_count)


@dataclass(frozen=True)
class Nodes:
    """A DataFrame of ``node`` and ``vector``, with its row ``count`` and maximum vector ``dimensions``."""

    rows: DataFrame
    count: int
    dimensions: int


def run_nn_descent(
    nodes: Nodes, descent: DescentConfig, seed: int, graph: DataFrame | None = None
) -> DataFrame:
    """Build or refine ``graph`` until the link count converges. Return ``node``, ``neighbour`` and ``cosine`` rows."""
    for groups in _assign_random_groups(nodes, descent, seed):
        graph, metrics = _merge_candidates(
            graph, _run_local_joins(groups, nodes, descent, graph), descent
        )
    for step in range(descent.most_steps):
        candidates = _run_local_joins(
            _changed_neighbourhoods(graph, descent, step), nodes, descent, graph
        )
        previous_links, (graph, metrics) = metrics["links"], _merge_candidates(
            graph, candidates, descent
        )
        if (
            metrics["links"] <= previous_links * (1 + _MIN_GAIN)
            and metrics["new_sparse"] <= metrics["sparse"] * _MIN_GAIN
        ):
            break
    return graph


def assign_regions(nodes: Nodes, descent: DescentConfig, seed: int) -> Column:
    """Return the region id of ``vector`` in each grouping. Region ids are unique across groupings."""
    bits = descent.bits(nodes.count)
    groupings = descent.groupings_for(nodes.count)
    dimensions = nodes.dimensions
    planes = np.random.default_rng(seed).standard_normal((dimensions, groupings, bits))

    @arrow_udf("array<long>")
    def regions(vectors: pa.Array) -> pa.Array:
        points = l2_normalise(to_matrix(vectors, dimensions))
        codes = np.column_stack(
            [
                (points @ normals > 0) @ (1 << np.arange(bits))
                for normals in planes.swapaxes(0, 1)
            ]
        )
        codes += np.arange(groupings) << bits
        return to_list_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])

    return regions("vector")


def _assign_random_groups(
    nodes: Nodes, descent: DescentConfig, seed: int
) -> Iterator[DataFrame]:
    """Yield ``node`` and ``group`` rows for each batch of groupings. Dense regions are salted to limit group size."""
    node_regions = save(
        nodes.rows.select("node", assign_regions(nodes, descent, seed).alias("regions"))
    )
    for start in range(0, descent.groupings_for(nodes.count), _GROUPINGS_PER_PASS):
        exploded = node_regions.select(
            "node",
            explode(F.slice("regions", start + 1, _GROUPINGS_PER_PASS)).alias("region"),
        )
        salt_counts = exploded.groupBy("region").agg(
            ceil(F.count("*") / descent.largest_group).alias("lanes")
        )
        salt = pmod(xxhash64(lit(seed), "region", "node"), "lanes")
        region_count = _GROUPINGS_PER_PASS << descent.bits(nodes.count)
        joined = skew_join(
            exploded,
            salt_counts,
            ["region"],
            at_most=nodes.count,
            other_at_most=region_count,
        )
        yield joined.select("node", xxhash64("region", salt).alias("group"))


def _changed_neighbourhoods(
    graph: DataFrame, descent: DescentConfig, step: int
) -> DataFrame:
    """Return ``node`` and ``group`` rows for the neighbourhoods that changed in the last iteration.

    A hub can have any number of reverse neighbours, so they are resampled in each iteration.
    """
    reverse_edges = top_per_group(
        graph,
        ["neighbour"],
        [xxhash64(lit(step), "node", "neighbour")],
        descent.neighbours,
    )
    forward_edges = graph.selectExpr("node AS group", "neighbour AS node", "is_new")
    members = forward_edges.union(reverse_edges.select("neighbour", "node", "is_new"))
    groups = members.groupBy("group").agg(
        collect_set("node").alias("nodes"), bool_or("is_new").alias("changed")
    )
    return groups.filter("changed").select(
        "group", explode(array_append("nodes", col("group"))).alias("node")
    )


def _run_local_joins(
    memberships: DataFrame,
    nodes: Nodes,
    descent: DescentConfig,
    graph: DataFrame | None,
) -> DataFrame:
    """Compare nodes within each group and return the candidate edges that score above each node's ``floor``.

    The floor is the node's worst current score, lowered if its neighbour list can still grow.
    """
    vectors = nodes.rows.select("node", "vector", lit(_NO_FLOOR).alias("floor"))
    if graph is not None:
        list_stats = graph.groupBy("node").agg(
            F.min("merit").alias("worst"), F.count("*").alias("listed")
        )
        cutoff = when(col("listed") >= descent.neighbours, col("worst")).otherwise(
            _NO_FLOOR
        )
        can_grow = (col("listed") < descent.most_neighbours) & (
            cutoff >= descent.threshold
        )
        cutoff = when(can_grow, math.nextafter(descent.threshold, -1)).otherwise(cutoff)
        vectors = vectors.join(list_stats, "node", "left").select(
            "node", "vector", cutoff.alias("floor")
        )
    members = sort_array(collect_list(struct("node", "floor", "vector"))).alias(
        "members"
    )
    groups = (
        memberships.join(vectors, "node")
        .groupBy("group")
        .agg(members)
        .select("members")
    )
    compare = partial(_compare_members, nodes.dimensions, descent)
    return groups.mapInArrow(
        compare, "node long, neighbour long, cosine double, merit double"
    )


def _compare_members(
    dimensions: int, descent: DescentConfig, batches: Batches
) -> Batches:
    for batch in batches:
        sizes = numbers(batch["members"].value_lengths())
        for start, end in balanced_ranges(sizes, _MEMBERS_PER_BATCH):
            ids, cutoffs, vectors = batch["members"][start:end].flatten().flatten()
            ids, cutoffs, points = (
                numbers(ids),
                numbers(cutoffs),
                l2_normalise(to_matrix(vectors, dimensions)),
            )
            groups = (
                slice(*bounds)
                for bounds in pairwise(sizes_to_offsets(sizes[start:end]))
            )
            candidates = [
                _select_candidates(ids[group], points[group], cutoffs[group], descent)
                for group in groups
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*candidates))),
                ["node", "neighbour", "cosine", "merit"],
            )


def _select_candidates(
    ids: np.ndarray, points: np.ndarray, cutoffs: np.ndarray, descent: DescentConfig
) -> tuple[np.ndarray, ...]:
    """Return each group member's links and top ``neighbours // 2`` candidates, where they score above its cutoff.

    A link's score (``merit``) is a deterministic pseudo-random number above one. Other pairs are scored by cosine.
    """
    cosines = points @ points.T
    np.fill_diagonal(cosines, _NO_FLOOR)
    scores, (rows, columns) = cosines.copy(), np.nonzero(cosines >= descent.threshold)
    if len(rows):
        keys = ids.view(np.uint64)
        scores[rows, columns] = 1 + mix64(mix64(keys)[rows] + keys[columns]) / 2.0**64
    top_k = np.argsort(-scores, axis=1)[:, : descent.most_neighbours]
    scores = scores[np.arange(len(ids))[:, None], top_k]
    is_candidate = (np.arange(top_k.shape[1]) < descent.neighbours // 2) | (
        scores >= descent.threshold
    )
    rows, ranks = np.nonzero(is_candidate & (scores > cutoffs[:, None]))
    return (
        ids[rows],
        ids[top_k[rows, ranks]],
        cosines[rows, top_k[rows, ranks]],
        scores[rows, ranks],
    )


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, descent: DescentConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Merge candidates into the graph, keeping each node's best edges and flagging additions with ``is_new``.

    Return the graph and its link counts. ``links`` is the total, while ``sparse`` and ``new_sparse`` cover only lists
    that were not enlarged, so that a large near-duplicate cluster cannot mask progress on the other nodes.
    """
    edges = candidates.withColumn("is_new", lit(True))
    if graph is not None:
        edges = edges.unionByName(graph.withColumn("is_new", lit(False)))
    pairs = edges.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"),
        F.max("merit").alias("merit"),
        bool_and("is_new").alias("is_new"),
    )
    ranked = top_per_group(
        pairs, ["node"], [desc("merit"), "neighbour"], descent.most_neighbours
    )
    is_link = col("cosine") >= descent.threshold
    doublings = ceil(
        log2(
            (count_if(is_link).over(Window.partitionBy("node")) + 1)
            / descent.neighbours
        )
    )
    capacity = descent.neighbours * F.pow(2, greatest(doublings, lit(0)))
    top_edges = (
        ranked.withColumn("room", capacity).filter("position <= room").drop("position")
    )
    is_sparse = is_link & (col("room") == descent.neighbours)
    graph, metrics = save_and_measure(
        top_edges,
        links=count_if(is_link),
        sparse=count_if(is_sparse),
        new_sparse=count_if(is_sparse & top_edges.is_new),
    )
    return graph.drop("room"), metrics
