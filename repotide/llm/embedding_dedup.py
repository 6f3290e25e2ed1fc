"""Near-duplicate detection for embeddings using a nearest-neighbour graph.

Exact duplicates collapse into one node, :mod:`repotide.llm.descent` finds each node's neighbours, and edges at or above
the threshold become links. A large near-duplicate cluster does not fit in a neighbour list, so
:mod:`repotide.llm.bridges` adds the links into such clusters and within dense regions. In components with enlarged
lists, links are counted exactly without being materialised. As a result, no pair that shares a region is missed.

A recall audit then compares node samples from inside and outside those components with all nodes by brute force.
NN-descent continues from new random groups while the recall of either sample is below the target.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, size, xxhash64

from repotide.llm.arrays import Batches, numbers
from repotide.llm.bridges import find_bridge_links, find_dense_region_links
from repotide.llm.descent import DescentConfig, Nodes, run_nn_descent
from repotide.llm.stars import star_components
from repotide.llm.tiles import compare_in_tiles
from repotide.llm.vectors import pairwise_cosines, cosine, clean_vectors
from repotide.operators.joins import skew_join
from repotide.operators.lineage import save, save_and_count, save_and_measure

log = logging.getLogger(__name__)

_LINK_COUNTS_SCHEMA = "node long, links long"

# The audit sample grows in chunks until it has this many linked nodes, with a limit on the chunks per scan.
_MIN_AUDIT_LINKED_NODES = 200
_AUDIT_CHUNKS_PER_PASS = 16


@dataclass(frozen=True)
class DedupResult:
    """Result ``rows`` (``vec_id``, ``n_links``, ``component_id``, ``kept``) and the estimated ``recall``."""

    rows: DataFrame
    recall: float


def find_embedding_duplicates(
    embeddings: DataFrame,
    descent: DescentConfig = DescentConfig(),
    *,
    min_recall: float = 0.99,
    audit_size: int = 1000,
    attempts: int = 4,
    block_rows: int = 2048,
) -> DedupResult:
    """Link vectors whose cosine similarity meets the threshold, and keep the smallest id in each connected component.

    There are no false positives, and each link is missed with probability at most ``descent.miss_chance``. The search
    runs up to ``attempts`` times to reach ``min_recall``, the target mean recall per audited node. Each audit sample
    starts with about ``audit_size`` nodes.

    The result has one row per id. Invalid vectors have no links; see :func:`clean_vectors` for how those and null or
    duplicate ids are handled. Shorter vectors are zero-padded, other columns are ignored, and empty input returns no
    rows.
    """
    vectors, count = save_and_count(clean_vectors(embeddings))
    distinct = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    node_rows, stats = save_and_measure(
        distinct, count=F.count("*"), dimensions=F.max(size("vector"))
    )
    if not stats["count"]:
        return DedupResult(
            vectors.selectExpr(
                "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
            ),
            1.0,
        )

    nodes, graph = Nodes(node_rows, **stats), None
    for attempt in range(attempts):
        graph = run_nn_descent(nodes, descent, attempt, graph)
        linked = _linked_nodes(graph, nodes, descent, attempt, block_rows)
        labelled = node_rows.join(linked, "node", "left").fillna(
            {"links": 0, "is_counted": False}
        )
        strata = (
            labelled.filter(condition) for condition in ("is_counted", "NOT is_counted")
        )
        recall = min(
            _estimate_recall(stratum, nodes, descent, audit_size, block_rows)
            for stratum in strata
        )
        if recall >= min_recall:
            break
    log.log(
        logging.INFO if recall >= min_recall else logging.WARNING,
        "Found %.3f of the audited links",
        recall,
    )

    vector_nodes = skew_join(
        vectors.dropna(), node_rows, ["vector"], at_most=count
    ).drop("vector")
    report = skew_join(
        vector_nodes, linked, ["node"], "left", at_most=count
    ).unionByName(
        vectors.filter("vector IS NULL").selectExpr(
            "vec_id", "vec_id AS node", "1L AS copies"
        ),
        allowMissingColumns=True,
    )
    report = report.selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component_id",
    )
    return DedupResult(report.withColumn("kept", expr("vec_id = component_id")), recall)


def _estimate_recall(
    population: DataFrame,
    nodes: Nodes,
    descent: DescentConfig,
    chunk_size: int,
    block_rows: int,
) -> float:
    """Estimate mean per-node link recall from a sample. Return 1.0 if no sampled node has any true links.

    The sample grows in chunks of about ``chunk_size`` until it has enough linked nodes, covers the population, or shows
    that linked nodes are rarer than ``miss_chance``. The last condition avoids an all-pairs comparison on a table with
    no duplicates.
    """
    chunk_count = math.ceil(population.count() / chunk_size)
    chunk_id = pmod(xxhash64("node"), lit(chunk_count))
    end, linked_count, recall_sum = 0, 0, 0.0
    while (
        linked_count < _MIN_AUDIT_LINKED_NODES
        and end < chunk_count
        and end * chunk_size * descent.miss_chance < _MIN_AUDIT_LINKED_NODES
    ):
        start = end
        end = end + min(2 * end + 1, _AUDIT_CHUNKS_PER_PASS)
        sample = save(
            population.filter(chunk_id.between(start, end - 1)).select(
                "node", "vector", "links"
            )
        )
        ground_truth = _count_true_links(
            sample.toArrow(), nodes, descent.threshold, block_rows
        )
        count, partial_sum = (
            ground_truth.join(sample, "node")
            .selectExpr("count(*)", "sum(links / true_links)")
            .first()
        )
        linked_count = linked_count + count
        recall_sum = recall_sum + (partial_sum or 0)
    log.info("The audit's sample holds %d linked nodes", linked_count)
    return recall_sum / linked_count if linked_count else 1.0


def _count_true_links(
    sample: pa.Table, nodes: Nodes, threshold: float, block_rows: int
) -> DataFrame:
    """Count ``true_links`` for each sampled node in one scan of all nodes, omitting nodes with no links."""
    dimensions = nodes.dimensions

    def count_links(batches: Batches) -> Batches:
        for batch in batches:
            for start, sample_block in product(
                range(0, len(batch), block_rows), sample.to_batches(block_rows)
            ):
                node_block = batch.slice(start, block_rows)
                links = _are_linked(
                    sample_block, node_block, dimensions, threshold
                ) @ numbers(node_block["copies"])
                yield pa.record_batch(
                    {"node": numbers(sample_block["node"]), "links": links}
                ).filter(links > 0)

    return (
        nodes.rows.mapInArrow(count_links, _LINK_COUNTS_SCHEMA)
        .groupBy("node")
        .agg(F.sum("links").alias("true_links"))
    )


def _linked_nodes(
    graph: DataFrame, nodes: Nodes, descent: DescentConfig, seed: int, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and ``links`` count, including neighbours' exact duplicates.

    ``is_counted`` is true if the links in the node's component were counted exactly.
    """
    edges = graph.filter(col("cosine") >= descent.threshold).select("node", "neighbour")
    linked = _assign_components(edges, nodes)
    saturated = _dense_groups(linked, nodes, descent.most_neighbours)
    missing_edges = find_dense_region_links(
        saturated, nodes, descent, seed, block_rows
    ).join(edges, edges.columns, "left_anti")
    if saturated is not None:
        missing_edges = missing_edges.union(
            find_bridge_links(saturated, linked, nodes, descent, seed, block_rows)
        )
    missing_edges, count = save_and_count(missing_edges)
    if count:
        linked = _assign_components(edges.union(missing_edges), nodes)
    if (dense_members := _dense_groups(linked, nodes, descent.neighbours)) is None:
        return linked.selectExpr("node", "component", "links", "false AS is_counted")
    exact_counts = _count_component_links(
        dense_members, nodes.dimensions, descent.threshold, block_rows
    )
    columns = (
        "node",
        "component",
        "coalesce(exact, links) AS links",
        "exact IS NOT NULL AS is_counted",
    )
    return save(linked.join(exact_counts, "node", "left").selectExpr(*columns))


def _assign_components(edges: DataFrame, nodes: Nodes) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, ``degree`` and ``links`` (weighted by ``copies``)."""
    undirected = edges.union(edges.select("neighbour", "node")).distinct()
    weighted = skew_join(
        undirected,
        nodes.rows.selectExpr("node AS neighbour", "copies"),
        ["neighbour"],
        at_most=nodes.count,
    )
    degrees = weighted.groupBy("node").agg(
        F.sum("copies").alias("links"), F.count("*").alias("degree")
    )
    linked = degrees.join(star_components(edges), "node", "left")
    return save(linked.withColumn("component", coalesce("component", "node")))


def _dense_groups(linked: DataFrame, nodes: Nodes, min_degree: int) -> DataFrame | None:
    """Return the members and ``centre`` of each component where a node reaches ``min_degree``, or None if none does."""
    dense = (
        linked.filter(col("degree") >= min_degree)
        .selectExpr("component AS node")
        .distinct()
    )
    centres, count = save_and_count(
        nodes.rows.join(dense, "node").selectExpr(
            "node AS component", "vector AS centre"
        )
    )
    if not count:
        return None
    members = skew_join(
        linked.select("node", "component"), centres, ["component"], at_most=nodes.count
    )
    return members.join(nodes.rows, "node")


def _count_component_links(
    members: DataFrame, dimensions: int, threshold: float, block_rows: int
) -> DataFrame:
    """Count every member's links within its component.

    Core members lie within half the threshold angle of the component's centre, so they are all linked to each other and
    need no pairwise comparisons. Only the remaining, peripheral members are compared with the whole component.
    """
    is_core = (
        cosine("vector", "centre", dimensions)
        > math.cos(math.acos(threshold) / 2) + 1e-12
    )

    def count_tile_links(periphery: pa.Table, candidates: pa.Table) -> pa.Table:
        is_linked = _are_linked(periphery, candidates, dimensions, threshold)
        in_core = numbers(candidates["in_core"])
        ids = np.concatenate(
            (numbers(periphery["node"]), numbers(candidates["node"])[in_core])
        )
        links = np.concatenate(
            (
                is_linked @ numbers(candidates["copies"]),
                numbers(periphery["copies"]) @ is_linked[:, in_core],
            )
        )
        return pa.table({"node": ids, "links": links}).filter(links > 0)

    members, count = save_and_count(
        members.withColumn("in_core", is_core).drop("centre")
    )
    core = members.filter("in_core").select("component", "node", "copies")
    core_sizes = core.groupBy("component").agg(F.sum("copies").alias("size"))
    core_links = skew_join(core, core_sizes, ["component"], at_most=count).selectExpr(
        "node", "size - copies AS links"
    )
    periphery_links = compare_in_tiles(
        members.filter("NOT in_core"),
        members,
        "component",
        count_tile_links,
        _LINK_COUNTS_SCHEMA,
        row_id="node",
        block_size=block_rows,
    )
    return (
        core_links.union(periphery_links)
        .groupBy("node")
        .agg(F.sum("links").alias("exact"))
    )


def _are_linked(
    left: pa.Table | pa.RecordBatch,
    right: pa.Table | pa.RecordBatch,
    dimensions: int,
    threshold: float,
) -> np.ndarray:
    cosines = pairwise_cosines(left["vector"], right["vector"], dimensions)
    return (cosines >= threshold) & (
        numbers(left["node"])[:, None] != numbers(right["node"])
    )
