"""Recover similarity links missed because neighbour lists are truncated or dense regions are split.

A full neighbour list holds only some of its node's links, so the only link out of a large component may be missing
from every list. Each such component is therefore enclosed in a bounding ball. By the triangle inequality, only nodes
within the threshold angle of that ball can link to it. These candidates are collected from every region the component
overlaps, then compared with all of its members. The remaining nodes of a dense region are compared pairwise.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, coalesce, col, cos, explode, least, pi

from repotide.llm.arrays import numbers
from repotide.llm.descent import DescentConfig, Nodes, assign_regions
from repotide.llm.tiles import compare_in_tiles
from repotide.llm.vectors import pairwise_cosines, cosine
from repotide.operators.joins import filter_by_keys, skew_join
from repotide.operators.lineage import save, save_and_count

# Tolerance for rounding error when computing an angle from a cosine close to 1.
_ANGLE_TOLERANCE = 1e-6


def find_bridge_links(
    members: DataFrame,
    components: DataFrame,
    nodes: Nodes,
    config: DescentConfig,
    seed: int,
    block_rows: int,
) -> DataFrame:
    """Find links (``node``, ``neighbour``) from outside nodes into the large components, a few per linked node.

    ``members`` holds the large components' nodes with their ``vector``, ``component`` and its ``centre``.
    ``components`` maps every node with at least one link to its ``component``.
    """
    dimensions = nodes.dimensions
    threshold = config.threshold

    def find_nearby(balls: pa.Table, others: pa.Table) -> pa.Table:
        component_ids = numbers(balls["component"])
        is_near = (
            pairwise_cosines(balls["vector"], others["vector"], dimensions)
            >= numbers(balls["least"])[:, None]
        )
        ball_indices, node_indices = np.nonzero(
            is_near & (component_ids[:, None] != numbers(others["component"]))
        )
        return pa.table(
            {
                "component": component_ids[ball_indices],
                "node": numbers(others["node"])[node_indices],
            }
        )

    def find_first_links(outside: pa.Table, inside: pa.Table) -> pa.Table:
        is_linked = (
            pairwise_cosines(outside["vector"], inside["vector"], dimensions)
            >= threshold
        )
        pairs = pa.table(
            {
                "node": outside["node"],
                "neighbour": numbers(inside["node"])[is_linked.argmax(axis=1)],
            }
        )
        return pairs.filter(is_linked.any(axis=1))

    members = save(
        members.withColumn("cosine", cosine("vector", "centre", dimensions)).drop(
            "centre"
        )
    )
    max_angle = acos(F.min("cosine")) + math.acos(threshold) + _ANGLE_TOLERANCE
    radii = members.groupBy("component").agg(cos(least(max_angle, pi())).alias("least"))
    balls, num_balls = save_and_count(
        radii.join(nodes.rows.selectExpr("node AS component", "vector"), "component")
    )

    labelled = nodes.rows.join(components.select("node", "component"), "node", "left")
    component = coalesce("component", "node").alias("component")
    regions = assign_regions(nodes, config, seed)
    region_nodes = save(
        labelled.select("node", "vector", component, regions.alias("regions"))
    )
    region_nodes = region_nodes.withColumn("region", explode("regions")).drop("regions")
    overlaps = filter_by_keys(
        region_nodes.select("region", "component"), balls.select("component"), num_balls
    ).distinct()
    region_balls = skew_join(
        overlaps, balls, ["component"], at_most=config.regions(nodes.count)
    )

    tiling = {"row_id": "node", "block_size": block_rows}
    region_balls = region_balls.withColumn("node", col("component"))
    nearby = compare_in_tiles(
        region_balls,
        region_nodes,
        "region",
        find_nearby,
        "component long, node long",
        **tiling,
    )
    nearby = save(nearby.distinct().join(nodes.rows.select("node", "vector"), "node"))
    return compare_in_tiles(
        nearby,
        members,
        "component",
        find_first_links,
        "node long, neighbour long",
        **tiling,
    )


def find_dense_region_links(
    members: DataFrame | None,
    nodes: Nodes,
    config: DescentConfig,
    seed: int,
    block_rows: int,
) -> DataFrame:
    """Find all links (``node``, ``neighbour``) within the regions that were split into several groups.

    The ``members`` of large near-duplicate components are excluded; :func:`find_bridge_links` handles them.
    """
    dimensions = nodes.dimensions
    threshold = config.threshold

    def find_links(left: pa.Table, right: pa.Table) -> pa.Table:
        src_ids = numbers(left["node"])
        dst_ids = numbers(right["node"])
        rows, columns = np.nonzero(
            pairwise_cosines(left["vector"], right["vector"], dimensions) >= threshold
        )
        return pa.table({"node": src_ids[rows], "neighbour": dst_ids[columns]}).filter(
            src_ids[rows] < dst_ids[columns]
        )

    assigned = save(
        nodes.rows.select(
            "node", "vector", assign_regions(nodes, config, seed).alias("regions")
        )
    )
    region = explode("regions").alias("region")
    sizes = assigned.select(region).groupBy("region").count()
    dense_regions, num_dense = save_and_count(
        sizes.filter(col("count") > config.largest_group).select("region")
    )
    if members is not None:
        assigned = save(assigned.join(members, "node", "left_anti"))
    candidates = filter_by_keys(
        assigned.select("node", "vector", region), dense_regions, num_dense
    )
    tiling = {"row_id": "node", "block_size": block_rows}
    return compare_in_tiles(
        candidates,
        candidates,
        "region",
        find_links,
        "node long, neighbour long",
        **tiling,
    ).distinct()
