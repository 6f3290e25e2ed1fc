"""Connected components by alternating large-star and small-star steps.

Large-star connects every node's larger neighbours to the smallest node in its neighbourhood; small-star does the same
for the node itself and its smaller neighbours. Neither increases the edge count, and after a logarithmic number of rounds
each component is a star around its smallest node. See Kiveris et al., "Connected components in MapReduce and beyond", 2014.

Neighbourhoods are only aggregated, never collected, and the joins salt the centres of large stars to handle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
)

from repotide.operators.joins import skew_join
from repotide.operators.lineage import save_and_count, save_and_measure

_EDGES_PER_TASK = 1_000_000


def star_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its smallest reachable node (``component``), omitting the roots."""
    src_col, dst_col = edges.columns
    canonical_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges, num_edges = save_and_count(canonical_edges.distinct())
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, num_edges // _EDGES_PER_TASK
    )
    while num_edges:
        unconverged_count = count_if(expr("smaller > 1 OR smaller = 1 AND larger > 0"))
        node_stats, metrics = save_and_measure(
            _neighbourhood_stats(edges).coalesce(num_partitions),
            unsettled=unconverged_count,
        )
        if not metrics["unsettled"]:
            break
        edges, num_edges = save_and_count(
            _small_star(_large_star(edges, node_stats, num_edges), num_edges).coalesce(
                num_partitions
            )
        )
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id as ``output_col``. Nodes missing from ``components`` default to their own id."""
    joined = skew_join(df, components.toDF(node_col, "_component"), [node_col], "left")
    return joined.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum of itself and its neighbours (``least``) and its ``smaller`` and ``larger`` neighbour counts."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    is_low = col("node") == col("low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        count_if(~is_low).alias("smaller"),
        count_if(is_low).alias("larger"),
    )


def _large_star(edges: DataFrame, node_stats: DataFrame, num_edges: int) -> DataFrame:
    centres = node_stats.filter("larger > 0").select(col("node").alias("low"), "least")
    return skew_join(
        edges, centres, ["low"], at_most=num_edges, other_at_most=num_edges
    ).selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    centres = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = skew_join(
        edges, centres, ["high"], at_most=num_edges, other_at_most=num_edges
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
