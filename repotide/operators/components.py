"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest seeded hash. A new seed shrinks any graph by a
constant factor in expectation, so the iteration count is logarithmic in the size of a component and independent of its
diameter. See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count, save_and_count

# Reusing a seed for a few iterations lets the same nodes keep absorbing neighbours, which contracts hubs much faster.
_STEPS_PER_DRAW = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of every ``node`` connected to another node in the two-column ``edges``.

    Each component is labelled with an arbitrary member node. Edges are undirected and may contain duplicates.
    """
    edges, num_edges = save_and_count(_deduplicate_edges(edges.toDF("a", "b")))
    components = edges.limit(0).toDF("node", "component")
    contractions = []
    while num_edges:
        parents, num_nodes = checkpoint_and_count(
            _select_parents(edges, draw=len(contractions) // _STEPS_PER_DRAW)
        )
        contractions.append((parents, num_nodes))
        relabelled = edges
        for endpoint in ("a", "b"):
            lookup = parents.toDF(endpoint, f"parent_{endpoint}")
            relabelled = skew_join(
                relabelled,
                lookup,
                [endpoint],
                at_most=num_edges,
                other_at_most=num_nodes,
                like=edges,
            )
        edges, num_edges = save_and_count(
            _deduplicate_edges(relabelled.selectExpr("parent_a AS a", "parent_b AS b"))
        )

    # Unwind the contractions in reverse order, propagating each parent's final label to its children.
    num_labels = 0
    for parents, num_nodes in reversed(contractions):
        labels = components.toDF("parent", "component")
        joined = skew_join(
            parents,
            labels,
            ["parent"],
            "left",
            at_most=num_nodes,
            other_at_most=num_labels,
        )
        components = joined.select(
            "node", coalesce("component", "parent").alias("component")
        )
        num_labels = num_nodes
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_parents(edges: DataFrame, draw: int) -> DataFrame:
    """Map each ``node`` to the ``parent`` with the lowest hash among itself and its neighbours, seeded by ``draw``."""
    hash_a, hash_b = (
        xxhash64(lit(f"draw {draw}"), endpoint) for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("winner"),
        least(hash_a, hash_b).alias("ticket"),
    )
    return candidates.groupBy("node").agg(min_by("winner", "ticket").alias("parent"))
