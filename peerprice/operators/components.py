"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from peerprice.operators.relational import block_join
from peerprice.workspace import make_rolling_materializer


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", col("parent").alias("other"))
    backward = struct(col("parent").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, backward)))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return block_join(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = block_join(edges, _min_parents(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with a parent has another edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("links"))
    )
    return node_stats.where(
        (col("lowest") < col("node")) & (col("links") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the minimum reachable node.

    The iteration count is logarithmic in component size, the edge count never grows, and neighbours
    are only ever aggregated, so no component has to fit in a single task.
    """
    parent_edges = edges.where(col(src_col) != col(dst_col))
    parent_edges = parent_edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    checkpoint = make_rolling_materializer("links")
    parent_edges = checkpoint(parent_edges)
    while not _has_converged(parent_edges):
        parent_edges = checkpoint(_small_star(_large_star(parent_edges)))
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")
