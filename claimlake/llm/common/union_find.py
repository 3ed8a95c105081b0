"""Connected components by union-find over an edge list, using only DataFrame operations.

A node's parent is its smallest neighbour. Each iteration redirects the parent edge to the grandparent
(find, with path halving) and every other edge to the parents of its endpoints (union). This preserves the
components and converges when each is a star centred on its smallest node. The number of iterations is
polylogarithmic in the component size (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import join_lookup
from claimlake.workspace import Materializer, run_with_metrics


def find_roots(input_edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable via the ``a``-``b`` edges. Roots have no row."""
    edges, num_changed = _distinct_edges(
        input_edges, F.col("a"), F.col("b"), F.lit(True), materialize
    )
    while num_changed:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_parents = join_lookup(
            join_lookup(edges, parents, ["high"]),
            parents.toDF("low", "low_parent"),
            ["low"],
        )
        is_union = F.col("low") != F.col("parent")
        high = F.when(is_union, F.col("parent")).otherwise(F.col("high"))
        low = F.coalesce("low_parent", "low")
        edges, num_changed = _distinct_edges(
            with_parents,
            high,
            low,
            is_union | F.col("low_parent").isNotNull(),
            materialize,
        )
    return edges.toDF("node", "root")


def with_root(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add the ``root`` of each node in ``node_col``, defaulting to the node itself if no smaller one is reachable."""
    return join_lookup(df, roots.toDF(node_col, "root"), [node_col]).withColumn(
        "root", F.coalesce("root", node_col)
    )


def merge_components(
    roots: DataFrame, new_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Update a :func:`find_roots` result with new ``a``-``b`` edges between its existing ``roots``."""
    merged_roots = find_roots(new_edges, materialize)
    return (
        with_root(roots.toDF("node", "earlier"), merged_roots, "earlier")
        .drop("earlier")
        .union(merged_roots)
    )


def _distinct_edges(
    df: DataFrame,
    src: Column,
    dst: Column,
    is_changed: Column,
    materialize: Materializer,
) -> tuple[DataFrame, int]:
    edges = df.where(src != dst).groupBy(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges, metrics = run_with_metrics(
        materialize,
        edges.agg(F.max(is_changed).alias("moved")),
        moved=F.count_if("moved"),
    )
    return edges.drop("moved"), metrics["moved"]
