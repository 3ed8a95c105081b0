"""Find connected components, where members of the same group are connected.

Each member is linked only to its group's smallest member, so a group of n produces n - 1 edges rather than
all pairs. The edges are then rewired by alternating large-star and small-star steps until each
component is a star around its smallest member (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import join_lookup
from claimlake.workspace import spool


def component_roots(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``member_col`` and ``root`` (the smallest member of its component) for every non-root member."""
    group_bounds = memberships.groupBy(*group_cols).agg(
        F.min(member_col).alias("low"), F.max(member_col).alias("last")
    )
    multi_member_groups = group_bounds.where(F.col("low") < F.col("last")).drop("last")
    edges = _settled(
        join_lookup(memberships, multi_member_groups, group_cols, "inner").select(
            F.col(member_col).alias("high"), "low"
        )
    )
    while not _is_star_forest(edges):
        edges = _settled(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias(member_col), F.col("low").alias("root"))


def _settled(edges: DataFrame) -> DataFrame:
    return spool(edges.where(F.col("high") != F.col("low")).distinct())


def _with_parent(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``parent``: the minimum of the smaller neighbours of each edge's ``node_col``, or null if it has none."""
    return join_lookup(
        edges,
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("parent")),
        [node_col],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent."""
    return _with_parent(edges, "low").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its parent."""
    node = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_parent(edges, "high").select(
        node.alias("high"), F.col("parent").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
