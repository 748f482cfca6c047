"""Compute connected components by randomized contraction.

In each iteration, every node merges into its lowest-hash neighbor unless its own hash is lowest.
Each iteration is expected to remove a constant fraction of the nodes, so even a long chain
converges in a logarithmic number of iterations over a shrinking edge table (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). An iteration is one aggregation and two
joins, so neither a node's neighbors nor a component need to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rollbook.operators.keyed import null_safe_join
from rollbook.storage.scratch import drop_staged, stage


def group_members(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the distinct IDs in groups of two or more, with ``lowest_id`` and ``group_size``."""
    distinct_members = members.select(*group_cols, "voter_id").distinct()
    group_stats = distinct_members.groupBy(*group_cols).agg(
        F.min("voter_id").alias("lowest_id"), count("*").alias("group_size")
    )
    return null_safe_join(
        distinct_members, group_stats.filter(col("group_size") > 1), group_cols
    )


def star_edges(members: DataFrame) -> DataFrame:
    """Link ``group_members`` rows to their group's lowest ID, giving the same connectivity as all pairs."""
    edges = members.select(col("lowest_id").alias("a"), col("voter_id").alias("b"))
    return edges.filter(col("a") != col("b"))


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's parent by lowest hash. Iteration 0 uses IDs to contract all stars at once."""

    def parent_candidate(endpoint: str) -> Column:
        priority = xxhash64(lit(iteration), endpoint) if iteration else lit(0)
        return struct(priority.alias("lot"), col(endpoint).alias("parent"))

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_candidate = F.min(
        least(parent_candidate("node"), parent_candidate("neighbour"))
    )
    return adjacency.groupBy("node").agg(min_candidate["parent"].alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = null_safe_join(
            edges, parents.toDF(endpoint, f"parent_{endpoint}"), [endpoint]
        )
    parent_cols = ("parent_a", "parent_b")
    contracted = edges.select(
        least(*parent_cols).alias("a"), greatest(*parent_cols).alias("b")
    )
    return contracted.filter(col("a") != col("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Return a staged table mapping each ``node`` in edges (``a``, ``b``) to its component ``root``."""
    parent_mappings = []
    edges = stage(edges.distinct())
    while not parent_mappings or not edges.isEmpty():
        parent_mappings.append(stage(_choose_parents(edges, len(parent_mappings))))
        contracted = stage(_contract_edges(edges, parent_mappings[-1]))
        drop_staged(edges)
        edges = contracted
    roots = parent_mappings[-1]
    for parents in reversed(parent_mappings[:-1]):
        joined = null_safe_join(
            parents, roots.toDF("parent", "root"), ["parent"], "left"
        )
        roots = joined.select("node", coalesce("root", "parent").alias("parent"))
    roots = stage(roots.toDF("node", "root"))
    drop_staged(edges, *parent_mappings)
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``voter_id``, ``lowest_id`` and ``group_size`` for each node in edges (``a``, ``b``)."""
    return group_members(
        component_roots(edges).toDF("voter_id", "root"), ["root"]
    ).drop("root")
