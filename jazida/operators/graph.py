"""Graph algorithms as iterative joins. Each iteration is written to the shared workspace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from jazida.operators.frames import union_all
from jazida.operators.lookup import Lookup, broadcast_if_small, estimate_size_bytes
from jazida.sources.workspace import materialize, spill

_HOPS_PER_ITERATION = 5
_PAIR_COLUMNS = ["origin", "node"]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest node it is connected to.

    ``input_edges`` has two node columns. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a
    chain of n nodes converges in O(log n) iterations.
    """
    node_cols = input_edges.columns
    oriented = input_edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    edges = spill(oriented.filter("node > parent").distinct())
    max_bytes = estimate_size_bytes(edges)
    while not _is_star_forest(edges):
        edges = spill(_small_star(_large_star(edges, max_bytes), max_bytes))
    roots = edges.select("parent", "parent").distinct()
    return edges.union(roots).toDF("node", "component")


def _build_min_parent_lookup(edges: DataFrame, key: str, max_bytes: int) -> Lookup:
    min_parents = edges.groupBy(col("node").alias(key)).agg(
        F.min("parent").alias("smallest")
    )
    return Lookup(min_parents, [key], max_bytes)


def _large_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = _build_min_parent_lookup(edges, "parent", max_bytes).join(edges)
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = _build_min_parent_lookup(edges, "node", max_bytes).join(edges)
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def shortest_paths(edges: DataFrame, origin: Column) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every reachable ``node``.

    ``edges`` has the columns ``node`` and ``next``. ``origin`` maps a ``node`` to its origin, or to
    null; nodes with the same origin are treated as a single source.

    Runs a multi-source breadth-first search. Only newly visited pairs are expanded, so it
    terminates on cyclic graphs. Visited pairs are never rewritten, and are shuffled only when an
    iteration reaches too many pairs to broadcast.
    """
    edges = materialize(edges.filter("node != next").distinct())
    successors = Lookup(edges, ["node"])
    # Salting scans its input before the join, so only broadcast joins are worth chaining.
    hops_per_iteration = _HOPS_PER_ITERATION if successors.is_broadcast else 1
    first_hops = (
        edges.select(origin, "next", lit(1)).toDF(*_PAIR_COLUMNS, "hops").dropna()
    )
    visited = frontier = spill(first_hops.distinct())
    depth = 1
    while not frontier.isEmpty():
        reached = spill(_expand_frontier(frontier, successors, hops_per_iteration))
        revisited = visited.join(
            broadcast_if_small(reached.select(*_PAIR_COLUMNS)), _PAIR_COLUMNS, "semi"
        )
        new_pairs = spill(reached.join(revisited, _PAIR_COLUMNS, "anti"))
        depth += hops_per_iteration
        visited = visited.union(new_pairs)
        frontier = new_pairs.filter(col("hops") == depth)
    return visited


def _expand_frontier(
    frontier: DataFrame, successors: Lookup, max_hops: int
) -> DataFrame:
    """Return the pairs within ``max_hops`` of the frontier, each with its minimum hop count."""
    levels = []
    for _ in range(max_hops):
        joined = successors.join(frontier, "inner")
        frontier = joined.selectExpr(
            "origin", "next AS node", "hops + 1 AS hops"
        ).distinct()
        levels.append(frontier)
    return union_all(levels).groupBy(*_PAIR_COLUMNS).agg(F.min("hops").alias("hops"))
