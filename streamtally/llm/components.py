"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import passing_tables, store


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has two columns of one type, the ends of an edge in any order;
    loops, repeated edges and edges with a null end add nothing.  Returns
    (node, component) for every node with an edge to another one.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then so do its smaller ones.  The number
    of rounds grows with the logarithm of the graph, not with the length of
    its chains.  A node's neighbours are never gathered: the smallest comes
    from a partial aggregation, and joins spread a node with many edges.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    with passing_tables(edges.sparkSession) as keep:
        edges = keep(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "0")
        before, steps = None, 0
        while (state := _fingerprint(edges)) != before:
            before, steps = state, steps + 2
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            edges = keep(_to_smallest(both, F.col("b") > F.col("a")), str(steps - 1))
            edges = keep(_to_smallest(edges, F.lit(True)), str(steps))
        return store(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()), "components")


def _to_smallest(edges: DataFrame, moved: F.Column) -> DataFrame:
    """Edges from ``a`` and its neighbours ``b`` that are ``moved`` to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(smallest, "a")
    # The edge to the smallest neighbour carries the node itself there.
    own = F.col("b") == F.col("least")
    return joined.where(moved | own).select(F.when(own, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).where(
        "a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
