"""Connected components of a graph held in a DataFrame.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones.  The number of
passes grows with the logarithm of the longest path, and no pass holds a
node's neighbours together: minima are combined before the shuffle and
joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize


def _hand_on(edges: DataFrame) -> DataFrame:
    """For edges ``(a, b)``: each b, and a itself, with the smallest of a's b and a."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def _pairs(a, b) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge that joins two nodes.

    ``edges`` has two columns of one orderable type.  The component is its
    smallest node.  Edges with a null end and loops are left out; repeated
    edges count once; without edges the result is empty.
    """
    first, second = (F.col(f"`{c}`") for c in edges.columns)
    edges = materialize(edges.where(first != second).select(*_pairs(first, second)).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b"))).distinct()
        seen = state
        both = edges.union(edges.select("b", "a"))
        larger = _hand_on(both).where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _hand_on(larger.distinct())
        edges = materialize(smaller.select("a", F.col("least").alias("b")).union(
            smaller.where("b != least").select("b", "least")).distinct())
