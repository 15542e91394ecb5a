"""Connected components of a graph given as an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.sources.tables import materialize

# Up to so many edges, those of a single node are no burden for one task.
FEW_EDGES = 1_000_000


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a step changed anything."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """[node, component]: every node that has an edge to another node, with the smallest
    node that it is connected to.

    Each round points the larger neighbours of every node to its smallest neighbour, then
    the node and its smaller neighbours too; the rounds needed grow with the logarithm of
    the longest path. Smallest neighbours are combined before the shuffle. In a large graph
    they are also stored before they are joined, so that adaptive execution can split a node
    of very many neighbours. Edges with a NULL end, and from a node to itself, are ignored.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    current = materialize(pairs.distinct(), "components")
    before = _state(current)
    while before[0]:
        step = materialize if before[0] > FEW_EDGES else lambda df, name: df
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = step(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
        large = step(both.where("v > u").join(smallest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components")
        smallest = step(large.groupBy("u").agg(F.min("v").alias("m")), "components")
        small = large.join(smallest, "u").where("v != m").select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))).distinct()
        current = materialize(small, "components")
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
