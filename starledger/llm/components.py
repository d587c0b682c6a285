"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sources.extracts import written_once


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest among them.

    ``edges`` holds (node, neighbour). The minima are written before they are joined back,
    so that adaptive execution can split the rows of a node with very many neighbours.
    """
    least = written_once(edges.groupBy("node").agg(F.min("neighbour").alias("least")), "least-neighbours")
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node").select("node", "neighbour", "least")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: one row (node, root) per node with an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction; repeated
    edges and loops do no harm. Alternates two steps until nothing changes: link larger
    neighbours to the smallest neighbour, then smaller ones. Each halves long chains, so the
    number of rounds grows with the logarithm of the longest chain. Only two numbers per
    round reach the driver.
    """
    ordered = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")]
    edges = written_once(edges.select(*ordered).filter("node <> neighbour").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        larger = _to_smallest(both).filter("neighbour > node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        larger = written_once(larger.distinct(), "links")
        smaller = _to_smallest(larger)
        smaller = smaller.select("node", F.col("least").alias("neighbour")).unionByName(
            smaller.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        )
        edges = written_once(smaller.filter("node <> neighbour").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select("node", F.col("neighbour").alias("root")).unionByName(
                edges.select(F.col("neighbour").alias("node"), F.col("neighbour").alias("root")).distinct()
            )
        seen = now
