"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids, in any direction, repeats allowed.
    Returns (node, root) for every node that is not its own root. Alternates
    two steps until nothing changes: tie the larger neighbours of each node to
    its smallest neighbour, then tie each node's smaller neighbours to the
    smallest of them. The number of rounds grows with the logarithm of the
    longest chain. A node with very many neighbours is met by joins, which
    adaptive execution splits, never gathered in one group.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .where("node <> root").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = written(small.where("node <> root").union(least).distinct(), "links")
