"""Connected components of a link table by alternating stars.

Each round hangs every node's larger neighbours onto its smallest one, then
every node's smaller neighbours.  Links turn into stars whose centre is the
smallest id of the component, after a number of rounds that grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.session import reuse


def component_labels(links: DataFrame) -> DataFrame:
    """``a, b`` links -> ``node, component``: each node but the smallest of its component, and that smallest one.

    Repeated links, links in both directions and links to itself are fine.  Nodes
    without another neighbour, and the smallest nodes, have no row.
    """
    pairs = reuse(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = reuse(hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest).distinct())
