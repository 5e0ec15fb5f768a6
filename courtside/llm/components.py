"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import written


def _hang(links: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's larger (``upward``) or smaller-or-equal neighbours on its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    # The minima are written down first: then both sides of the join come from plain shuffles, whose
    # oversized partitions (a node with very many links) adaptive execution can split.
    least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))
    if upward:
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = (both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", F.col("least").alias("b"))))
    return hung.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``) the smallest node reachable, as ``node`` and ``root``.

    Links are contracted towards the smallest neighbour, alternately from both sides, until only stars
    around the roots remain; the number of steps grows with the logarithm of the longest chain. Every step
    is written to the shared checkpoint folder. Links with a null end, and loops, are ignored.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, links = state, written(_hang(_hang(links, upward=True), upward=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
