"""Connected components of a table of links, by alternating star contractions.

Each round points the larger neighbours of every node at its smallest one.  The number
of rounds grows with the logarithm of the nodes, and the links stay a distributed table
throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.shared import stored


def _pointed(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the least node among them and ``a`` itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = links.where("b > a") if larger_only else links
    pointed = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        pointed = pointed.unionByName(least.select("a", F.col("least").alias("b")))
    return pointed.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one type, in any direction and repeated at will.
    Nodes without a link to another node are left out, and null ends are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_pointed(_pointed(both, True), False), "links")
