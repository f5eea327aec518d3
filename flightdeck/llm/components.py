"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import stored


def _least(pairs: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its ``b``."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each linked node.

    ``links`` has two integer columns ``a`` and ``b``; the direction and repeated
    links do not matter, and links with a null are ignored.  Two steps alternate: each
    node hands its larger neighbours, then its smaller ones, to the smallest that it
    knows, until every component is a star.  The steps take few rounds, of the order of the
    logarithm of the longest path, and each round is written to the shared folder."""
    links = links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least(large), "a")
        small = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = stored(small.select("l.a", "l.b").where("a <> b").distinct(), "links")
        # A set of links is told apart from the last by its size and the sum of its hashes.
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
