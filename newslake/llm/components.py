"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id reachable) of every node in ``edges`` (``a``, ``b``) but the roots.

    Alternates the large-star and small-star steps until every component is a
    star around its smallest node.  Both steps only need the minimum of each
    node's neighbours, which is combined before each shuffle, so a node with
    very many edges does no harm.
    """
    ordered = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = materialize(ordered(edges)), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = materialize(ordered(small.select("e.*")))
