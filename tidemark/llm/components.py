"""Connected components of a link table, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id, as (id, component); ``links`` has long columns (a, b).

    Large-star and small-star rounds: every id hands its neighbours the
    smallest id it knows, until the links are stars around the smallest ids.
    The number of rounds grows with the logarithm of the longest path.  Each
    round's links are written to the shared work folder; the driver sees only
    their count and checksum.  Ids without a link are not returned.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = mark
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Every row points at a smaller id from here on.
        parent = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(parent, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(parent.select("a", F.col("low").alias("b"))).distinct(), "links")
