"""Connected components of a link table, as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``: longs); ``root``
    is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node near it. The number
    of rounds grows with the logarithm of the longest path. A node's smallest
    neighbour is an aggregate, so no node's neighbours are ever collected.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs = written(pairs.where("node != root").distinct(), "links")
    before = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.union(pairs.select("root", "root").distinct())
        before = state
        both = pairs.union(pairs.select("root", "node")).toDF("at", "near")
        lowest = both.groupBy("at").agg(F.min("near").alias("low")).select("at", F.least("at", "low").alias("low"))
        large = (both.where("near > at").join(lowest, "at")
                 .select(F.col("near").alias("node"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        pairs = written(small.select("node", F.col("low").alias("root"))
                        .union(small.select("root", "low")).where("node != root").distinct(), "links")
