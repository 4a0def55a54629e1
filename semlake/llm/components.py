"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semlake.llm.intermediate import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` holds pairs (a, b) of longs, in any direction, repeated or not. In turn, every node's
    larger and then its smaller neighbours are attached to the smallest of them, until each
    component is a star. The rounds grow with the logarithm of the longest path.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), "component_links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(smallest, "a")
        stars = written(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .unionByName(joined.select("a", F.col("least").alias("b")))
                        .filter("a > b").distinct(), "component_links")
