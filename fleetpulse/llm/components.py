"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the columns a and b (long), in any direction, repeated or not; links
    of an id with itself and links with a null are ignored. Returns id and component
    for every id with a link to another one. Each round ties every id's neighbours to
    the smallest of them (first the smaller neighbours, then the larger), which takes
    a logarithmic number of rounds; hot ids are met by sums before the shuffle.
    """
    links = written(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    size = lambda: tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = size()
    while before[0]:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        small = links.join(low, "a").where("b != low").selectExpr("b AS a", "low AS b").union(low.selectExpr("a", "low AS b")).distinct()
        both = small.union(small.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = written(both.join(low, "a").where("b > a").selectExpr("b AS a", "low AS b").distinct(), "links")
        now = size()
        if now == before:
            break
        before = now
    tied = links.selectExpr("a AS id", "b AS component")
    return tied.union(tied.selectExpr("component", "component").distinct())
