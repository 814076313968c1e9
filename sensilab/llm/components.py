"""Connected components of a large graph, without bringing it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensilab.llm.native import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """(member, root) for every vertex of ``links`` (a, b) that isn't the least of its component.

    Large-star and small-star steps alternate: each vertex passes its neighbours the least vertex it knows of, until
    nothing changes. Minima are combined before the shuffle and written before they are joined with the links, so that
    Spark can split the links of a hub over several tasks. Links with a null end and loops are ignored. Tables of
    earlier steps are deleted on the way."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "stars")
        discard(edges, least)
        # Each vertex of ``large`` has only smaller neighbours, few of them after the first steps.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")),
            F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.where("a <> b").distinct(), "components")
        discard(large)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        before = state
