"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factline.llm.shared import staged


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id in ``links`` (a, b); group_id is the smallest id it is connected to.

    Each round ties every id to the smallest id among its neighbours, first for
    the larger neighbours, then for the smaller ones, until each group is a star
    around its smallest id. Chains shrink by a constant factor a round. Minima are
    combined before the shuffle, and no list of neighbours is ever built.
    """
    edges, before = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large.union(edges.join(least, "a").select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = staged(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.col("b").alias("group_id")).union(edges.select("b", "b").distinct())
