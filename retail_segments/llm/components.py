"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.llm.columns import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    graph never leaves the cluster; each round is stored in the shared folder,
    and only its size and checksum reach the session.
    """
    current, before = edges.select("a", "b").where("a <> b"), None
    while True:
        both = current.union(current.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = larger.where("u <> v").distinct()
        low = down.groupBy("u").agg(F.min("v").alias("m"))
        smaller = down.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
        current = store(smaller.union(low.toDF("a", "b")).distinct(), "components")
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b"), F.col("b")).distinct())
