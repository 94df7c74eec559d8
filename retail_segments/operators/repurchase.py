"""Repeat purchases and the days between purchases.

A *purchase* of an item by a buyer is a distinct order reference (``f1``)
among its buy rows; all buy rows without a reference together count as one
purchase.  Grouping by (user, item, reference) and then counting the groups
gives exactly that, because GROUP BY keeps the NULL reference as one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_segments.operators.common import ratio


def item_purchase_counts(buys: DataFrame, purchase_key: str = "f1") -> DataFrame:
    """Distinct purchases per (user_id, item_id)."""
    return (buys.select("user_id", "item_id", purchase_key).distinct()
            .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("purchases")))


def item_purchase_days(buys: DataFrame) -> DataFrame:
    """Distinct buying days per (user_id, item_id), as ``purchases``."""
    return (buys.select("user_id", "item_id", "day").distinct()
            .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("purchases")))


def repurchase_rate(pair_counts: DataFrame) -> DataFrame:
    """Share of purchases that repeat an item the buyer already bought, in percent."""
    return (pair_counts.agg(
                F.coalesce(F.sum(F.col("purchases") - 1), F.lit(0)).cast("bigint").alias("repeats"),
                F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"))
            .withColumn("rate_pct", F.lit(100.0) * ratio(F.col("repeats"), F.col("purchases"))))


def category_repurchase_rate(buys: DataFrame, purchase_key: str = "f1",
                             category: str = "item_category") -> DataFrame:
    """Per item category: repeats, purchases and the repurchase rate in percent.

    Purchases are counted per (category, user, item) exactly as for the
    overall rate; buy rows without a category are left out.  Both steps are
    aggregations with map-side combine, so a best-selling category is summed
    inside each task before its rows meet.
    """
    pairs = (buys.where(F.col(category).isNotNull())
             .select(category, "user_id", "item_id", purchase_key).distinct()
             .groupBy(category, "user_id", "item_id").agg(F.count(F.lit(1)).alias("purchases")))
    return (pairs.groupBy(F.col(category).alias("category")).agg(
                F.sum(F.col("purchases") - 1).cast("bigint").alias("repeats"),
                F.sum("purchases").cast("bigint").alias("purchases"))
            .withColumn("rate_pct", F.lit(100.0) * ratio(F.col("repeats"), F.col("purchases"))))


def repeat_purchase_pairs(pair_counts: DataFrame) -> DataFrame:
    """Pairs bought more than once with their number of repeat purchases."""
    return (pair_counts.where(F.col("purchases") >= 2)
            .select("user_id", "item_id", (F.col("purchases") - 1).alias("repeats")))


def repurchase_distribution(pairs: DataFrame) -> DataFrame:
    """Number of pairs per repeat count."""
    return pairs.groupBy("repeats").agg(F.count(F.lit(1)).alias("pairs"))


def purchase_days(buys: DataFrame) -> DataFrame:
    """Buy rows per (user_id, day)."""
    return buys.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))


def purchase_gaps(days: DataFrame) -> DataFrame:
    """Whole days between each buyer's consecutive purchase days (first day dropped).

    The window is partitioned by buyer; a buyer's partition holds one row per
    distinct purchase day, so it is bounded by the calendar, not by activity.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    return (days.select("user_id", "day", F.lag("day").over(w).alias("prev"))
            .where(F.col("prev").isNotNull())
            .select("user_id", "day", F.date_diff("day", "prev").cast("int").alias("gap_days")))


def purchase_gap_distribution(gaps: DataFrame) -> DataFrame:
    """How often each gap occurs, pooled over buyers."""
    return gaps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("n"))
