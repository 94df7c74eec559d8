"""Buyer recency and frequency from the behaviour log, and median-split segments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.functions.dates import days_between
from retail_segments.functions.labels import RF_SEGMENT_NAMES, label_lookup
from retail_segments.operators.common import share_of_total
from retail_segments.operators.quantiles import median


def buyer_activity(buys: DataFrame, as_of: _dt.date) -> DataFrame:
    """One aggregation per buyer: last day, last hour, buy rows and recency."""
    agg = buys.groupBy("user_id").agg(
        F.max("day").alias("last_day"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
    )
    return agg.withColumn("recency", days_between("last_day", as_of))


def rf_features(activity: DataFrame) -> DataFrame:
    return activity.select("user_id", "recency", "frequency")


def rf_segments(features: DataFrame, names: dict | None = None,
                strict: bool = False) -> DataFrame:
    """Split buyers at the recency and frequency medians.

    r = '2' when recency <= its median, else '1'; f = '2' when frequency >
    its median, else '1'.  ``strict`` raises when a median equals the
    minimum (a degenerate split); by default the rule simply applies.
    """
    m_r = median(features, "recency")
    m_f = median(features, "frequency")
    if strict and m_r is not None:
        mins = features.agg(F.min("recency"), F.min("frequency")).first()
        if m_r == mins[0] or m_f == mins[1]:
            raise ValueError("a median equals the minimum; the split is degenerate")
    if m_r is None:
        m_r = m_f = 0.0
    r = F.when(F.col("recency") <= F.lit(m_r), F.lit("2")).otherwise(F.lit("1"))
    f = F.when(F.col("frequency") > F.lit(m_f), F.lit("2")).otherwise(F.lit("1"))
    return (features.select("user_id", "recency", "frequency", r.alias("r"), f.alias("f"))
            .withColumn("code", F.concat("r", "f"))
            .withColumn("segment", label_lookup("code", names or RF_SEGMENT_NAMES)))


def rf_segment_shares(segments: DataFrame) -> DataFrame:
    """Buyers and share of all buyers per observed code (at most four rows)."""
    counts = segments.groupBy("code", "segment").agg(F.count(F.lit(1)).alias("users"))
    return counts.select("code", "segment", "users", share_of_total("users").alias("share"))
