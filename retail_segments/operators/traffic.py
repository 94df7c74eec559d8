"""Traffic metrics of the behaviour log: views, visitors, paying, click-through, bounce.

All functions take *usable* rows (see ``actions.usable_actions``).  Distinct
counts are exact.  Per-day metrics that need per-visitor facts are computed
from one visit-level aggregation - one row per (day, user) - so a single
shuffle on (day, user) feeds every daily figure; map-side partial
aggregation collapses a very active account before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.operators.actions import BUY, CLICK, FAVORITE
from retail_segments.operators.common import ratio


def _is(code: str):
    return F.coalesce(F.col("behavior_type") == F.lit(code), F.lit(False))


def visits(usable: DataFrame, shown: str = FAVORITE, clicked: str = CLICK,
           buy: str = BUY, bounce_code: str = CLICK) -> DataFrame:
    """One row per (day, user): row count and the per-visit facts the daily KPIs need."""
    return usable.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("behavior_type").isNotNull().cast("int")).alias("active"),
        F.max(_is(buy).cast("int")).alias("bought"),
        F.sum(_is(shown).cast("int")).alias("shown"),
        F.sum(_is(clicked).cast("int")).alias("clicked"),
        F.min(_is(bounce_code).cast("int")).alias("bounced"),
    )


def daily_page_views(usable: DataFrame) -> DataFrame:
    """pv per day: usable rows of any behaviour (null codes included)."""
    return usable.groupBy("day").agg(F.count(F.lit(1)).alias("pv"))


def daily_unique_visitors(usable: DataFrame) -> DataFrame:
    """uv per day: exact distinct users."""
    return (usable.select("day", "user_id").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("uv")))


def hourly_traffic(usable: DataFrame) -> DataFrame:
    """pv and uv per logged hour."""
    return (usable.groupBy(F.col("event_ts").alias("hour_ts"), "user_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("hour_ts").agg(F.sum("rows").alias("pv"), F.count(F.lit(1)).alias("uv")))


def hour_of_day_traffic(usable: DataFrame, buy: str = BUY) -> DataFrame:
    """Activity by hour of the day (0-23), pooled over all days.

    pv: rows logged in that hour of any day; uv: distinct users active in
    that hour on at least one day; buyers: distinct users who bought in it.
    One (hour, user) aggregation feeds all three, combined map-side first.
    """
    per_user = usable.groupBy(F.hour("event_ts").alias("hour"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(_is(buy).cast("int")).alias("bought"))
    return per_user.groupBy("hour").agg(
        F.sum("rows").alias("pv"), F.count(F.lit(1)).alias("uv"),
        F.sum("bought").cast("bigint").alias("buyers"))


def period_traffic(usable: DataFrame, start_day: _dt.date, end_day: _dt.date) -> DataFrame:
    """Total pv and uv over an inclusive day range (one row, zeros when empty)."""
    in_range = usable.where(F.col("day").between(F.lit(start_day), F.lit(end_day)))
    per_user = in_range.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_user.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
    ).select(F.lit(start_day).alias("start_day"), F.lit(end_day).alias("end_day"), "pv", "uv")


def user_behavior_counts(usable: DataFrame) -> DataFrame:
    """Rows with a non-null item per (day, user, behaviour code as stored)."""
    return (usable.where(F.col("behavior_type").isNotNull())
            .groupBy("day", "user_id", F.col("behavior_type").alias("behavior"))
            .agg(F.count("item_id").alias("n")))


def daily_paying_rate(usable: DataFrame, buy: str = BUY) -> DataFrame:
    """Distinct buyers over distinct users with a non-null behaviour, per day."""
    v = (usable.where(F.col("behavior_type").isNotNull())
         .groupBy("day", "user_id").agg(F.max(_is(buy).cast("int")).alias("bought")))
    return (v.groupBy("day")
            .agg(F.sum("bought").cast("bigint").alias("buyers"),
                 F.count(F.lit(1)).alias("active_users"))
            .withColumn("paying_rate", ratio(F.col("buyers"), F.col("active_users"))))


def daily_click_through_rate(usable: DataFrame, shown: str = FAVORITE,
                             clicked: str = CLICK) -> DataFrame:
    """Clicks per impression per day; impressions and clicks are caller-named codes."""
    return (usable.groupBy("day")
            .agg(F.count_if(F.col("behavior_type") == F.lit(shown)).alias("impressions"),
                 F.count_if(F.col("behavior_type") == F.lit(clicked)).alias("clicks"))
            .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions"))))


def daily_bounce_rate(usable: DataFrame, bounce_code: str = CLICK) -> DataFrame:
    """Share of visits (user-days) whose every row is a click."""
    v = usable.groupBy("day", "user_id").agg(F.min(_is(bounce_code).cast("int")).alias("bounced"))
    return (v.groupBy("day")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("bounced").cast("bigint").alias("bounces"))
            .withColumn("bounce_rate", ratio(F.col("bounces"), F.col("visits"))))


def daily_kpi_summary(usable: DataFrame, shown: str = FAVORITE, clicked: str = CLICK,
                      buy: str = BUY) -> DataFrame:
    """pv, uv, paying rate, click-through and bounce rate per day, from one visit aggregation."""
    v = visits(usable, shown=shown, clicked=clicked, buy=buy)
    return v.groupBy("day").agg(
        F.sum("rows").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        ratio(F.sum(F.col("bought") * F.col("active")), F.sum("active")).alias("paying_rate"),
        ratio(F.sum("clicked"), F.sum("shown")).alias("ctr"),
        ratio(F.sum("bounced"), F.count(F.lit(1))).alias("bounce_rate"),
    )


def approx_daily_unique_visitors(usable: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog++, relative sd ``rsd``)."""
    return usable.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("uv_estimate"))
