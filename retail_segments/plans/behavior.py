"""Behaviour-log jobs: traffic, paying rate, funnels, repurchase and RF segments.

Buyers are scored as of 2020-12-19, the day after the last logged day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.operators import funnel as funnel_ops
from retail_segments.operators import recency as rf_ops
from retail_segments.operators import repurchase as rep_ops
from retail_segments.operators import traffic as traffic_ops
from retail_segments.operators.actions import BUY, buy_actions, usable_actions
from retail_segments.operators.common import materialize, ratio
from retail_segments.sources.storage import work_dir, write_tables
from retail_segments.sources.tables import read_behavior_codes, read_user_actions

ACTIONS_AS_OF = _dt.date(2020, 12, 19)
PERIOD_START = _dt.date(2020, 11, 18)
PERIOD_END = _dt.date(2020, 12, 18)
SHOWN_CODE = "2"
CLICKED_CODE = "1"


def _usable(spark, data_dir):
    return usable_actions(read_user_actions(spark, data_dir))


def _buys(spark, data_dir):
    return buy_actions(read_user_actions(spark, data_dir))


def _stages(spark, data_dir):
    return funnel_ops.funnel_stages(read_behavior_codes(spark, data_dir))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.daily_page_views(_usable(spark, data_dir))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.daily_unique_visitors(_usable(spark, data_dir))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.approx_daily_unique_visitors(_usable(spark, data_dir))


def user_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.user_behavior_counts(_usable(spark, data_dir))


def daily_paying_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.daily_paying_rate(_usable(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.hourly_traffic(_usable(spark, data_dir))


def hour_of_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors and buyers by hour of the day over the whole log."""
    return traffic_ops.hour_of_day_traffic(_usable(spark, data_dir))


def period_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.period_traffic(_usable(spark, data_dir), PERIOD_START, PERIOD_END)


def daily_click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.daily_click_through_rate(_usable(spark, data_dir), SHOWN_CODE, CLICKED_CODE)


def daily_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.daily_bounce_rate(_usable(spark, data_dir))


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_ops.daily_kpi_summary(_usable(spark, data_dir), SHOWN_CODE, CLICKED_CODE)


def item_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_ops.item_purchase_counts(_buys(spark, data_dir))


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_ops.repurchase_rate(rep_ops.item_purchase_counts(_buys(spark, data_dir)))


def category_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repurchase rate of each item category (purchases by order reference)."""
    return rep_ops.category_repurchase_rate(_buys(spark, data_dir))


def repurchase_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_ops.repurchase_rate(rep_ops.item_purchase_days(_buys(spark, data_dir)))


def repeat_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_ops.repeat_purchase_pairs(rep_ops.item_purchase_counts(_buys(spark, data_dir)))


def repurchase_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = rep_ops.repeat_purchase_pairs(rep_ops.item_purchase_counts(_buys(spark, data_dir)))
    return rep_ops.repurchase_distribution(pairs)


def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_ops.purchase_days(_buys(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_ops.purchase_gaps(rep_ops.purchase_days(_buys(spark, data_dir)))


def purchase_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = rep_ops.purchase_gaps(rep_ops.purchase_days(_buys(spark, data_dir)))
    return rep_ops.purchase_gap_distribution(gaps)


def behavior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_ops.behavior_totals(_usable(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_ops.conversion_funnel(_usable(spark, data_dir), _stages(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_ops.daily_funnel(_usable(spark, data_dir), _stages(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_ops.category_funnel(_usable(spark, data_dir))


def view_to_buy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from a visitor's first view of an item to their first purchase of it, per category."""
    return funnel_ops.view_to_buy_lag(_usable(spark, data_dir))


def cart_abandonment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, carted (user, item) pairs and those not bought within seven days."""
    return funnel_ops.cart_abandonment_by_day(_usable(spark, data_dir))


def buyer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf_ops.buyer_activity(_buys(spark, data_dir), ACTIONS_AS_OF).select(
        "user_id", "last_day", "recency")


def buyer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf_ops.buyer_activity(_buys(spark, data_dir), ACTIONS_AS_OF).select(
        "user_id", "frequency")


def last_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf_ops.buyer_activity(_buys(spark, data_dir), ACTIONS_AS_OF).select(
        "user_id", "last_ts")


def rf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf_ops.rf_features(rf_ops.buyer_activity(_buys(spark, data_dir), ACTIONS_AS_OF))


def _rf_segments(spark, data_dir):
    features = materialize(rf_ops.rf_features(
        rf_ops.buyer_activity(_buys(spark, data_dir), ACTIONS_AS_OF)))
    return rf_ops.rf_segments(features)


def rf_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rf_segments(spark, data_dir)


def rf_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf_ops.rf_segment_shares(_rf_segments(spark, data_dir))


def behavior_analytics_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The behaviour report: daily traffic and paying rate plus four side tables.

    Writes daily_traffic, repurchase_rate, purchase_gap_distribution,
    conversion_funnel and rf_segment_shares (overwriting) and returns the
    daily table as written.  Only the purchases and the row counts per (day,
    user, behaviour) are stored on the way; every table follows from these.
    """
    out_dir = out_dir or work_dir(spark, "behavior_report")
    log = {"buys": _buys(spark, data_dir).select("user_id", "item_id", "behavior_type", "f1", "event_ts", "day"),
           "counts": _usable(spark, data_dir).groupBy("day", "user_id", "behavior_type").agg(F.count(F.lit(1)).alias("rows"))}
    stored = write_tables(log, work_dir(spark, "behavior_log"))
    buys, counts = (spark.read.schema(log[name].schema).parquet(stored[name]) for name in ("buys", "counts"))
    code = F.col("behavior_type")
    visits = counts.groupBy("day", "user_id").agg(
        F.sum("rows").alias("rows"), F.max(code.isNotNull().cast("int")).alias("active"),
        F.max(F.coalesce(code == BUY, F.lit(False)).cast("int")).alias("bought"))
    daily = visits.groupBy("day").agg(
        F.sum("rows").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        ratio(F.sum("bought"), F.sum("active")).alias("paying_rate"))
    totals = counts.where(code.isNotNull()).groupBy(code.alias("behavior")).agg(F.sum("rows").alias("events"))
    activity = materialize(rf_ops.buyer_activity(buys, ACTIONS_AS_OF))
    tables = {
        "daily_traffic": daily,
        "repurchase_rate": rep_ops.repurchase_rate(rep_ops.item_purchase_counts(buys)),
        "purchase_gap_distribution": rep_ops.purchase_gap_distribution(
            rep_ops.purchase_gaps(rep_ops.purchase_days(buys))),
        "conversion_funnel": funnel_ops.stage_totals_frame(totals, _stages(spark, data_dir)),
        "rf_segment_shares": rf_ops.rf_segment_shares(
            rf_ops.rf_segments(rf_ops.rf_features(activity))),
    }
    paths = write_tables(tables, out_dir)
    return spark.read.parquet(paths["daily_traffic"])
