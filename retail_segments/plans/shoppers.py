"""Shopper jobs over the behaviour log: visits, steps, audience, places, crawlers and purchase scores."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.operators import propensity
from retail_segments.operators import visits as visit_ops
from retail_segments.operators.actions import usable_actions
from retail_segments.operators.common import materialize
from retail_segments.sources.storage import work_dir, write_tables
from retail_segments.sources.tables import read_user_actions

#: First day of the week whose buyers are predicted; everything is learned from earlier days.
PREDICTED_FROM = _dt.date(2020, 12, 12)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_actions(read_user_actions(spark, data_dir))


def shopper_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log grouped into visits: runs of consecutive active hours."""
    return visit_ops.shopper_visits(_usable(spark, data_dir))


def steps_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an item is bought after clicking, favouriting or carting it, or any mix of these."""
    return visit_ops.steps_before_purchase(_usable(spark, data_dir))


def arrival_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours late actions reach the log."""
    return visit_ops.arrival_delays(_usable(spark, data_dir))


def weekly_audience_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, shoppers active within a week, and those won, won back and lost."""
    return visit_ops.weekly_audience(_usable(spark, data_dir))


def traffic_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and buyers per geohash area at five zoom levels."""
    return visit_ops.traffic_by_area(_usable(spark, data_dir))


def crawler_removal_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log without accounts active in 72 consecutive hours; their rows are written to ``crawler_actions``.

    The accounts are few next to the log, so they are written once and Spark
    broadcasts them if they are small enough.
    """
    out_dir = out_dir or work_dir(spark, "crawler_removal")
    actions = read_user_actions(spark, data_dir)
    found = materialize(visit_ops.crawlers(actions), "crawlers")
    write_tables({"crawler_actions": actions.join(found, "user_id", "left_semi").select(*actions.columns)}, out_dir)
    return actions.join(found, "user_id", "left_anti").select(*actions.columns)


def purchase_prediction_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every shopper seen before 2020-12-12 with the predicted probability of a purchase in the week from then, and the outcome.

    The scores are written before the outcome is read, so no later row can reach them.
    """
    out_dir = out_dir or work_dir(spark, "purchase_prediction")
    usable = _usable(spark, data_dir)
    paths = write_tables({"scores": propensity.purchase_scores(usable, PREDICTED_FROM)}, out_dir)
    bought = propensity.buyers_between(usable, PREDICTED_FROM, PREDICTED_FROM + _dt.timedelta(days=6))
    return (spark.read.parquet(paths["scores"]).join(bought, "user_id", "left")
            .select("user_id", "score", F.coalesce("bought", F.lit(0)).alias("bought")))
