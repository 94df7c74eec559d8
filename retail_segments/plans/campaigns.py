"""Jobs that put value tiers to use: campaign lists, tier history, back-test and ranked count tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_segments.functions.labels import percent_of
from retail_segments.operators import forecast as forecast_ops
from retail_segments.operators import history as history_ops
from retail_segments.operators import rfm as rfm_ops
from retail_segments.operators import sales as sales_ops
from retail_segments.operators.common import materialize, ratio
from retail_segments.operators.merge import commit_version, read_latest
from retail_segments.plans import behavior, customers
from retail_segments.sources.storage import work_dir, write_tables
from retail_segments.sources.tables import read_products, read_retail_lines

#: Days on which customers are tiered for their history.
RUN_DAYS = (*(_dt.date(2020, month, 1) for month in range(1, 13)), _dt.date(2020, 12, 10))
#: Day of the back-tested tiering, and the last day of the business that followed.
TESTED_ON, TESTED_UNTIL = _dt.date(2020, 9, 10), _dt.date(2020, 12, 9)


def campaign_list_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every customer with value tier, favourite category and usual basket, written in one folder per tier.

    Each run writes a new snapshot below ``target`` and readers take the
    latest complete one, so a rerun replaces the list without a moment
    in which it is missing.
    """
    target = target or work_dir(spark, "campaign_list")
    lines = read_retail_lines(spark, data_dir)
    tiers = customers.rfm_tiers(spark, data_dir).select("user_id", "level", "tier", "monetary")
    listed = (tiers.join(sales_ops.customer_baskets(lines), "user_id")
              .join(sales_ops.top_categories(lines, read_products(spark, data_dir)), "user_id", "left")
              .withColumn("avg_basket", ratio(F.col("monetary"), F.col("transactions")))
              .select("user_id", "level", "tier", "monetary", "transactions", "avg_basket", "last_day", "top_category"))
    commit_version(target, listed, partition_by=("tier",))
    return read_latest(spark, target, listed.schema).select(*listed.columns)


def tier_history_job(spark: SparkSession, data_dir: str, target: str | None = None, days=RUN_DAYS) -> DataFrame:
    """Periods in which each customer held a value tier, after a tiering on each of ``days``.

    Every run continues the table that the one before it left below
    ``target``; running a day again gives the same table.
    """
    target = target or work_dir(spark, "tier_history")
    clean = materialize(sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir)).select("user_id", "transaction_day", "sales"), "tier_lines")
    history = read_latest(spark, target)
    for day in days:
        features = materialize(sales_ops.customer_features(clean.where(F.col("transaction_day") < F.lit(day)), day), "tier_features")
        history = history_ops.apply_run(history, rfm_ops.rfm_tiers(rfm_ops.rfm_scores(features)), day)
        commit_version(target, history)
        history = read_latest(spark, target, history.schema)
    return history


def tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers of each tier of 2020-09-10 bought in the three months from then."""
    tiers = customers.rfm_tiers_before(spark, data_dir, TESTED_ON).select("user_id", "level", "tier")
    later = (sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
             .where(F.col("transaction_day").between(F.lit(TESTED_ON), F.lit(TESTED_UNTIL)))
             .groupBy("user_id").agg(F.sum("sales").alias("spend")))
    spend = F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)")
    return (tiers.join(later, "user_id", "left").groupBy("level", "tier")
            .agg(F.count(F.lit(1)).alias("users"), F.count("spend").alias("returned"), spend.alias("later_spend"))
            .select("level", "tier", "users", "returned", ratio(F.col("returned"), F.col("users")).alias("return_rate"), "later_spend",
                    ratio(F.col("later_spend"), F.col("users")).alias("spend_per_user")))


def count_tables_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier, repurchase and purchase-gap counts in order of size, each with its share as percentage text.

    Tiers run from the smallest to the largest, the other two from the largest
    to the smallest; equal counts are in order of level or number.
    """
    tiers = customers.tier_counts(spark, data_dir).select(
        F.lit("tier").alias("count_table"), F.col("tier").alias("value"), F.col("users").alias("n"), F.col("users").alias("place"), F.col("level").cast("long").alias("tie"))
    others = [counts.select(F.lit(name).alias("count_table"), F.col(value).cast("string").alias("value"), F.col(n).alias("n"), (-F.col(n)).alias("place"),
                            F.col(value).cast("long").alias("tie"))
              for name, counts, value, n in (("repeats", behavior.repurchase_distribution(spark, data_dir), "repeats", "pairs"),
                                             ("gap_days", behavior.purchase_gap_distribution(spark, data_dir), "gap_days", "n"))]
    table = Window.partitionBy("count_table")
    return tiers.union(others[0]).union(others[1]).select(
        "count_table", F.row_number().over(table.orderBy("place", "tie")).alias("position"), "value", "n",
        percent_of(F.col("n"), F.sum("n").over(table)).alias("share"))


def customer_value_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each earlier customer is expected to spend in the three months from 2020-09-10, and what they spent.

    The forecasts are written before the outcome is read, so no later line can reach them.
    """
    out_dir = out_dir or work_dir(spark, "value_forecast")
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    horizon = (TESTED_UNTIL - TESTED_ON).days + 1
    paths = write_tables({"forecasts": forecast_ops.spend_forecast(clean, TESTED_ON, horizon)}, out_dir)
    return (spark.read.parquet(paths["forecasts"])
            .join(forecast_ops.spend_between(clean, TESTED_ON, TESTED_UNTIL), "user_id", "left")
            .select("user_id", "forecast", F.coalesce("spent", F.lit(0)).cast("decimal(38,2)").alias("spent")))
