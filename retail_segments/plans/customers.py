"""Customer value jobs over the sales lines.

Customers are scored as of 2020-12-10, the day after the last sales day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.functions.labels import percent_label
from retail_segments.operators import rfm as rfm_ops
from retail_segments.operators import sales as sales_ops
from retail_segments.operators.common import by_size, materialize
from retail_segments.operators.merge import upsert_by_key, read_latest, commit_version
from retail_segments.sources.storage import work_dir, write_tables
from retail_segments.sources.tables import read_products, read_retail_lines

SALES_AS_OF = _dt.date(2020, 12, 10)


def _features(spark: SparkSession, data_dir: str, as_of=SALES_AS_OF, before=None) -> DataFrame:
    """Per-customer features, materialised once (several jobs reread them).

    Every clean line counts, or only those of days earlier than ``before``.
    """
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    if before is not None:
        clean = clean.where(F.col("transaction_day") < F.lit(before))
    return materialize(sales_ops.customer_features(clean, as_of))


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))


def unmatched_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_ops.unmatched_product_lines(read_retail_lines(spark, data_dir),
                                             read_products(spark, data_dir))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.customer_features(clean, SALES_AS_OF).select("user_id", "recency")


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.customer_features(clean, SALES_AS_OF).select("user_id", "frequency")


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.customer_features(clean, SALES_AS_OF).select("user_id", "monetary")


def customer_average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.customer_features(clean, SALES_AS_OF).select("user_id", "avg_spend")


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.rfm_features(sales_ops.customer_features(clean, SALES_AS_OF))


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    return rfm_ops.edges_frame(spark, rfm_ops.quintile_edges(features))


def approx_rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    return rfm_ops.approx_quintile_edges(features)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_ops.rfm_scores(_features(spark, data_dir))


def rfm_level_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = rfm_ops.rfm_scores(_features(spark, data_dir))
    return rfm_ops.level_edges_frame(spark, rfm_ops.level_edges(scores))


def _tiers(spark: SparkSession, data_dir: str, as_of=SALES_AS_OF, before=None) -> DataFrame:
    return rfm_ops.rfm_tiers(rfm_ops.rfm_scores(_features(spark, data_dir, as_of, before)))


def rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiers(spark, data_dir)


def rfm_tiers_before(spark: SparkSession, data_dir: str, day: _dt.date) -> DataFrame:
    """Tiers as they were on ``day``: from the clean lines before it, with edges of their own."""
    return _tiers(spark, data_dir, day, before=day)


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_ops.tier_counts(_tiers(spark, data_dir))


def tier_counts_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per value tier, the largest tier first, with its share as percentage text."""
    return by_size(tier_counts(spark, data_dir), "users", "level").select(
        "level", "tier", "users", percent_label("share").alias("share"))


def top_customers_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_ops.top_customers_by_level(_tiers(spark, data_dir), 100)


def lapsed_customers(spark: SparkSession, data_dir: str, inactive_days: int = 90) -> DataFrame:
    """Customers with no clean purchase in the last ``inactive_days`` days, with their tier.

    A win-back list: recency is measured to the scoring day, so 90 means no
    clean line since 2020-09-11.
    """
    return rfm_ops.lapsed_customers(_tiers(spark, data_dir), inactive_days)


def country_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country and value tier, with the share of the country's customers.

    A customer belongs to the country on most of their clean lines; country
    text is compared without surrounding spaces or letter case.
    """
    countries = sales_ops.customer_countries(read_retail_lines(spark, data_dir))
    tiers = _tiers(spark, data_dir).select("user_id", "level", "tier")
    return rfm_ops.tier_counts_by(tiers.join(countries, "user_id"), "country")


def product_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product code: buyers, buyers in more than one transaction, and their share."""
    return sales_ops.product_repurchase_rate(read_retail_lines(spark, data_dir))


def buyer_retention_by_first_week(spark: SparkSession, data_dir: str,
                                  within_days: int = 30) -> DataFrame:
    """Weekly cohorts of first-time buyers and the share who buy again within ``within_days``."""
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.buyer_retention_by_first_week(clean, within_days)


def cohort_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase month, active buyers and exact spend in each later month."""
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.cohort_monthly_spend(clean)


def tier_migration(spark: SparkSession, data_dir: str,
                   earlier: _dt.date = _dt.date(2020, 6, 10)) -> DataFrame:
    """How customers moved between value tiers from ``earlier`` to the scoring day.

    Each day is tiered on its own: the clean lines before that day, recency
    counted to it, and quintile and octile edges recomputed from its
    customers.  Customers first seen after ``earlier`` have a NULL earlier tier.
    """
    return rfm_ops.tier_migration(_tiers(spark, data_dir, earlier, before=earlier),
                                  _tiers(spark, data_dir, before=SALES_AS_OF))


def rfm_tiering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, score and tier every customer; write customers and tier counts.

    Both tables are overwritten, so a rerun leaves the same two tables.
    Returns the scored customer table as written, which the counts are taken from.
    """
    out_dir = out_dir or work_dir(spark, "rfm_tiering")
    paths = write_tables({"customers": _tiers(spark, data_dir)}, out_dir)
    customers = spark.read.parquet(paths["customers"])
    write_tables({"tier_counts": rfm_ops.tier_counts(customers)}, out_dir)
    return customers


def upsert_customer_tiers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge this run's tiers into a persistent table keyed by user_id.

    A customer in the run gets the run's row; a customer absent from the run
    keeps its old row, so a rerun leaves the table as it is.
    """
    target = target or work_dir(spark, "customer_tiers")
    run = materialize(_tiers(spark, data_dir))
    commit_version(target, upsert_by_key(read_latest(spark, target, run.schema), run, ["user_id"]))
    return read_latest(spark, target, run.schema)
