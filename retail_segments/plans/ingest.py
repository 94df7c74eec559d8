"""Ingestion, deduplication and source-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.operators.actions import usable_actions
from retail_segments.operators.dedup import dedup_redeliveries
from retail_segments.operators.quality import (action_quality_report as _action_quality,
                                               null_profile,
                                               retail_line_quality_report as _line_quality)
from retail_segments.sources.ingest import split_actions, split_lines
from retail_segments.sources.storage import work_dir, write_tables
from retail_segments.sources.tables import read_retail_lines, read_user_actions

CLEAN_ACTIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("category", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("purchase_key", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("event_day", T.DateType()),
])
CLEAN_ACTION_COLUMNS = ["user_id", "item_id", "behavior", "geohash", "category", "event_ts",
                        "event_day", "purchase_key", "load_ts"]


def read_clean_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned clean action table in its documented column order."""
    return (spark.read.schema(CLEAN_ACTIONS_SCHEMA).parquet(path).select(*CLEAN_ACTION_COLUMNS))


def ingest_user_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the action log into a day-partitioned clean table plus a quarantine.

    A writing task sorts its rows by day.  They are dealt by day first, and
    Spark splits a peak day and joins small ones, so files stay few and no
    task sorts more than one such part.  Returns the clean table as written.
    """
    out_dir = out_dir or work_dir(spark, "ingest_user_actions")
    valid, quarantine = split_actions(read_user_actions(spark, data_dir))
    paths = write_tables({"actions": valid.hint("rebalance", "event_day"), "quarantine": quarantine}, out_dir,
                         partition_by={"actions": ["event_day"]})
    return read_clean_actions(spark, paths["actions"])


def ingest_retail_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the sales lines (parsed day, exact amount); unreadable dates go to quarantine."""
    out_dir = out_dir or work_dir(spark, "ingest_retail_lines")
    valid, quarantine = split_lines(read_retail_lines(spark, data_dir))
    paths = write_tables({"lines": valid, "quarantine": quarantine}, out_dir)
    return spark.read.parquet(paths["lines"])


def dedup_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_redeliveries(read_user_actions(spark, data_dir))


def action_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(read_user_actions(spark, data_dir))


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _action_quality(read_user_actions(spark, data_dir))


def retail_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _line_quality(read_retail_lines(spark, data_dir))


def actions_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows sorted by event hour (a distributed range-partitioned sort).

    The columns after the hour split busy hours over several tasks.
    """
    usable = usable_actions(read_user_actions(spark, data_dir))
    return (usable.select("user_id", "item_id", "behavior_type", "event_ts", "load_ts")
            .orderBy("event_ts", "load_ts", "user_id", "item_id"))
