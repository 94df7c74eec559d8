"""Validation and typing of the raw tables, with a quarantine for invalid rows.

Each raw row gets one ``reason`` value - NULL when it is valid, otherwise the
name of the first check it fails - computed once in a projection, and the
same expression routes the row to the clean table or to quarantine.  Valid
plus quarantined rows always equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_segments.functions.parsing import event_hour, transaction_day
from retail_segments.operators.actions import KNOWN_CODES

ACTION_REASONS = ("user_missing", "behavior_invalid", "time_invalid")
LINE_REASONS = ("date_invalid",)


def action_reason() -> Column:
    """First failed check of a behaviour-log row, in the order user, behaviour, time."""
    return (F.when(F.col("user_id").isNull(), F.lit("user_missing"))
            .when(~F.coalesce(F.col("behavior_type").isin(*KNOWN_CODES), F.lit(False)),
                  F.lit("behavior_invalid"))
            .when(event_hour("event_time").isNull(), F.lit("time_invalid")))


def typed_actions(valid: DataFrame) -> DataFrame:
    """Clean behaviour-log columns: codes kept as text, the hour parsed, the day derived."""
    ts = event_hour("event_time")
    return valid.select(
        "user_id", "item_id",
        F.col("behavior_type").alias("behavior"),
        F.col("user_geohash").alias("geohash"),
        F.col("item_category").alias("category"),
        ts.alias("event_ts"),
        F.to_date(ts).alias("event_day"),
        F.col("f1").alias("purchase_key"),
        "load_ts",
    )


def split_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined raw rows with ``reason``)."""
    with_reason = actions.withColumn("reason", action_reason())
    valid = typed_actions(with_reason.where(F.col("reason").isNull()))
    quarantine = with_reason.where(F.col("reason").isNotNull())
    return valid, quarantine


def line_reason() -> Column:
    """Why a sales line cannot be typed: only an unreadable date is a failure."""
    return F.when(transaction_day("transaction_date").isNull(), F.lit("date_invalid"))


def typed_lines(valid: DataFrame) -> DataFrame:
    """Typed sales lines: the parsed day and the exact amount; text unchanged."""
    return valid.select(
        "transaction_no",
        transaction_day("transaction_date").alias("transaction_day"),
        "product_no", "product_name", "quan", "item_price", "user_id", "country",
        (F.col("quan") * F.col("item_price")).alias("sales"),
    )


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid lines, quarantined raw lines with ``reason``)."""
    with_reason = lines.withColumn("reason", line_reason())
    return (typed_lines(with_reason.where(F.col("reason").isNull())),
            with_reason.where(F.col("reason").isNotNull()))
