"""Usable rows of the behaviour log.

A row is *usable* for metrics when it names a user and its event time is a
real calendar hour written 'yyyy-MM-dd HH'.  Behaviour codes are compared as
exact text: ' 4' and '4 ' are not purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.functions.parsing import event_hour

BUY = "4"
CLICK = "1"
FAVORITE = "2"
CART = "3"
KNOWN_CODES = (CLICK, FAVORITE, CART, BUY)


def with_event_hour(actions: DataFrame) -> DataFrame:
    """Add ``event_ts`` (the parsed hour, NULL if invalid) and ``day`` (its date)."""
    return (actions
            .withColumn("event_ts", event_hour("event_time"))
            .withColumn("day", F.to_date("event_ts")))


def usable_actions(actions: DataFrame) -> DataFrame:
    """Rows with a user and a valid event hour, with ``event_ts`` and ``day`` added."""
    return (with_event_hour(actions.where(F.col("user_id").isNotNull()))
            .where(F.col("event_ts").isNotNull()))


def buy_actions(actions: DataFrame, buy_code: str = BUY) -> DataFrame:
    """Usable rows whose behaviour code is exactly the buy code."""
    return usable_actions(actions.where(F.col("behavior_type") == F.lit(buy_code)))
