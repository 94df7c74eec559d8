"""Removal of re-delivered copies from the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_redeliveries(actions: DataFrame, arrival_col: str = "load_ts") -> DataFrame:
    """One row per group of rows equal in every column but the arrival time.

    Keeps the earliest arrival.  GROUP BY treats NULLs as equal and compares
    text exactly, which is the copy rule; partial aggregation before the
    shuffle collapses copies inside each input split first.  Idempotent.
    """
    keys = [c for c in actions.columns if c != arrival_col]
    return (actions.groupBy(*keys).agg(F.min(arrival_col).alias(arrival_col))
            .select(*actions.columns))
