"""The history of a label per customer, kept as periods from run to run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["user_id", "valid_from", "valid_to", "level", "tier"]


def before_run(history: DataFrame, day: _dt.date) -> DataFrame:
    """``history`` as it was before any run of ``day`` or later: what these opened goes, what they closed is open."""
    reopened = F.when(F.col("valid_to") < F.lit(day), F.col("valid_to"))
    return history.where(F.col("valid_from") < F.lit(day)).withColumn("valid_to", reopened)


def apply_run(history: DataFrame | None, tiers: DataFrame, day: _dt.date) -> DataFrame:
    """``history`` after a run of ``day`` found every customer at a level of ``tiers``.

    Customers at another level than before have their period closed and a new
    one opened; new customers get their first; the rest, and customers absent
    from the run, stay as they are.  Repeating a run changes nothing.
    """
    found = tiers.select("user_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "level", "tier")
    if history is None:
        return found
    known = before_run(history, day)
    now = tiers.select("user_id", F.col("level").alias("now"))
    ends = F.col("valid_to").isNull() & (F.col("now") != F.col("level"))
    kept = known.join(now, "user_id", "left").withColumn("valid_to", F.when(ends, F.lit(day)).otherwise(F.col("valid_to")))
    unchanged = known.where("valid_to is null").select("user_id", "level")
    return kept.select(*COLUMNS).unionByName(found.join(unchanged, ["user_id", "level"], "left_anti").select(*COLUMNS))
