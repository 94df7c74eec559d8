"""Source monitoring: null profiles and validity-check reports.

Each report is one aggregation over the table - one conditional count per
check - unpivoted to one row per check, so checking the whole table costs a
single scan with map-side partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.functions.parsing import event_hour, transaction_day
from retail_segments.operators.actions import KNOWN_CODES
from retail_segments.operators.common import ratio
from retail_segments.operators.sales import clean_line_condition


def _report(df: DataFrame, checks: list[tuple[str, object]], name_col: str, count_col: str,
            ratio_col: str) -> DataFrame:
    aggs = [F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)]
    row = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    parts = [F.struct(F.lit(name).alias(name_col), F.col(f"_c{i}").alias(count_col),
                      ratio(F.col(f"_c{i}"), F.col("_total")).alias(ratio_col))
             for i, (name, _) in enumerate(checks)]
    return row.select(F.inline(F.array(*parts)))


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls and null share of every column (empty text is not null)."""
    checks = [(c, F.col(c).isNull()) for c in df.columns]
    return _report(df, checks, "column_name", "nulls", "null_ratio")


def action_quality_report(actions: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Rows failing each validity check of the behaviour log (checks are independent)."""
    ts = event_hour("event_time")
    bt = F.col("behavior_type")
    checks = [
        ("user_missing", F.col("user_id").isNull()),
        ("behavior_missing", bt.isNull()),
        ("behavior_unknown", bt.isNotNull() & ~bt.isin(*KNOWN_CODES)),
        ("time_missing", F.col("event_time").isNull()),
        ("time_invalid", F.col("event_time").isNotNull() & ts.isNull()),
        ("late_arrival", ts.isNotNull()
         & (F.col("load_ts") > ts + F.make_dt_interval(F.lit(0), F.lit(late_after_hours)))),
    ]
    return _report(actions, checks, "check_name", "rows", "share")


def retail_line_quality_report(lines: DataFrame) -> DataFrame:
    """Lines matching each cleaning rule, and the lines kept."""
    checks = [
        ("null_column", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in lines.columns])),
        ("quantity_not_positive", F.col("quan") <= 0),
        ("price_not_positive", F.col("item_price") <= 0),
        ("date_invalid", F.col("transaction_date").isNotNull()
         & transaction_day("transaction_date").isNull()),
        ("kept", clean_line_condition()),
    ]
    return _report(lines, checks, "rule", "lines", "share")
