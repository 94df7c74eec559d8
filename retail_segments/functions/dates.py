"""Day arithmetic with the semantics the metrics are defined by."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(day: str | _dt.date) -> Column:
    """A DATE literal from 'yyyy-MM-dd' text or a ``datetime.date``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day)


def days_between(start_day: Column | str, end_day: Column | str | _dt.date) -> Column:
    """Whole calendar days from one DATE to another (end minus start), as int."""
    end = as_date_literal(end_day) if isinstance(end_day, _dt.date) else _col(end_day)
    return F.date_diff(end, _col(start_day)).cast("int")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time between two timestamps floored to whole days.

    22:00 to the next midnight is 0 days and two hours backwards is -1, which
    neither ``datediff`` (counts midnights) nor ``timestampdiff(DAY)``
    (truncates toward zero) gives.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
