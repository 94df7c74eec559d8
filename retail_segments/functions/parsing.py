"""Strict parsing of the text timestamps the source systems deliver.

Both logs carry their times as text.  Parsing is strict on purpose: a value
that does not follow the documented layout, or that names a day or hour that
does not exist, becomes NULL instead of being repaired, so that downstream
metrics never silently move rows between days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event hours are written 'yyyy-MM-dd HH' exactly: no padding changes, no
# surrounding space.  \A and \z anchor the whole text (a Java '$' would also
# accept a trailing newline).
EVENT_HOUR_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}\z"

# Transaction days are written year/month/day with a four-digit year and a
# one- or two-digit month and day.
TRANSACTION_DATE_PATTERN = r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_event_hour_text(text: Column | str) -> Column:
    """True when the text has the exact 'yyyy-MM-dd HH' layout (not yet range-checked)."""
    return _col(text).rlike(EVENT_HOUR_PATTERN)


def event_hour(text: Column | str) -> Column:
    """'yyyy-MM-dd HH' text to a zone-less timestamp of that hour, or NULL.

    NULL for null text, any other layout, and hours that do not exist on the
    calendar ('2020-11-31 07', '2020-11-30 24').
    """
    t = _col(text)
    return F.when(
        is_event_hour_text(t),
        F.try_make_timestamp_ntz(
            F.substring(t, 1, 4).cast("int"),
            F.substring(t, 6, 2).cast("int"),
            F.substring(t, 9, 2).cast("int"),
            F.substring(t, 12, 2).cast("int"),
            F.lit(0),
            F.lit(0),
        ),
    )


def is_transaction_date_text(text: Column | str) -> Column:
    """True when the text has the year/month/day layout (not yet range-checked)."""
    return _col(text).rlike(TRANSACTION_DATE_PATTERN)


def transaction_day(text: Column | str) -> Column:
    """'yyyy/M/d' text (zero padding optional) to a date, or NULL.

    NULL for null text, other orders ('09/12/2020') and impossible days ('2020/2/30').
    """
    t = _col(text)
    return F.when(is_transaction_date_text(t), F.try_to_date(t, "yyyy/M/d"))
