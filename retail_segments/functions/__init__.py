"""Column-level helpers shared by all operators."""

from retail_segments.functions.parsing import (
    event_hour,
    transaction_day,
    is_event_hour_text,
    is_transaction_date_text,
)
from retail_segments.functions.dates import days_between, elapsed_days
from retail_segments.functions.labels import (
    RF_SEGMENT_NAMES,
    TIER_NAMES,
    label_lookup,
    tier_name,
    percent_label,
)

__all__ = [
    "event_hour",
    "transaction_day",
    "is_event_hour_text",
    "is_transaction_date_text",
    "days_between",
    "elapsed_days",
    "RF_SEGMENT_NAMES",
    "TIER_NAMES",
    "label_lookup",
    "tier_name",
    "percent_label",
]
