"""Code-to-name vocabularies and small label helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recency/frequency segment names by two-character code (recency label first).
RF_SEGMENT_NAMES = {"22": "valuable", "12": "retain", "21": "develop", "11": "win_back"}

# Value tier names by RFM level 1..8.
TIER_NAMES = {
    1: "potential",
    2: "general_value",
    3: "key_develop",
    4: "general_develop",
    5: "key_retain",
    6: "general_retain",
    7: "key_win_back",
    8: "high_value",
}


def label_lookup(col: Column | str, mapping: dict) -> Column:
    """Dictionary lookup as a CASE chain; an unknown or null key gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for key, name in mapping.items():
        out = (F.when(c == F.lit(key), F.lit(name)) if out is None
               else out.when(c == F.lit(key), F.lit(name)))
    return out if out is not None else F.lit(None).cast("string")


def tier_name(level: Column | str, names: dict | None = None) -> Column:
    """Tier name of a level; a null level stays null."""
    return label_lookup(level, names or TIER_NAMES)


def percent_label(ratio: Column | str) -> Column:
    """Ratio as percentage text with two decimals, exact halves up, e.g. 0.12345 -> '12.35%'; null stays null."""
    c = F.col(ratio) if isinstance(ratio, str) else ratio
    return _percent_text(F.round(c.cast("decimal(38,18)") * 10_000, 0))


def percent_of(part: Column, whole: Column) -> Column:
    """``part`` of ``whole``, both whole numbers, as percentage text with two decimals, exact halves up; null for none of 0."""
    part, whole = part.cast("decimal(20,0)"), whole.cast("decimal(20,0)")
    twice = F.when(whole != 0, part * 20_000 + whole)
    return _percent_text((twice - F.try_mod(twice, whole * 2)) / F.nullif(whole * 2, F.lit(0)))


def _percent_text(hundredths: Column) -> Column:
    return F.concat((hundredths.cast("decimal(38,0)") / 100).cast("decimal(38,2)").cast("string"), F.lit("%"))
