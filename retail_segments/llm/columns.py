"""Column helpers shared by the text operators.

The word patterns follow Java's regular expressions and mean the same in
Python's ``re``.  Row keys identify a document by its id and its text, so a
table with repeated or null ids still joins back row by row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.sources.storage import work_dir

#: Runs of anything but spaces, tabs and line breaks.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of lower-case letters, digits and non-ASCII characters.
LETTER_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Slots of the filters that are broadcast ahead of a join.
SLOTS = 1 << 21

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words_of(text: Column, pattern: str = SPACED_WORD) -> Column:
    """Array of the words of ``text``; empty for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def column(name: str) -> Column:
    """The column called ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def add_fields(df: DataFrame, fields: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields of a struct as columns, replacing columns of the same names.

    A generator evaluates the struct once per row; filters on its fields are
    not pushed below it, so an expensive struct is never computed twice.
    """
    rest = [column(c) for c in df.columns if c.lower() not in {n.lower() for n in names}]
    return df.select(*rest, F.inline(F.array(fields)))


def unused(df: DataFrame, *stems: str) -> list[str]:
    """Column names starting with ``stems`` that ``df`` does not have."""
    taken, out = {c.lower() for c in df.columns}, []
    for stem in stems:
        name = stem
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def maybe_wanted(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` without most of those whose key is not wanted, before an exact join moves them.

    Keys share SLOTS slots, so what is broadcast never exceeds that many numbers.
    """
    slots = wanted.select(F.pmod(F.xxhash64(wanted_key), F.lit(SLOTS)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(F.xxhash64(rows[key]), F.lit(SLOTS)) == slots["slot"], "left_semi")


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
