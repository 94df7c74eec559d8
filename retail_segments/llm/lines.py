"""Line de-duplication over a whole corpus by overlapping windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm.columns import bind, column, read_documents, unused

#: Consecutive lines hashed together.
WINDOW = 3


def line_windows(text: Column, window: int = WINDOW) -> Column:
    """Array of (pos, h1, h2), one per run of ``window`` lines that holds a word.

    Marks stand before the first and after the last line, half a window of
    each, so that a text of any length has a run; ``pos`` is negative for runs
    that begin with a mark.  Two independent hashes (96 bits together) stand
    for the lines.
    """
    marks = window // 2

    def windows(lines: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(lines) - window), lambda i: bind(
            F.slice(lines, i + 1, window), lambda run: F.when(
                F.array_join(run, "").rlike(r"[^\x20\x09-\x0D]"),
                F.struct((i - marks).alias("pos"), F.xxhash64(run).alias("h1"), F.hash(run).alias("h2")))))
        return F.array_compact(runs)

    # No line holds a line break, so no line equals a mark.
    return bind(F.concat(F.array_repeat(F.lit("\n"), marks), F.split(text, "\n", -1), F.array_repeat(F.lit("\n\n"), marks)), windows)


def drop_lines(text: Column, starts: Column, window: int) -> Column:
    """(text, n_removed): ``text`` without the lines covered by windows that begin at ``starts``."""
    covered = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (window - 1))))
    return bind(F.split(text, "\n", -1), lambda lines: bind(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered), lambda left: F.struct(
            F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"),
            (F.size(lines) - F.size(left)).cast("long").alias("n_removed"))))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages removed from the text, and ``n_removed_lines``.

    A passage is a run of ``window`` consecutive lines; the start and the end
    of a text count as lines of their own, so a short text is a passage too.
    Its first occurrence
    (smallest id, then text hash, then position) stays; the lines of every
    later occurrence go, the covered positions of overlapping windows being
    merged.  A copy of an earlier document thus ends up empty.

    A single line that repeats between other neighbours stays, as do runs
    without a word and null texts.  Rows equal in id and text are one document and share its
    result; null ids come first in the order.  An empty table gives an empty
    result, and a column named ``n_removed_lines`` is replaced.
    """
    key, starts, left = unused(docs, "text_key", "starts", "left")
    text = column(text_col)
    windows = docs.select(column(id_col).alias("id"), F.xxhash64(text).alias("key"),
                          F.explode(line_windows(text, window)).alias("w")).select("id", "key", "w.*")
    first = (windows.groupBy("h1", "h2").agg(F.min(F.struct("id", "key", "pos")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = (windows.join(first, ["h1", "h2"]).where(~F.struct("id", "key", "pos").eqNullSafe(F.col("first")))
             .groupBy("id", "key").agg(F.collect_set("pos").alias(starts)).withColumnRenamed("id", "id_of_" + starts)
             .withColumnRenamed("key", "key_of_" + starts))
    keyed = docs.withColumn(key, F.xxhash64(text))
    joined = keyed.join(later, keyed[key].eqNullSafe(later["key_of_" + starts])
                        & column(id_col).eqNullSafe(later["id_of_" + starts]), "left")
    others = [column(c) for c in docs.columns if c not in (text_col, "n_removed_lines")]
    cut = joined.withColumn(left, F.when(F.col(starts).isNotNull(), drop_lines(text, F.col(starts), window)))
    return cut.select(*others, F.when(F.col(starts).isNull(), text).otherwise(F.col(left)["text"]).alias(text_col),
                      F.coalesce(F.col(left)["n_removed"], F.lit(0)).alias("n_removed_lines"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that repeat earlier three-line passages removed."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_removed_lines", "text")
