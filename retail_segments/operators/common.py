"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it as Parquet in the shared folder, and read it back.

    This cuts the lineage: later jobs (edge computation, k-means rounds,
    metrics) reread a compact columnar table - with column pruning, filter
    pushdown and real size statistics for adaptive planning - instead of
    recomputing the plan, and the table survives the loss of any executor.
    Unlike an RDD checkpoint, the plan is computed exactly once.
    """
    from retail_segments.sources.storage import work_dir
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (never an ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_of_total(count_col: str) -> Column:
    """count / sum(count) over the whole (small, already aggregated) frame."""
    from pyspark.sql import Window
    return ratio(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def by_size(counts: DataFrame, count: str, *keys: str) -> DataFrame:
    """A count table with its largest count first, ties by ``keys``."""
    return counts.orderBy(F.desc(count), *keys)


def broadcast_if_few(stored: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``stored``, a written table of narrow rows, marked for broadcast if it has at most ``rows``.

    Beyond that the join shuffles both sides and adaptive execution splits hot keys.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored


def spread(df: DataFrame, rows: int, *keys: str, per_task: int = 500_000) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` to tasks of about ``per_task`` rows.

    Adaptive execution sizes tasks by compressed bytes, which says little about
    the memory of a sort or of rows that multiply; a fixed number is kept.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // per_task + 1), *keys)
