"""Keyed upsert of a result table kept as numbered snapshots.

Without a transactional table format, a merge is expressed with DataFrame
operators - old rows whose key is absent from the update (a left anti-join)
plus every update row - and written as a new numbered snapshot folder.
Readers take the newest snapshot that carries Spark's ``_SUCCESS`` commit
marker, so a crash mid-write never exposes a half-written table, and the
input snapshot is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_segments.sources import hadoop_fs

_PREFIX = "snapshot="


def upsert_by_key(old: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key is not in ``updates``, plus all ``updates``.

    Both sides are shuffled on the key once; an update row replaces the old
    row with the same key, and old rows with other keys are kept unchanged.
    """
    if old is None:
        return updates
    kept = old.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates)


def _committed(spark: SparkSession, target: str) -> list[int]:
    out = []
    for name in hadoop_fs.list_dirs(spark, target):
        if name.startswith(_PREFIX) and hadoop_fs.exists(spark, f"{target}/{name}/_SUCCESS"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_latest(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest committed snapshot of ``target``, or None when there is none."""
    versions = _committed(spark, target)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{target}/{_PREFIX}{versions[-1]:08d}")


def commit_version(target: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next snapshot of ``target``, in one folder per value of ``partition_by``; returns its folder."""
    spark = df.sparkSession
    versions = _committed(spark, target)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{target}/{_PREFIX}{nxt:08d}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path
