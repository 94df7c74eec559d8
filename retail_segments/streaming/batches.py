"""Idempotent per-batch writes and the runner for restartable streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_segments.sources import hadoop_fs
from retail_segments.sources.schemas import SCHEMAS


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of new Parquet files of ``table`` arriving in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, path: str, batch_id: int | str, partition_by=()) -> None:
    """Write one micro-batch's rows below ``path``, replacing that batch's earlier output.

    Rows carry ``batch_id`` as the last partition column and the write uses
    dynamic partition overwrite, so only this batch's partitions are replaced.
    """
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def run_available(stream: DataFrame, handler, checkpoint: str,
                  wait: bool = True) -> StreamingQuery:
    """Process everything that has arrived (in as many batches as the source allows), then stop.

    A later call with the same checkpoint resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_partials(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All committed per-batch partials below ``path`` (None before the first batch)."""
    if not hadoop_fs.exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# ---------------------------------------------------------- compaction

def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Last batch id folded into a complete snapshot of the partials below ``path``."""
    root = _snapshot_root(path)
    done = [int(name[len("through="):]) for name in hadoop_fs.list_dirs(spark, root)
            if name.startswith("through=") and hadoop_fs.exists(spark, f"{root}/{name}/_SUCCESS")]
    return max(done) if done else None


def read_merged_partials(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The latest snapshot plus the partials of every later batch (None before the first batch).

    Snapshot rows carry the last batch id they cover, so merging this union
    by the partials' own max/sum rule gives the same result as merging every
    partial, while the read touches one compact table and the recent batches
    only (``batch_id`` is a partition column, so older batches are pruned).
    """
    through = latest_snapshot(spark, path)
    partials = read_partials(spark, path, schema)
    if through is None:
        return partials
    snapshot = spark.read.schema(schema).parquet(f"{_snapshot_root(path)}/through={through}")
    if partials is None:
        return snapshot
    return snapshot.unionByName(partials.where(F.col("batch_id") > F.lit(through)))


def compact_partials(spark: SparkSession, path: str, schema, keys: list[str],
                     merges: list, before: int | None = None) -> int | None:
    """Fold every batch's partials below ``path`` into one snapshot; returns its last batch id.

    Batch ids are numbers; those from ``before`` on are left out.  The snapshot is a new
    folder ``<path>_snapshots/through=<id>``, complete once Spark's success
    marker is written; readers ignore incomplete ones, and nothing is
    deleted, so a compaction that stops half-way leaves the state readable.
    A batch folder exists only once its write committed, and a micro-batch
    rerun after a failure rewrites identical rows, so the snapshot never
    disagrees with the partials it covers.
    """
    ids = [int(name[len("batch_id="):]) for name in hadoop_fs.list_dirs(spark, path)
           if name.startswith("batch_id=")]
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return None
    through = max(ids)
    if latest_snapshot(spark, path) == through:
        return through
    rows = read_merged_partials(spark, path, schema).where(F.col("batch_id") <= F.lit(through))
    merged = (rows.groupBy(*keys).agg(*merges)
              .withColumn("batch_id", F.lit(through).cast(schema["batch_id"].dataType)))
    merged.select(*schema.fieldNames()).write.mode("overwrite").parquet(
        f"{_snapshot_root(path)}/through={through}")
    return through
