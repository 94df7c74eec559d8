"""Per-customer features kept current as sales lines arrive.

Two ways in: a Structured Streaming job over a landing folder, and an
explicit batch refresh for lines delivered as named batches.  Both store
per-batch partial aggregates per customer - latest clean day, clean lines,
exact amount total - which merge by max/sum into the features, and which
``compact_features`` folds into a snapshot from time to time.
"""

from __future__ import annotations

import datetime as _dt
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.functions.dates import days_between
from retail_segments.operators.sales import clean_sales_lines
from retail_segments.sources import hadoop_fs
from retail_segments.streaming.batches import (compact_partials, read_landing, read_merged_partials,
                                               run_available, write_batch)

PARTIAL_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("last_day", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("amount", T.DecimalType(38, 2)),
    T.StructField("batch_id", T.LongType())])


def customer_partials(lines: DataFrame) -> DataFrame:
    """Per customer of the given lines: latest clean day, clean lines, exact amount."""
    return (clean_sales_lines(lines).groupBy("user_id")
            .agg(F.max("transaction_day").alias("last_day"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("sales").cast("decimal(38,2)").alias("amount")))


def _merges():
    return [F.max("last_day").alias("last_day"), F.sum("lines").alias("lines"),
            F.sum("amount").cast("decimal(38,2)").alias("amount")]


def compact_features(spark: SparkSession, state_dir: str, before: int | None = None) -> None:
    """Fold the partials of every batch so far (below number ``before``) into a snapshot."""
    compact_partials(spark, f"{state_dir}/customers", PARTIAL_SCHEMA, ["user_id"], _merges(), before)


def merged_features(spark: SparkSession, state_dir: str, as_of: _dt.date,
                    before: int | None = None) -> DataFrame:
    """Merge the partials (of batches below number ``before``, when given) into per-customer features."""
    p = read_merged_partials(spark, f"{state_dir}/customers", PARTIAL_SCHEMA)
    if p is None:
        p = spark.createDataFrame([], PARTIAL_SCHEMA)
    if before is not None:
        p = p.where(F.col("batch_id") < F.lit(before))
    merged = p.groupBy("user_id").agg(*_merges()).withColumnsRenamed({"lines": "frequency", "amount": "total"})
    return merged.select(
        "user_id", days_between("last_day", as_of).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("total").cast("decimal(38,2)").alias("monetary"),
        (F.col("total").cast("double") / F.col("frequency")).alias("avg_spend"))


# ---------------------------------------------------- streaming variant

def customer_stream_handler(state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(customer_partials(batch), f"{state_dir}/customers", batch_id)
    return handle


def track_sales(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None):
    """Fold every sales-line file landed since the last run into the customer partials."""
    stream = read_landing(spark, landing_dir, "retail_lines", max_files_per_trigger)
    return run_available(stream, customer_stream_handler(state_dir), checkpoint)


# ------------------------------------------------------ explicit batches

def committed_batches(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of the batches that are fully in the state; their partials are numbered from 0."""
    return {unquote(name.removeprefix("batch="))
            for name in hadoop_fs.dirs_holding(spark, f"{state_dir}/commits", "_COMMITTED")}


def refresh_with_batch(spark: SparkSession, state_dir: str, batch_name: str, lines: DataFrame) -> bool:
    """Add one named batch of sales lines to the state, once.

    The batch's partials are written under the next free number, then a
    marker that holds its name.  A batch with a marker is skipped, so
    rerunning after a stop never counts it twice; what a batch interrupted
    before its marker has left is not read, and the next batch replaces it.
    One batch is added at a time.  Returns True when it was applied now.
    """
    marker = f"{state_dir}/commits/batch={quote(batch_name, safe='')}/_COMMITTED"
    if hadoop_fs.exists(spark, marker):
        return False
    number = len(committed_batches(spark, state_dir))
    # The batch's own folder is written as a whole: a batch without a clean line replaces leftovers too.
    customer_partials(lines).write.mode("overwrite").parquet(f"{state_dir}/customers/batch_id={number}")
    hadoop_fs.write_text(spark, marker, batch_name)
    return True


def compact_rfm_state(spark: SparkSession, state_dir: str) -> None:
    """Fold the committed batches into a snapshot, which later reads start from."""
    compact_features(spark, state_dir, before=len(committed_batches(spark, state_dir)))


def rfm_state(spark: SparkSession, state_dir: str, as_of: _dt.date) -> DataFrame:
    """Current recency, frequency and monetary of every customer, over committed batches only."""
    features = merged_features(spark, state_dir, as_of, len(committed_batches(spark, state_dir)))
    return features.select("user_id", "recency", "frequency", "monetary")
