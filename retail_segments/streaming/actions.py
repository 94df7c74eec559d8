"""Streaming ingestion of the behaviour log and live traffic aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.operators.actions import BUY, CART, usable_actions
from retail_segments.operators.common import ratio, spread
from retail_segments.sources.ingest import split_actions
from retail_segments.streaming.batches import (compact_partials, read_landing, read_merged_partials,
                                               read_partials, run_available, write_batch)

CLEAN_COLUMNS = ["user_id", "item_id", "behavior", "geohash", "category", "event_ts",
                 "event_day", "purchase_key", "load_ts"]


# ------------------------------------------------------------- ingestion

def ingest_batch_handler(table_dir: str):
    """foreachBatch handler: valid rows to ``table_dir/actions`` (by event day), the rest to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid, quarantine = split_actions(batch)
            write_batch(valid, f"{table_dir}/actions", batch_id, partition_by=("event_day",))
            write_batch(quarantine, f"{table_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()
    return handle


def ingest_action_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None):
    """Ingest everything that has landed since the last run; late rows are kept."""
    stream = read_landing(spark, landing_dir, "user_actions", max_files_per_trigger)
    return run_available(stream, ingest_batch_handler(table_dir), checkpoint)


def read_clean_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table built so far, in its documented column order."""
    schema = T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
        T.StructField("behavior", T.StringType()), T.StructField("geohash", T.StringType()),
        T.StructField("category", T.LongType()), T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("purchase_key", T.LongType()), T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("event_day", T.DateType()), T.StructField("batch_id", T.LongType())])
    df = read_partials(spark, f"{table_dir}/actions", schema)
    if df is None:
        return spark.createDataFrame([], schema).select(*CLEAN_COLUMNS)
    return df.select(*CLEAN_COLUMNS)


# -------------------------------------------------------- live aggregates

VISIT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("user_id", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("active", T.IntegerType()),
    T.StructField("bought", T.IntegerType()), T.StructField("batch_id", T.LongType())])

STAGE_SCHEMA = T.StructType([
    T.StructField("behavior", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def visit_partials_handler(state_dir: str, buy: str = BUY):
    """Per batch: usable rows per (day, user), and whether the user was active / bought."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        v = (usable_actions(batch).groupBy("day", "user_id")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.max(F.col("behavior_type").isNotNull().cast("int")).alias("active"),
                  F.max(F.coalesce(F.col("behavior_type") == F.lit(buy), F.lit(False)).cast("int"))
                  .alias("bought")))
        write_batch(v, f"{state_dir}/visits", batch_id)
    return handle


def stage_partials_handler(state_dir: str):
    """Per batch: usable rows per behaviour code."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = (usable_actions(batch).where(F.col("behavior_type").isNotNull())
                  .groupBy(F.col("behavior_type").alias("behavior"))
                  .agg(F.count(F.lit(1)).alias("events")))
        write_batch(totals, f"{state_dir}/stages", batch_id)
    return handle


def _visit_merges():
    return [F.sum("rows").alias("rows"), F.max("active").alias("active"), F.max("bought").alias("bought")]


def _stage_merges():
    return [F.sum("events").alias("events")]


def compact_state(spark: SparkSession, state_dir: str) -> None:
    """Fold the visit and stage partials of every micro-batch so far into snapshots.

    Run it from time to time beside a long-lived stream: later reads merge
    the snapshot and the newer batches instead of every small batch file.
    """
    compact_partials(spark, f"{state_dir}/visits", VISIT_SCHEMA, ["day", "user_id"], _visit_merges())
    compact_partials(spark, f"{state_dir}/stages", STAGE_SCHEMA, ["behavior"], _stage_merges())


def _visits(spark: SparkSession, state_dir: str) -> DataFrame:
    v = read_merged_partials(spark, f"{state_dir}/visits", VISIT_SCHEMA)
    if v is None:
        v = spark.createDataFrame([], VISIT_SCHEMA)
    return v.groupBy("day", "user_id").agg(*_visit_merges())


def current_daily_traffic(spark: SparkSession, state_dir: str) -> DataFrame:
    """pv and exact uv per day over every batch so far (a user counts once per day)."""
    return (_visits(spark, state_dir).groupBy("day")
            .agg(F.sum("rows").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")))


def current_paying_rate(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct buyers over distinct active users per day, over every batch so far."""
    active = _visits(spark, state_dir).where(F.col("active") == 1)
    return (active.groupBy("day")
            .agg(F.sum("bought").cast("bigint").alias("buyers"),
                 F.count(F.lit(1)).alias("active_users"))
            .withColumn("paying_rate", ratio(F.col("buyers"), F.col("active_users"))))


def current_stage_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """(behavior, events) over every batch so far."""
    s = read_merged_partials(spark, f"{state_dir}/stages", STAGE_SCHEMA)
    if s is None:
        s = spark.createDataFrame([], STAGE_SCHEMA)
    return s.groupBy("behavior").agg(F.sum("events").cast("bigint").alias("events"))


def track_actions(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                  handler_factory, max_files_per_trigger: int | None = None):
    """Fold everything that has landed since the last run into the partials of ``state_dir``."""
    stream = read_landing(spark, landing_dir, "user_actions", max_files_per_trigger)
    return run_available(stream, handler_factory(state_dir), checkpoint)


# ------------------------------------------------------------ open carts

CART_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("carted_at", T.TimestampNTZType()), T.StructField("bought_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType())])


def _cart_merges():
    return [F.max("carted_at").alias("carted_at"), F.max("bought_at").alias("bought_at")]


def cart_partials_handler(state_dir: str, cart: str = CART, buy: str = BUY):
    """Per batch: the latest cart and the latest purchase hour of every (user, item) that has either.

    Both are maxima, so batches merge in any order and a late purchase still
    closes its cart.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        code, hour = F.col("behavior_type"), F.col("event_ts")
        latest = (usable_actions(batch.where(code.isin(cart, buy))).groupBy("user_id", "item_id")
                  .agg(F.max(F.when(code == cart, hour)).alias("carted_at"), F.max(F.when(code == buy, hour)).alias("bought_at")))
        write_batch(latest, f"{state_dir}/carts", batch_id)
    return handle


def compact_carts(spark: SparkSession, state_dir: str) -> None:
    """Fold the cart partials of every micro-batch so far into a snapshot."""
    compact_partials(spark, f"{state_dir}/carts", CART_SCHEMA, ["user_id", "item_id"], _cart_merges())


def current_open_carts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(user_id, item_id, carted_at) of carted items without a purchase at or after the latest cart, over every batch so far."""
    partials = read_merged_partials(spark, f"{state_dir}/carts", CART_SCHEMA)
    if partials is None:
        partials = spark.createDataFrame([], CART_SCHEMA)
    latest = partials.groupBy("user_id", "item_id").agg(*_cart_merges())
    is_open = F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))
    return latest.where(F.col("carted_at").isNotNull() & is_open).select("user_id", "item_id", "carted_at")


# -------------------------------------------------------- trending items

SIGHT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])
SIGHT_KEYS = ["user_id", "item_id", "event_ts"]


def sight_partials_handler(state_dir: str):
    """Per batch: the distinct (user, item, hour) of its usable rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(usable_actions(batch).select(*SIGHT_KEYS).distinct(), f"{state_dir}/sights", batch_id)
    return handle


def compact_sights(spark: SparkSession, state_dir: str) -> None:
    """Fold the sights of every micro-batch so far into a snapshot."""
    compact_partials(spark, f"{state_dir}/sights", SIGHT_SCHEMA, SIGHT_KEYS, [F.lit(0).alias("merged")])


def current_trending_items(spark: SparkSession, state_dir: str, hours: int = 24, most: int = 10) -> DataFrame:
    """(hour_ts, rank, item_id, shoppers): per hour, the items that most users turned to in the ``hours`` up to it.

    A user counts for an item from each sight on for ``hours`` hours, or until
    the next sight.  Entering and leaving users are summed per (item, hour);
    the running sum holds until the item's next change.
    """
    partials = read_merged_partials(spark, f"{state_dir}/sights", SIGHT_SCHEMA)
    if partials is None:
        partials = spark.createDataFrame([], SIGHT_SCHEMA)
    span = F.make_dt_interval(hours=F.lit(hours))
    n_sights = partials.count()
    of_user = Window.partitionBy("user_id", "item_id").orderBy("event_ts")
    seen = spread(partials.select(*SIGHT_KEYS), n_sights, "user_id", "item_id").distinct().select(
        "item_id", "event_ts", F.lag("event_ts").over(of_user).alias("before"), F.lead("event_ts").over(of_user).alias("after"))
    enters = F.col("before").isNull() | (F.col("before") + span < F.col("event_ts"))
    leaves = F.col("after").isNull() | (F.col("event_ts") + span < F.col("after"))
    changes = seen.select("item_id", F.inline(F.array(
        F.struct(F.col("event_ts").alias("hour_ts"), enters.cast("int").alias("change")),
        F.struct((F.col("event_ts") + span).alias("hour_ts"), (-leaves.cast("int")).alias("change"))))).groupBy("item_id", "hour_ts").agg(
        F.sum("change").alias("change"))
    of_item = Window.partitionBy("item_id").orderBy("hour_ts")
    # An item's level is repeated for every hour that it holds, so a task gets few changes.
    changes = spread(changes, n_sights, "item_id", per_task=100_000)
    levels = changes.select("item_id", "hour_ts", F.sum("change").over(of_item.rowsBetween(Window.unboundedPreceding, 0)).alias("shoppers"),
                            F.lead("hour_ts").over(of_item).alias("until")).where("shoppers > 0")
    hourly = levels.select("item_id", "shoppers", F.explode(F.sequence(
        "hour_ts", F.col("until") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    order = Window.partitionBy("hour_ts").orderBy(F.desc("shoppers"), "item_id")
    return (hourly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("hour_ts", "rank", "item_id", "shoppers"))
