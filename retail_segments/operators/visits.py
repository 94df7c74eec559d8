"""What shoppers do over time: visits, steps to a purchase, the weekly audience, crawlers and places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_segments.operators.actions import BUY, CART, CLICK, FAVORITE, KNOWN_CODES, usable_actions
from retail_segments.operators.common import ratio, spread


def hour_number(ts: Column | str) -> Column:
    """Whole hours from the start of 1970 to a zone-less time, the same in every session time zone."""
    return F.floor(F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)).cast("long")


def _runs(hours: DataFrame, *keys: str) -> DataFrame:
    """``hours`` (keys, event_ts; distinct) with ``run``: equal for consecutive hours of one key.

    An hour minus its rank among the key's hours stays the same as long as no
    hour is missing.  A key has at most one row per hour of the calendar.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("event_ts"))
    return hours.withColumn("run", hour_number("event_ts") - nth)


def shopper_visits(usable: DataFrame) -> DataFrame:
    """One row per visit: the longest run of consecutive hours in which a shopper was active.

    Rows are first reduced to one per (user, hour, item), so a crawler's rows
    are summed inside each task.
    """
    items = usable.groupBy("user_id", "event_ts", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("behavior_type") == BUY, F.lit(False))).alias("bought"))
    hours = _runs(items.select("user_id", "event_ts").distinct(), "user_id")
    return (items.join(hours, ["user_id", "event_ts"])
            .groupBy("user_id", "run", "item_id")
            .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.sum("n").alias("n"), F.max("bought").alias("bought"))
            .groupBy("user_id", "run")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("actions"),
                 F.count(F.lit(1)).alias("items"), F.max("bought").alias("bought")).drop("run"))


def crawlers(actions: DataFrame, hours: int = 72) -> DataFrame:
    """(user_id) of accounts active in each of ``hours`` or more consecutive clock hours.

    ``actions`` is a stored table, whose rows are counted first.
    """
    active = spread(usable_actions(actions).select("user_id", "event_ts").distinct(), actions.count(), "user_id")
    return (_runs(active, "user_id").groupBy("user_id", "run").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= hours).select("user_id").distinct())


def steps_before_purchase(usable: DataFrame) -> DataFrame:
    """Pairs and bought pairs per combination of steps taken by the hour of the first purchase.

    One aggregation per (user, item) finds the first hour of each step; the
    purchase itself is never joined back to the log.
    """
    code = F.col("behavior_type")
    firsts = {name: F.min(F.when(code == step, F.col("event_ts"))).alias(name)
              for name, step in (("click", CLICK), ("favorite", FAVORITE), ("cart", CART), ("buy", BUY))}
    pairs = usable.where(code.isin(*KNOWN_CODES)).groupBy("user_id", "item_id").agg(*firsts.values())

    def taken(step: str) -> Column:
        return F.coalesce(F.col(step) <= F.coalesce("buy", step), F.lit(False))

    return (pairs.groupBy(taken("click").alias("clicked"), taken("favorite").alias("favorited"), taken("cart").alias("carted"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.count("buy").alias("bought"))
            .withColumn("buy_rate", ratio(F.col("bought"), F.col("pairs"))))


def arrival_delays(usable: DataFrame) -> DataFrame:
    """Actions per whole hours from their event hour to their arrival, and the share that had arrived by then.

    The running share is taken over the aggregated table, one row per delay.
    """
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("load_ts")) / 3_600_000_000).cast("long")
    counts = usable.groupBy(delay.alias("delay_hours")).agg(F.count(F.lit(1)).alias("actions"))
    through = Window.orderBy("delay_hours").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("arrived_share", ratio(F.sum("actions").over(through), F.sum("actions").over(Window.partitionBy())))


def weekly_audience(usable: DataFrame) -> DataFrame:
    """Shoppers active within seven days, and those won, won back and lost, for every day of the log.

    Each day on which a user is seen opens seven active days unless the next
    one comes first.  So a user enters the audience on a day without one in
    the seven before, and leaves seven days after a day without one in the
    seven following; the active audience is the running sum of both.
    """
    days = usable.select("user_id", "day").distinct()
    by_user = Window.partitionBy("user_id").orderBy("day")
    seen = days.withColumn("before", F.lag("day").over(by_user)).withColumn("after", F.lead("day").over(by_user))
    won, back = F.col("before").isNull(), F.date_diff("day", "before") > 7
    leaves = F.col("after").isNull() | (F.date_diff("after", "day") > 7)
    changes = seen.select("day", F.inline(F.array(
        F.struct(F.lit(0).alias("shift"), won.cast("int").alias("won"), F.coalesce(back, F.lit(False)).cast("int").alias("won_back"), F.lit(0).alias("lost")),
        F.struct(F.lit(7).alias("shift"), F.lit(0).alias("won"), F.lit(0).alias("won_back"), leaves.cast("int").alias("lost")))))
    counts = changes.groupBy(F.date_add("day", F.col("shift")).alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("won", "won_back", "lost")])
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    daily = calendar.join(counts, "day", "left").fillna(0)
    through = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return daily.select("day", F.sum(F.col("won") + F.col("won_back") - F.col("lost")).over(through).alias("active"), "won", "won_back", "lost")


def traffic_by_area(usable: DataFrame, zooms: int = 5) -> DataFrame:
    """Page views, visitors and buyers per geohash area at zoom levels 1 to ``zooms``; 0 for rows without a place.

    Rows are summed per (user, finest area) before they are repeated per zoom.
    """
    cell = F.lower("user_geohash")
    located = F.coalesce(F.col("user_geohash").rlike(rf"\A[0-9b-hjkmnp-zB-HJKMNP-Z]{{{zooms},}}\z"), F.lit(False))
    fine = usable.groupBy("user_id", F.when(located, F.substring(cell, 1, zooms)).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("behavior_type") == BUY, F.lit(False)).cast("int")).alias("bought"))
    zoom = F.when(F.col("cell").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.lit(zooms)))
    areas = fine.select("user_id", "n", "bought", "cell", F.explode(zoom).alias("zoom")).withColumn("area", F.expr("substring(cell, 1, zoom)"))
    users = areas.groupBy("zoom", "area", "user_id").agg(F.sum("n").alias("n"), F.max("bought").alias("bought"))
    return users.groupBy("zoom", "area").agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"), F.sum("bought").alias("buyers"))
