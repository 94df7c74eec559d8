"""Behaviour totals and stage funnels.

The funnel compares event counts, not user paths, so a stage may exceed 100%
of clicks.  Stages come from the behaviour-code lookup (one row per
behaviour the shop logs, read once on the driver); the fact rows
are counted in a single aggregation with one conditional count per stage and
then unpivoted, so no join touches the large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_segments.operators.actions import BUY, CART, CLICK, FAVORITE
from retail_segments.functions.dates import elapsed_days
from retail_segments.operators.common import ratio


def funnel_stages(codes: DataFrame) -> list[tuple[str, str, int]]:
    """(code, name, step) of each stage, ordered by step."""
    rows = codes.select("behavior_type", "behavior_name", "funnel_order").collect()
    return sorted(((r[0], r[1], r[2]) for r in rows), key=lambda s: (s[2], s[0]))


def behavior_totals(usable: DataFrame) -> DataFrame:
    """Usable rows per behaviour code exactly as stored (null codes ignored)."""
    return (usable.where(F.col("behavior_type").isNotNull())
            .groupBy(F.col("behavior_type").alias("behavior"))
            .agg(F.count(F.lit(1)).alias("events")))


def _stage_counts(stages):
    return [F.count_if(F.col("behavior_type") == F.lit(code)).alias(f"_s{i}")
            for i, (code, _, _) in enumerate(stages)]


def _unpivot(df: DataFrame, stages, click_code: str, keys: list[str]) -> DataFrame:
    click_idx = [i for i, s in enumerate(stages) if s[0] == click_code]
    clicks = F.col(f"_s{click_idx[0]}") if click_idx else F.lit(None).cast("bigint")
    parts = [F.struct(F.lit(step).cast("int").alias("step"), F.lit(name).alias("stage"),
                      F.col(f"_s{i}").alias("events"),
                      (F.lit(100.0) * ratio(F.col(f"_s{i}"), clicks)).alias("rate_pct"))
             for i, (_, name, step) in enumerate(stages)]
    return df.select(*keys, F.inline(F.array(*parts)))


def conversion_funnel(usable: DataFrame, stages, click_code: str = CLICK) -> DataFrame:
    """Events per stage and each stage as a percentage of click events."""
    return _unpivot(usable.agg(*_stage_counts(stages)), stages, click_code, [])


def daily_funnel(usable: DataFrame, stages, click_code: str = CLICK) -> DataFrame:
    """The stage funnel per day: one row per (day, stage) for every day with a usable row."""
    per_day = usable.groupBy("day").agg(*_stage_counts(stages))
    return _unpivot(per_day, stages, click_code, ["day"])


def category_funnel(usable: DataFrame) -> DataFrame:
    """Clicks, favourites, carts and buys per item category, with buys per 100 clicks."""
    c = F.col("behavior_type")
    return (usable.where(F.col("item_category").isNotNull())
            .groupBy("item_category")
            .agg(F.count_if(c == F.lit(CLICK)).alias("clicks"),
                 F.count_if(c == F.lit(FAVORITE)).alias("favorites"),
                 F.count_if(c == F.lit(CART)).alias("carts"),
                 F.count_if(c == F.lit(BUY)).alias("buys"))
            .withColumn("buy_rate_pct", F.lit(100.0) * ratio(F.col("buys"), F.col("clicks"))))


def stage_totals_frame(totals: DataFrame, stages, click_code: str = CLICK) -> DataFrame:
    """Stage funnel from precomputed (behavior, events) totals - a small frame."""
    row = totals.agg(*[F.coalesce(F.sum(F.when(F.col("behavior") == F.lit(code), F.col("events"))),
                                  F.lit(0)).cast("bigint").alias(f"_s{i}")
                       for i, (code, _, _) in enumerate(stages)])
    return _unpivot(row, stages, click_code, [])


def view_to_buy_lag(usable: DataFrame, view_code: str = CLICK, buy_code: str = BUY) -> DataFrame:
    """Per item category, how many whole days visitors take from first view to first purchase.

    A pair is a (user, item) with a view and a purchase at or after the first
    view; its lag is the time to the first such purchase, floored to whole
    days.  Events are first reduced to one row per (user, item, hour).  The
    category is that of the item's rows that carry one (the smallest if they
    differ); items without any are left out.
    Columns: item_category, lag_days, pairs.
    """
    behaviour = F.col("behavior_type")
    items = usable.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("item_category").alias("item_category"))
    hours = (usable
             .where(F.col("item_id").isNotNull() & behaviour.isin(view_code, buy_code))
             .groupBy("user_id", "item_id", "event_ts")
             .agg(F.max(behaviour == view_code).alias("viewed"), F.max(behaviour == buy_code).alias("bought")))
    so_far = (Window.partitionBy("user_id", "item_id").orderBy("event_ts")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lags = (hours
            .withColumn("first_view", F.min(F.when(F.col("viewed"), F.col("event_ts"))).over(so_far))
            .where(F.col("bought") & F.col("first_view").isNotNull())
            .groupBy("user_id", "item_id")
            .agg(F.min("first_view").alias("first_view"), F.min("event_ts").alias("next_buy")))
    return (lags.join(items.where(F.col("item_category").isNotNull()), "item_id")
            .groupBy("item_category", elapsed_days("first_view", "next_buy").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def cart_abandonment_by_day(usable: DataFrame, within_days: int = 7,
                            cart_code: str = CART, buy_code: str = BUY) -> DataFrame:
    """Per day, items put in a cart and not bought by the same user within ``within_days``.

    A carted pair is a (user, item) with a cart event that day; it is
    abandoned when the user's next purchase of the item at or after the
    day's first cart hour is missing or ``within_days`` or more days later.

    Events are first reduced to one row per (user, item, hour), which bounds a
    (user, item) group by the hours in the log; the next purchase then comes
    from a window running backwards in time (a growing frame, linear per
    group) rather than a join of carts with purchases.
    Columns: day, carted_pairs, abandoned_pairs, abandonment_rate.
    """
    behaviour = F.col("behavior_type")
    hours = (usable
             .where(F.col("item_id").isNotNull() & behaviour.isin(cart_code, buy_code))
             .groupBy("user_id", "item_id", "event_ts")
             .agg(F.max((behaviour == cart_code).cast("int")).alias("carted"),
                  F.max((behaviour == buy_code).cast("int")).alias("bought")))
    later = (Window.partitionBy("user_id", "item_id").orderBy(F.desc("event_ts"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carts = (hours
             .withColumn("next_buy", F.min(F.when(F.col("bought") == 1, F.col("event_ts"))).over(later))
             .where(F.col("carted") == 1)
             .groupBy("user_id", "item_id", F.to_date("event_ts").alias("day"))
             .agg(F.min("event_ts").alias("first_cart"), F.min("next_buy").alias("next_buy")))
    abandoned = (F.col("next_buy").isNull()
                 | (elapsed_days("first_cart", "next_buy") >= within_days)).cast("int")
    return (carts
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("carted_pairs"),
                 F.sum(abandoned).cast("bigint").alias("abandoned_pairs"))
            .withColumn("abandonment_rate", ratio(F.col("abandoned_pairs"), F.col("carted_pairs"))))
