"""Mixing sources to target shares by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight; within
a source the smallest keys come first until the word budget is spent.  A
source whose target exceeds its size is repeated whole before the rest is
selected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_segments.llm.columns import SPACED_WORD, bind, column, read_documents, store, unused

#: Documents per key range, about; sources are cut into ranges for their running sums.
IN_RANGE = 2000
#: Most key ranges, as a square: they are looked up in two steps of this many.
WIDEST = 64
#: Sources up to which their plan is broadcast.
FEW_SOURCES = 100_000
#: Most times a source may be repeated.
MOST_EPOCHS = 2.0


def text_size(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters and spaces, squared; 0.1 for null and empty texts."""
    plain = F.try_divide(F.length(F.regexp_replace(text, r"[\x21-\x40\x5B-\x60\x7B-\x7F]+", "")), F.length(text))
    return F.greatest(F.lit(0.1), F.coalesce(plain * plain, F.lit(0.1)))


def source_targets(sources: DataFrame, total_share: float, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` (source, size, weight) with ``target``, the words to take from each.

    ``total_share`` of all words is shared by weight; no target exceeds
    ``most_epochs`` times its source, and the excess goes to the others by
    weight.  Sources are capped in order of size / weight, so one pass over
    the table of sources finds the level at which the rest is shared.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), "source")
    through, every = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    summed = (sources.withColumn("capped", F.sum("size").over(through)).withColumn("spent", F.sum("weight").over(through))
              .withColumn("total", F.sum("size").over(every)).withColumn("weights", F.sum("weight").over(every)))
    left_words = total_share * F.col("total") - most_epochs * (F.col("capped") - F.col("size"))
    left_weight = F.col("weights") - F.col("spent") + F.col("weight")
    level = left_words / left_weight
    fits = F.when(level * F.col("weight") <= most_epochs * F.col("size"), level)
    return (summed.withColumn("level", F.first(fits, ignorenulls=True).over(order.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least(most_epochs * F.col("size"), F.coalesce(
                F.col("level") * F.col("weight"), most_epochs * F.col("size"))).cast("double"))
            .select("source", "size", "weight", "target"))


def draw_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              seed: int = 0, quality: Column | None = None) -> DataFrame:
    """(id, text_key, source, size, key, n_rows) per document, stored in the shared folder.

    ``size`` is its words, 0 for a null text; ``key`` is exponential with the
    quality weight as rate and derives from ``seed``, id and text, so reruns
    agree.  Rows equal in id, text and source are one document of ``n_rows``.
    """
    text = column(text_col)
    draw = (F.pmod(F.xxhash64(F.lit(seed), column(id_col), text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rate = prose_weight(text) if quality is None else quality
    rows = docs.select(column(id_col).alias("id"), F.xxhash64(text).alias("text_key"), column(source_col).alias("source"),
                       text_size(text).alias("size"), (-F.log(draw) / rate).alias("key"))
    return store(rows.groupBy(*rows.columns).agg(F.count("*").alias("n_rows")), "mixing-keys")


def key_range(drawn: DataFrame) -> Column:
    """Number of the key range of a row of ``drawn``; ranges hold about equally many rows.

    Their limits, at most WIDEST squared numbers, are all that reaches the session.
    """
    n = drawn.count()
    steps = min(WIDEST, max(8, math.ceil(math.sqrt(n / IN_RANGE))))
    shares = [i / steps ** 2 for i in range(1, steps ** 2)]
    limits = drawn.agg(F.percentile_approx("key", shares, 10 * steps ** 2)).first()[0] or []
    limits = F.array(*[F.lit(float(x)) for x in limits]).cast("array<double>")

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda e: e < F.col("key")))

    firsts = F.transform(F.sequence(F.lit(1), F.lit(steps - 1)), lambda i: F.get(limits, i * steps - 1))
    return bind(below(firsts), lambda i: i * steps + below(F.slice(limits, i * steps + 1, steps - 1)))


def plan_mix(drawn: DataFrame, weights: DataFrame, total_share: float = 1.5) -> DataFrame:
    """``drawn`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``weights`` has one row (source, weight) per source; sources without one
    are left out of the mix with null targets and 0 copies.  A source's
    complete epochs come first; what is left of its target goes to the
    smallest keys, and the last document is taken if that brings the sum
    nearer to the target.
    """
    drawn = drawn.withColumn("words", F.col("size") * F.col("n_rows"))
    sources = drawn.groupBy("source").agg(F.sum("words").alias("size"))
    sizes = sources.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")))
    plan = store(source_targets(sizes.select("source", "size", "weight"), total_share).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target"), "mixing-targets")
    plan = F.broadcast(plan) if plan.count() <= FEW_SOURCES else plan
    # The running sum of a source is that of its key ranges plus the one inside a range,
    # so no task sorts a whole source.
    ranged = store(drawn.withColumn("range", key_range(drawn)), "mixing-ranges")
    before = Window.partitionBy("of").orderBy("of_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(F.col("source").alias("of"), F.col("range").alias("of_range")).agg(F.sum("words").alias("sum"))
               .select("of", "of_range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source", "range").orderBy("key", "id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("through", F.sum("words").over(within))
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range"))).drop("of", "of_range")
              .join(plan, F.col("source").eqNullSafe(F.col("of")), "left"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    middle = F.col("offset") + F.col("through") - F.col("words") / 2
    return placed.select("id", "text_key", "source", "size", "key", "n_rows", "source_size", "target", F.coalesce(
        epochs + F.when(middle < left, 1).otherwise(0), F.lit(0)).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 0,
                quality: Column | None = None) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan takes it, columns unchanged.

    See ``draw_keys`` and ``plan_mix`` for sizes, order and sources without a
    weight.  Null sources are one source; an empty table gives an empty mix.
    """
    plan = plan_mix(draw_keys(docs, id_col, text_col, source_col, seed, quality), weights, total_share)
    taken = plan.where("copies > 0").select(F.struct("id", "text_key", "source").alias("of"), "copies")
    key, = unused(docs, "mix_key")
    keyed = docs.withColumn(key, F.struct(column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("text_key"),
                                          column(source_col).alias("source")))
    joined = keyed.join(taken, keyed[key].eqNullSafe(taken["of"]))
    repeated = joined.withColumn(key, F.explode(F.array_repeat(F.lit(0), taken["copies"].cast("int"))))
    return repeated.select(*[keyed["`" + c.replace("`", "``") + "`"] for c in docs.columns])


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """One row (source, weight) per distinct source, in code point order with null last, weights repeating."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.get(F.array(*[F.lit(w) for w in cycle]), nth % len(cycle)).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 5 : 2 : 1 to 150% of all words."""
    drawn = draw_keys(read_documents(spark, data_dir))
    plan = plan_mix(drawn, cycled_weights(drawn)).withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int"))))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))
