"""Recency/frequency/monetary scores, composite, levels and tiers.

Edges are exact nearest-rank quantiles, so every edge is a real customer
value.  Bins are closed on the right: bin = 1 + number of inner edges
strictly below the value.  Equal values always get equal scores, and a
repeated edge simply leaves a bin empty instead of failing.  Tiers are
octiles of the composite 100*R + 10*F + M.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.functions.labels import TIER_NAMES, tier_name
from retail_segments.operators.common import share_of_total
from retail_segments.operators.quantiles import nearest_quantiles

QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
OCTILES = tuple(k / 8 for k in range(9))
RFM_FEATURES = ("recency", "frequency", "monetary")


def bin_index(value: Column | str, inner_edges) -> Column:
    """1 + number of inner edges strictly below the value (right-closed bins)."""
    v = F.col(value) if isinstance(value, str) else value
    out = F.lit(1)
    for e in inner_edges:
        out = out + (v > F.lit(e)).cast("int")
    return out.cast("int")


def quintile_edges(features: DataFrame, feature_cols=RFM_FEATURES, probs=QUINTILES) -> dict:
    """{feature: [edge per p]} with exact nearest-rank edges."""
    return {c: nearest_quantiles(features, c, probs) for c in feature_cols}


def edges_frame(spark: SparkSession, edges: dict, probs=QUINTILES) -> DataFrame:
    """One row per (feature, p) with the edge as decimal(38,2)."""
    rows = []
    for feature, values in edges.items():
        for p, v in zip(probs, values):
            rows.append((feature, float(p), None if v is None else Decimal(v).quantize(Decimal("0.01"))))
    schema = T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("edge", T.DecimalType(38, 2)),
    ])
    return spark.createDataFrame(rows, schema)


def rfm_scores(features: DataFrame, edges: dict | None = None) -> DataFrame:
    """Quintile scores 1..5 and the composite rfm = 100*R + 10*F + M.

    Recency scores run 5 (most recent) down to 1; frequency and monetary run
    1 up to 5.  ``edges`` defaults to the exact quintile edges of ``features``.
    """
    edges = edges or quintile_edges(features)
    r = (F.lit(6) - bin_index("recency", edges["recency"][1:-1])).cast("int")
    f = bin_index("frequency", edges["frequency"][1:-1])
    m = bin_index("monetary", edges["monetary"][1:-1])
    scored = features.select("user_id", "recency", "frequency", "monetary",
                             r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return scored.withColumn(
        "rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def level_edges(scores: DataFrame, probs=OCTILES) -> list:
    """Exact nearest-rank octile edges of the composite."""
    return nearest_quantiles(scores, "rfm", probs)


def level_edges_frame(spark: SparkSession, edges: list, probs=OCTILES) -> DataFrame:
    schema = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("edge", T.IntegerType())])
    return spark.createDataFrame([(float(p), None if e is None else int(e))
                                  for p, e in zip(probs, edges)], schema)


def rfm_tiers(scores: DataFrame, edges: list | None = None, names: dict | None = None) -> DataFrame:
    """Level 1..8 by octile of the composite (ties to the lower level) and its tier name."""
    edges = edges or level_edges(scores)
    level = bin_index("rfm", edges[1:-1])
    return (scores.withColumn("level", level)
            .withColumn("tier", tier_name("level", names or TIER_NAMES)))


def tier_counts(tiers: DataFrame) -> DataFrame:
    """Customers and share of all customers per populated level."""
    counts = tiers.groupBy("level", "tier").agg(F.count(F.lit(1)).alias("users"))
    return counts.select("level", "tier", "users", share_of_total("users").alias("share"))


def tier_counts_by(tiers: DataFrame, group: str) -> DataFrame:
    """Customers per (group, populated level) and their share of the group's customers.

    The count is a partial aggregation per task; the share window runs over
    the aggregated table (groups x 8 levels), never over customer rows.
    """
    counts = tiers.groupBy(group, "level", "tier").agg(F.count(F.lit(1)).alias("users"))
    group_total = F.sum("users").over(Window.partitionBy(group))
    return counts.select(group, "level", "tier", "users",
                         F.try_divide(F.col("users").cast("double"),
                                      group_total.cast("double")).alias("share"))


def tier_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers per (earlier level and tier, later level and tier).

    ``earlier`` and ``later`` are tier tables of the same customers scored on
    two days.  A customer first seen after the earlier day has a NULL
    earlier level.  One keyed join of two per-customer tables, then a count
    over at most 9 x 8 cells.
    """
    before = earlier.select("user_id", F.col("level").alias("from_level"),
                            F.col("tier").alias("from_tier"))
    after = later.select("user_id", F.col("level").alias("to_level"), F.col("tier").alias("to_tier"))
    return (after.join(before, "user_id", "left")
            .groupBy("from_level", "from_tier", "to_level", "to_tier")
            .agg(F.count(F.lit(1)).alias("customers")))


def lapsed_customers(tiers: DataFrame, inactive_days: int) -> DataFrame:
    """Tiered customers whose latest clean purchase is more than ``inactive_days`` old."""
    return (tiers.where(F.col("recency") > F.lit(inactive_days))
            .select("user_id", "recency", "frequency", "monetary", "level", "tier"))


def top_customers_by_level(tiers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most valuable customers with their rank.

    Ordered by level, composite and spend (all descending), then user_id.
    The limit is applied first (a top-k that keeps only ``n`` rows per task),
    so the numbering window only ever sees ``n`` rows.
    """
    order = [F.desc("level"), F.desc("rfm"), F.desc("monetary"), F.asc("user_id")]
    top = tiers.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "level", "tier", "rfm", "monetary")


def approx_quintile_edges(features: DataFrame, feature_cols=RFM_FEATURES, probs=QUINTILES,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate edges in one pass with bounded rank error (about n / accuracy).

    Uses Spark's mergeable quantile summaries; p = 0 and p = 1 take the exact
    minimum and maximum from the same aggregation.  Edges are actual values.
    Each share asked for is the middle of the nearest row's own share, so a
    small table gives that very row.
    """
    aggs = []
    n = max(features.count(), 1)
    inner = [(round((n - 1) * p) + 0.5) / n for p in probs if 0.0 < p < 1.0]
    for c in feature_cols:
        v = F.col(c).cast("decimal(38,2)")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.percentile_approx(v, inner, accuracy).alias(f"{c}__q")]
    row = features.agg(*aggs)
    parts = []
    for c in feature_cols:
        q_index = 0
        for p in probs:
            if p == 0.0:
                edge = F.col(f"{c}__min")
            elif p == 1.0:
                edge = F.col(f"{c}__max")
            else:
                edge = F.col(f"{c}__q")[q_index]
                q_index += 1
            parts.append(F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("p"),
                                  edge.cast("decimal(38,2)").alias("edge")))
    return row.select(F.inline(F.array(*parts)))
