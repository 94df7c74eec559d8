"""Customer clustering: min-max scaling, nearest-centre assignment, k-means, quality.

Centres are few (k rows), so they travel to the executors as literals inside
the expressions; every per-customer computation stays a JVM-side projection
or aggregation over the distributed feature table.  Only k-row summaries
(centres, cluster sizes) and one-row statistics reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ("recency", "frequency", "avg_spend")
SCALED = ("recency_s", "frequency_s", "avg_spend_s")


# ---------------------------------------------------------------- scaling

def feature_ranges(features: DataFrame, cols=FEATURES) -> dict:
    """{col: (min, max)} over all rows, from one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    row = features.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def min_max_scaled(col: str, lo, hi) -> Column:
    """(x - min) / (max - min); 0 for every row when the feature is constant."""
    x = F.col(col).cast("double")
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def scale_features(features: DataFrame, cols=FEATURES, ranges: dict | None = None,
                   keep: tuple = ("user_id",)) -> DataFrame:
    """``keep`` columns plus ``<col>_s`` scaled to [0, 1] for each feature."""
    ranges = ranges or feature_ranges(features, cols)
    return features.select(*keep, *[min_max_scaled(c, *ranges[c]).alias(f"{c}_s") for c in cols])


def unscale(value: float, lo, hi) -> float:
    """Map a scaled coordinate back to original units."""
    if lo is None or hi is None:
        return None
    return float(lo) + value * (float(hi) - float(lo))


# ------------------------------------------------------- nearest centres

def _double(v) -> str:
    """A SQL double literal that round-trips the Python float exactly."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _squared_distance_sql(centre, cols) -> str:
    return " + ".join(f"(`{c}` - {_double(v)}) * (`{c}` - {_double(v)})" for c, v in zip(cols, centre))


def nearest_centre(centres, cols=SCALED) -> tuple[Column, Column]:
    """(cluster id, squared distance) of the nearest centre; ties go to the lower id.

    The minimum is taken over (distance, id) structs, so each distance is
    evaluated once and equal distances resolve to the smaller id.
    """
    parts = [f"named_struct('d', {_squared_distance_sql(c, cols)}, 'i', {i})"
             for i, c in enumerate(centres)]
    best = F.expr(f"least({', '.join(parts)})") if len(parts) > 1 else F.expr(parts[0])
    return best["i"].cast("int"), best["d"]


def assign_to_centres(points: DataFrame, centres, cols=SCALED) -> DataFrame:
    """Add ``cluster``, ``sq_distance`` and Euclidean ``distance`` to the nearest centre."""
    label, sq = nearest_centre(centres, cols)
    return (points.withColumn("cluster", label).withColumn("sq_distance", sq)
            .withColumn("distance", F.sqrt("sq_distance")))


def inertia(assigned: DataFrame) -> DataFrame:
    """customers and the sum of squared distances to the assigned centre."""
    return assigned.agg(F.count(F.lit(1)).alias("customers"),
                        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("inertia"))


# ------------------------------------------------------ cluster quality

def _within_sum(label: str, means, cols) -> Column:
    """Sum over points of the squared distance to their own cluster's mean, as one SQL expression."""
    if not means:
        return F.sum(F.lit(0.0))
    branches = " ".join(f"WHEN `{label}` = {int(cl)} THEN {_squared_distance_sql(centre, cols)}"
                        for cl, _, centre in means)
    return F.expr(f"sum(CASE {branches} END)")


def calinski_harabasz_score(assigned: DataFrame, cols=SCALED, label: str = "cluster") -> tuple:
    """(k, score) with B and W around the cluster means (not the given centres).

    Two passes: cluster sizes and means (k rows), then the within-cluster sum
    of squares measured against those means.  NULL score when k < 2, n = k or W = 0.
    """
    return calinski_harabasz_scores(assigned, [label], cols)[0]


def calinski_harabasz_scores(assigned: DataFrame, labels, cols=SCALED) -> list[tuple]:
    """(k, score) for each of several label columns, in two passes over the points.

    Pass one stacks the labellings and computes every (labelling, cluster)
    size and mean at once; pass two sums each labelling's within-cluster
    squares in a single aggregation.
    """
    labels = list(labels)
    stacked = assigned.select(
        F.inline(F.array(*[F.struct(F.lit(j).alias("_j"), F.col(l).alias("_c"))
                           for j, l in enumerate(labels)])), *cols)
    differ = reduce(or_, [F.min(c) != F.max(c) for c in cols])
    rows = (stacked.groupBy("_j", "_c")
            .agg(F.count(F.lit(1)).alias("_n"), differ.alias("_differ"), *[F.avg(c).alias(c) for c in cols]).collect())
    means = {j: [] for j in range(len(labels))}
    for r in rows:
        means[r["_j"]].append((r["_c"], r["_n"], tuple(r[c] for c in cols)))
    within = assigned.agg(*[_within_sum(label, means[j], cols).alias(f"_w{j}")
                            for j, label in enumerate(labels)]).first()
    out = []
    for j in range(len(labels)):
        m = means[j]
        k, n = len(m), sum(x[1] for x in m)
        w = within[f"_w{j}"]
        # Rounded means leave W just above 0 where all points of each cluster are equal.
        if k < 2 or n <= k or not w or not any(r["_differ"] for r in rows if r["_j"] == j):
            out.append((k, None))
            continue
        overall = [sum(x[1] * x[2][i] for x in m) / n for i in range(len(cols))]
        between = sum(x[1] * sum((x[2][i] - overall[i]) ** 2 for i in range(len(cols))) for x in m)
        out.append((k, (between / (k - 1)) / (w / (n - k))))
    return out


def calinski_harabasz(assigned: DataFrame, cols=SCALED, label: str = "cluster") -> DataFrame:
    k, score = calinski_harabasz_score(assigned, cols, label)
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("score", T.DoubleType())])
    return assigned.sparkSession.createDataFrame([(k, score)], schema)


def cluster_summary(assigned: DataFrame, scaled=SCALED, original=FEATURES) -> DataFrame:
    """Size and mean scaled and unscaled features of each non-empty cluster."""
    return (assigned.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("users"),
                 *[F.avg(c).alias(c) for c in scaled],
                 *[F.avg(F.col(c).cast("double")).alias(c) for c in original]))


# ---------------------------------------------------------------- k-means

def kmeans_rounds(points: DataFrame, start, cols=SCALED, max_rounds: int = 500):
    """Lloyd rounds from given centres until no assignment changes (or ``max_rounds``).

    Each round is one aggregation over the points, kept for the loop: the new
    assignment, its per-cluster sums, and how many points changed cluster
    compared with the previous round's centres.  A centre without points
    stays where it is.  Returns (centres used for the final assignment,
    centres after the final move, rounds run).
    """
    kept = points.select(*cols).persist()
    try:
        return _rounds(kept, start, cols, max_rounds)
    finally:
        kept.unpersist()


def _rounds(points: DataFrame, start, cols, max_rounds: int):
    centres = [tuple(float(v) for v in c) for c in start]
    previous = None
    rounds = 0
    while True:
        rounds += 1
        label, _ = nearest_centre(centres, cols)
        labelled = points.select(label.alias("_c"), *cols)
        if previous is not None:
            old_label, _ = nearest_centre(previous, cols)
            labelled = labelled.withColumn("_changed", old_label != F.col("_c"))
        # One row of k x (1 + d) conditional sums: a map-side partial aggregate
        # per task and no shuffle keyed by cluster.
        aggs = []
        for i in range(len(centres)):
            aggs.append(F.expr(f"count_if(_c = {i}) AS _n{i}"))
            aggs += [F.expr(f"sum(CASE WHEN _c = {i} THEN `{c}` END) AS _s{i}_{j}")
                     for j, c in enumerate(cols)]
        if previous is not None:
            aggs.append(F.expr("count_if(_changed) AS _changed"))
        row = labelled.agg(*aggs).first()
        changed = row["_changed"] if previous is not None else None
        moved = list(centres)
        for i in range(len(centres)):
            n = row[f"_n{i}"]
            if n:
                moved[i] = tuple(row[f"_s{i}_{j}"] / n for j in range(len(cols)))
        if changed == 0 or rounds >= max_rounds:
            return centres, moved, rounds
        previous, centres = centres, moved


def fit_kmeans(points: DataFrame, k: int, cols=SCALED, seed: int = 42, max_iter: int = 500,
               n_init: int = 1, tol: float = 1e-6, vectors: DataFrame | None = None) -> list[tuple]:
    """Euclidean k-means (MLlib, k-means|| start); best of ``n_init`` seeds by cost.

    Returns the centres sorted ascending by coordinates (so cluster ids are
    numbered by the first feature, ties by the next).  May return fewer than
    k centres when the data has fewer distinct points.
    """
    from pyspark.ml.clustering import KMeans

    if vectors is None:
        vectors = feature_vectors(points, cols)
    best, best_cost = None, math.inf
    for i in range(n_init):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol,
                       initMode="k-means||", distanceMeasure="euclidean").fit(vectors)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best, best_cost = model, cost
    centres = sorted(tuple(float(x) for x in c) for c in best.clusterCenters())
    return list(dict.fromkeys(centres))


def feature_vectors(points: DataFrame, cols=SCALED) -> DataFrame:
    """The feature columns assembled into MLlib vectors.

    They are not cached: each fit then keeps its points ready for its rounds,
    where a cached table would be decoded again in every round.
    """
    from pyspark.ml.feature import VectorAssembler
    return (VectorAssembler(inputCols=list(cols), outputCol="features")
            .transform(points.select(*cols)).select("features"))


def centres_frame(spark: SparkSession, centres, ranges: dict, users: dict,
                  scaled=SCALED, original=FEATURES) -> DataFrame:
    """Centre table: cluster, users, scaled centre and centre in original units."""
    fields = [T.StructField("cluster", T.IntegerType()), T.StructField("users", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in scaled]
    fields += [T.StructField(c, T.DoubleType()) for c in original]
    rows = []
    for i, centre in enumerate(centres):
        if users.get(i, 0) == 0:
            continue
        back = [unscale(v, *ranges[o]) for v, o in zip(centre, original)]
        rows.append((i, int(users[i]), *[float(v) for v in centre], *back))
    return spark.createDataFrame(rows, T.StructType(fields))
