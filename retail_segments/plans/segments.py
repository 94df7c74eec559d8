"""Customer segmentation jobs: scaling, k-means, cluster quality and distributions.

Features are recency, line count and average spend per customer (as of
2020-12-10), min-max scaled to [0, 1].  The features are materialised once
per job and every fit, round and metric rereads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.operators import clustering as cl
from retail_segments.operators import distributions as dist
from retail_segments.operators import rfm as rfm_ops
from retail_segments.operators import sales as sales_ops
from retail_segments.operators import silhouette as sil
from retail_segments.operators.common import materialize
from retail_segments.sources.storage import work_dir, write_tables
from retail_segments.sources.tables import read_retail_lines

SALES_AS_OF = "2020-12-10"
FINAL_K = 5
SWEEP_KS = tuple(range(2, 9))
MAX_ITER = 500

# Five given starting centres in scaled (recency_s, frequency_s, avg_spend_s) space.
GIVEN_CENTRES = (
    (0.05, 0.02, 0.02),
    (0.25, 0.01, 0.02),
    (0.5, 0.01, 0.02),
    (0.8, 0.005, 0.02),
    (0.2, 0.1, 0.1),
)


@dataclass
class Points:
    features: DataFrame   # user_id, recency, frequency, monetary, avg_spend
    ranges: dict          # feature -> (min, max)
    scaled: DataFrame     # user_id, unscaled features, scaled features


def _points(spark: SparkSession, data_dir: str) -> Points:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    features = materialize(sales_ops.customer_features(clean, SALES_AS_OF))
    ranges = cl.feature_ranges(features)
    scaled = cl.scale_features(features, ranges=ranges, keep=("user_id", "recency", "frequency", "avg_spend"))
    return Points(features, ranges, scaled)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_ops.clean_sales_lines(read_retail_lines(spark, data_dir))
    return sales_ops.cluster_features(sales_ops.customer_features(clean, SALES_AS_OF))


def frequency_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.value_counts(cluster_features(spark, data_dir), "frequency", "customers")


def scaled_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir).scaled.select("user_id", *cl.SCALED)


def _given(spark, data_dir):
    pts = _points(spark, data_dir)
    return pts, cl.assign_to_centres(pts.scaled, GIVEN_CENTRES)


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _given(spark, data_dir)[1].select("user_id", "cluster", "distance")


def inertia_for_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.inertia(_given(spark, data_dir)[1])


def calinski_harabasz_for_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.calinski_harabasz(_given(spark, data_dir)[1])


def silhouette_for_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return sil.silhouette_exact(_given(spark, data_dir)[1])


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return sil.silhouette_sampled(_given(spark, data_dir)[1])


def silhouette_squared_for_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return sil.silhouette_squared(_given(spark, data_dir)[1])


def cluster_summary_for_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_summary(_given(spark, data_dir)[1])


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd rounds from the five given centres; every customer with its final cluster."""
    pts = _points(spark, data_dir)
    used, final, rounds = cl.kmeans_rounds(pts.scaled, GIVEN_CENTRES, max_rounds=MAX_ITER)
    assigned = cl.assign_to_centres(pts.scaled, used)
    coords = []
    for j, name in enumerate(("centre_recency_s", "centre_frequency_s", "centre_avg_spend_s")):
        expr = None
        for i, centre in enumerate(final):
            cond = F.col("cluster") == F.lit(i)
            expr = F.when(cond, F.lit(centre[j])) if expr is None else expr.when(cond, F.lit(centre[j]))
        coords.append(expr.cast("double").alias(name))
    return assigned.select("user_id", "cluster", *coords, F.lit(rounds).cast("int").alias("rounds"))


def fit_all(pts: Points, ks=SWEEP_KS, seed: int = 42) -> dict:
    """One k-means fit per k on the same feature vectors: {k: centres}.

    The fits are independent, so they are submitted together from driver
    threads and their per-iteration jobs share the executors instead of
    queueing behind each other; each fit is seeded, so the result does not
    depend on the interleaving.
    """
    from concurrent.futures import ThreadPoolExecutor

    vectors = cl.feature_vectors(pts.scaled)
    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        futures = {k: pool.submit(cl.fit_kmeans, pts.scaled, k, seed=seed, max_iter=MAX_ITER,
                                  vectors=vectors)
                   for k in ks}
        return {k: f.result() for k, f in futures.items()}


def _sweep(pts: Points, fits: dict) -> DataFrame:
    """Inertia, Calinski-Harabasz and exact silhouette for every fitted k.

    All labellings are added to the points as columns and materialised once;
    one aggregation gives every inertia, two give every Calinski-Harabasz
    score, and one blocked distance pass gives every silhouette.
    """
    ks = sorted(fits)
    cols = ["user_id", *cl.SCALED]
    for k in ks:
        label, sq = cl.nearest_centre(fits[k])
        cols += [label.alias(f"c{k}"), sq.alias(f"sq{k}")]
    labelled = materialize(pts.scaled.select(*cols))
    inertia = labelled.agg(*[F.sum(f"sq{k}").alias(f"i{k}") for k in ks]).first()
    ch = cl.calinski_harabasz_scores(labelled, [f"c{k}" for k in ks])
    silhouettes = sil.silhouette_scores(labelled, [f"c{k}" for k in ks])
    rows = [(k, float(inertia[f"i{k}"]), ch[i][1], silhouettes[i]) for i, k in enumerate(ks)]
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("inertia", T.DoubleType()),
                           T.StructField("ch", T.DoubleType()), T.StructField("silhouette", T.DoubleType())])
    return pts.scaled.sparkSession.createDataFrame(rows, schema)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia, Calinski-Harabasz and exact silhouette of a k-means fit for each k in 2..8."""
    pts = _points(spark, data_dir)
    return _sweep(pts, fit_all(pts))


@dataclass
class FinalModel:
    points: Points
    centres: list
    labelled: DataFrame   # user_id, recency, frequency, avg_spend, scaled..., cluster


def _final_model(spark: SparkSession, data_dir: str, k: int = FINAL_K, seed: int = 42,
                 pts: Points | None = None, centres: list | None = None) -> FinalModel:
    pts = pts or _points(spark, data_dir)
    centres = centres or cl.fit_kmeans(pts.scaled, k, seed=seed, max_iter=MAX_ITER)
    labelled = materialize(cl.assign_to_centres(pts.scaled, centres))
    return FinalModel(pts, centres, labelled)


def _centre_table(model: FinalModel) -> DataFrame:
    users = {r["cluster"]: r["n"] for r in
             model.labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    return cl.centres_frame(model.labelled.sparkSession, model.centres, model.points.ranges, users)


def kmeans_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _centre_table(_final_model(spark, data_dir))


def kmeans_segmentation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sweep k = 2..8, fit k = 5, label every customer and write the results.

    Writes the labelled customers, the centre table with member counts and
    the sweep table (overwriting); returns the labelled customers as written.
    """
    from concurrent.futures import ThreadPoolExecutor

    out_dir = out_dir or work_dir(spark, "kmeans_segmentation")
    pts = _points(spark, data_dir)
    fits = fit_all(pts, sorted(set(SWEEP_KS) | {FINAL_K}))
    with ThreadPoolExecutor(max_workers=1) as pool:
        # the sweep's quality scores run while the final model is labelled and written
        sweep = pool.submit(_sweep, pts, {k: fits[k] for k in SWEEP_KS})
        model = _final_model(spark, data_dir, pts=pts, centres=fits[FINAL_K])
        customers = model.labelled.select("user_id", "recency", "frequency", "avg_spend", "cluster")
        paths = write_tables({"customers": customers, "centres": _centre_table(model)}, out_dir)
        paths.update(write_tables({"k_sweep": sweep.result()}, out_dir))
    return spark.read.parquet(paths["customers"])


def tier_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (RFM level, k-means cluster); both labels cover the same customers."""
    model = _final_model(spark, data_dir)
    scores = rfm_ops.rfm_scores(sales_ops.rfm_features(model.points.features))
    tiers = rfm_ops.rfm_tiers(scores)
    return (tiers.select("user_id", "level", "tier")
            .join(model.labelled.select("user_id", "cluster"), "user_id")
            .groupBy("level", "tier", "cluster").agg(F.count(F.lit(1)).alias("users")))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    # limits, quartiles and bin counts each reread the features: compute them once
    features = materialize(cluster_features(spark, data_dir))
    return dist.histograms(features, list(cl.FEATURES))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    features = materialize(cluster_features(spark, data_dir))
    return dist.kernel_density(features, list(cl.FEATURES))


def density_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _final_model(spark, data_dir)
    return dist.kernel_density(model.labelled, list(cl.FEATURES), keys=("cluster",),
                               key_types=(T.IntegerType(),))
