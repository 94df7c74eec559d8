import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_segments.operators import clustering as cl
from retail_segments.operators import silhouette as sil
from retail_segments.plans import segments, segments_sql
from tests.helpers import assert_same_rows, data_dir

NAMES = ["cluster_features", "frequency_value_counts", "scaled_cluster_features",
         "nearest_centre_assignment", "inertia_for_centres", "calinski_harabasz_for_centres",
         "silhouette_for_centres", "silhouette_squared_for_centres", "cluster_summary_for_centres",
         "feature_density"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    sql = getattr(segments_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(segments, name)(spark, data_dir(folder)), sql, data_dir(folder), digits=6)


def _four_points(spark):
    return spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 4.0, 1), (4, 6.0, 1)],
                                 "user_id long, x double, cluster int")


def test_four_point_measures(spark):
    pts = _four_points(spark)
    assert cl.calinski_harabasz_score(pts, cols=("x",))[1] == pytest.approx(16.2)
    exact = sil.silhouette_exact(pts, cols=("x",)).first()["score"]
    assert exact == pytest.approx(0.653734, abs=1e-6)
    squared = sil.silhouette_squared(pts, cols=("x",)).first()["score"]
    assert squared == pytest.approx(0.862892, abs=1e-6)
    sampled = sil.silhouette_sampled(pts, cols=("x",)).first()
    assert sampled["sample_size"] == 4 and sampled["score"] == pytest.approx(exact)


def test_silhouette_small_tiles_equal_one_tile(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.random()), float(rng.random()), int(rng.integers(0, 3))) for i in range(300)]
    pts = spark.createDataFrame(rows, "user_id long, a double, b double, cluster int")
    one = sil.silhouette_exact(pts, cols=("a", "b"), tile_rows=10_000).first()["score"]
    many = sil.silhouette_exact(pts, cols=("a", "b"), tile_rows=16).first()["score"]
    # brute force
    xy = np.array([(r[1], r[2]) for r in rows]); lab = np.array([r[3] for r in rows])
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(rows)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert one == pytest.approx(float(np.mean(s)), abs=1e-9)
    assert many == pytest.approx(one, abs=1e-9)


def test_silhouette_of_many_points_equals_comparing_every_pair(spark, monkeypatch):
    """Dense, thin, repeated and lonely points: distant cells stand in for their points without a visible error."""
    rng = np.random.default_rng(11)
    n = 6000
    xyz = np.column_stack([rng.integers(0, 40, n) / 40, np.minimum(rng.lognormal(-5, 1.2, n), 1), rng.lognormal(-4, 1, n)])
    xyz[:50] = xyz[50:100]
    labels = np.column_stack([xyz[:, 0] > 0.5, np.digitize(xyz[:, 0] + 9 * xyz[:, 1], [0.2, 0.6, 0.9])]).astype(int)
    rows = [(*map(float, p), *map(int, l)) for p, l in zip(xyz, labels, strict=True)]
    points = spark.createDataFrame(rows, "a double, b double, c double, two int, four int")
    compared = []
    by_region = sil.sums_by_region
    monkeypatch.setattr(sil, "sums_by_region", lambda *given: compared.append(given[1]) or by_region(*given))
    got = sil.silhouette_scores(points, ["two", "four"], cols=("a", "b", "c"), tile_rows=128)
    assert compared == [len(set(rows))]
    apart = np.sqrt(((xyz[:, None] - xyz) ** 2).sum(-1))
    for label, score in zip(labels.T, got, strict=True):
        sizes = np.bincount(label)
        sums = apart @ np.eye(len(sizes))[label]
        own = np.eye(len(sizes), dtype=bool)[label]
        a = sums[own] / (sizes[label] - 1)
        b = np.where(own, np.inf, sums / sizes).min(axis=1)
        assert score == pytest.approx(float(np.mean((b - a) / np.maximum(a, b))), abs=1e-8)


def test_distances_of_near_far_and_equal_points():
    """One matrix product gives every distance; equal points are exactly 0 apart, also far from the origin."""
    rng = np.random.default_rng(9)
    points = np.concatenate([rng.random((60, 3)), 0.7 + rng.random((60, 3)) * 1e-5, np.full((8, 3), 0.3)])
    points = np.concatenate([points, points[::-1]])
    true = np.sqrt(((points[:, None] - points) ** 2).sum(-1))
    got = np.concatenate([sil._distances(points[at:at + 32], points) for at in range(0, len(points), 32)])
    assert np.abs(got - true).max() < 1e-6 and got[true == 0].max() == 0


def test_silhouette_of_many_labellings_in_several_passes(spark, monkeypatch):
    """Labellings split over several passes score the same as in one pass, and match brute force."""
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.random()), float(rng.random()), int(rng.integers(0, 2)),
             int(rng.integers(0, 3)), int(rng.integers(0, 4))) for i in range(200)]
    rows += [rows[0], rows[1]]  # repeated points merge into weights
    pts = spark.createDataFrame(rows, "user_id long, a double, b double, c2 int, c3 int, c4 int")
    labels = ["c2", "c3", "c4"]
    one = sil.silhouette_scores(pts, labels, cols=("a", "b"))
    monkeypatch.setattr(sil, "MAX_BLOCKS", 4)
    split = sil.silhouette_scores(pts, labels, cols=("a", "b"), tile_rows=32)
    xy = np.array([(r[1], r[2]) for r in rows])
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    for j, got_one, got_split in zip(range(3, 6), one, split):
        lab = np.array([r[j] for r in rows])
        s = []
        for i in range(len(rows)):
            own = lab == lab[i]
            a = d[i, own].sum() / (own.sum() - 1)
            b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
            s.append((b - a) / max(a, b))
        assert got_one == pytest.approx(float(np.mean(s)), abs=1e-9)
        assert got_split == pytest.approx(got_one, abs=1e-9)


def test_single_cluster_has_null_scores(spark):
    pts = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0)], "user_id long, x double, cluster int")
    assert sil.silhouette_exact(pts, cols=("x",)).first()["score"] is None
    assert sil.silhouette_squared(pts, cols=("x",)).first()["score"] is None
    assert cl.calinski_harabasz_score(pts, cols=("x",))[1] is None


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(i, 7.0) for i in range(4)], "user_id long, x double")
    out = cl.scale_features(df, cols=("x",)).collect()
    assert all(r["x_s"] == 0.0 for r in out)


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(0)
    centres = [(0.1, 0.1, 0.1), (0.9, 0.1, 0.5), (0.5, 0.9, 0.9)]
    rows, truth = [], {}
    for i in range(300):
        c = i % 3
        p = [float(v + rng.normal(0, 0.02)) for v in centres[c]]
        rows.append((i, *p))
        truth[i] = c
    pts = spark.createDataFrame(rows, "user_id long, recency_s double, frequency_s double, avg_spend_s double")
    fitted = cl.fit_kmeans(pts, 3)
    labelled = {r["user_id"]: r["cluster"] for r in cl.assign_to_centres(pts, fitted).collect()}
    pairs = {(truth[i], labelled[i]) for i in truth}
    assert len(pairs) == 3


def test_fits_read_vectors_that_are_not_cached(spark):
    """k-means keeps its own copy of uncached points; of a cached table it decodes every row again in each round."""
    pts = spark.createDataFrame([(0.1, 0.2, 0.3), (0.8, 0.7, 0.6)], "recency_s double, frequency_s double, avg_spend_s double")
    vectors = cl.feature_vectors(pts)
    assert not vectors.storageLevel.useMemory and not vectors.storageLevel.useDisk
    assert cl.fit_kmeans(pts, 2, vectors=vectors) == [(0.1, 0.2, 0.3), (0.8, 0.7, 0.6)]


def test_fixed_start_rounds_match_numpy(spark):
    df = segments._points(spark, data_dir("sf0.001")).scaled
    used, final, rounds = cl.kmeans_rounds(df, segments.GIVEN_CENTRES)
    x = np.array([(r["recency_s"], r["frequency_s"], r["avg_spend_s"]) for r in df.collect()])
    c = np.array(segments.GIVEN_CENTRES, dtype=float)
    prev, n = None, 0
    while True:
        n += 1
        lab = np.argmin(((x[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
        used_np = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                c[j] = x[lab == j].mean(axis=0)
        if prev is not None and (prev == lab).all() or n >= 500:
            break
        prev = lab
    assert rounds == n
    assert np.allclose(np.array(final), c, atol=1e-9)
    assert np.allclose(np.array(used), used_np, atol=1e-9)


def test_histogram_counts_cover_all_customers(spark):
    h = segments.feature_histograms(spark, data_dir("sf0.01"))
    n = segments.cluster_features(spark, data_dir("sf0.01")).count()
    for r in h.groupBy("feature").agg(F.sum("n").alias("n"), F.count("*").alias("bins")).collect():
        assert r["n"] == n and 1 <= r["bins"] <= 50


def test_density_integrates_to_one(spark):
    dens = segments.feature_density(spark, data_dir("sf0.01")).collect()
    by = {}
    for r in dens:
        by.setdefault(r["feature"], []).append((r["point"], r["x"], r["density"]))
    for feature, pts in by.items():
        pts.sort()
        xs = np.array([p[1] for p in pts]); ys = np.array([p[2] for p in pts])
        assert len(pts) == 200
        assert abs(np.trapezoid(ys, xs) - 1) < 0.02
