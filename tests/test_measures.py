"""Estimates stay within their error, and the k-means tables keep their laws."""

import numpy as np
import pytest

from retail_segments.operators import clustering as cl
from retail_segments.operators import silhouette as sil
from retail_segments.operators.rfm import approx_quintile_edges
from retail_segments.plans import behavior, customers, segments
from tests.helpers import data_dir

FOLDER = data_dir("sf0.001")


def _scaled(rows):
    return np.array([[r[c] for c in cl.SCALED] for r in rows])


def _nearest(points, centres):
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)


def test_visitor_estimates_near_exact_counts(spark):
    exact = {r["day"]: r["uv"] for r in behavior.daily_unique_visitors(spark, FOLDER).collect()}
    got = {r["day"]: r["uv_estimate"] for r in behavior.approx_daily_unique_visitors(spark, FOLDER).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())


def test_approximate_edges_within_rank_error(spark):
    made_up = spark.range(50).selectExpr("id as recency", "id * 2 as frequency", "cast(id as decimal(38,2)) as monetary")
    for features in (made_up, customers.rfm_features(spark, FOLDER)):
        rows = features.collect()
        for e in approx_quintile_edges(features).collect():
            values = sorted(float(r[e["feature"]]) for r in rows)
            low, high = np.searchsorted(values, float(e["edge"])), np.searchsorted(values, float(e["edge"]), "right") - 1
            wanted, error = (len(values) - 1) * e["p"], 0.01 * len(values) if 0 < e["p"] < 1 else 0
            assert low <= high and low - error - 1e-9 <= wanted <= high + error + 1e-9


def test_segmentation_tables_agree(spark, tmp_path):
    labelled = segments.kmeans_segmentation_job(spark, FOLDER, str(tmp_path)).collect()
    centres = spark.read.parquet(f"{tmp_path}/centres").orderBy("cluster").collect()
    sweep = {r["k"]: r for r in spark.read.parquet(f"{tmp_path}/k_sweep").collect()}
    points = {r["user_id"]: [r[c] for c in cl.SCALED] for r in segments.scaled_cluster_features(spark, FOLDER).collect()}
    assert len(labelled) == len(points) == sum(c["users"] for c in centres)
    squares = _nearest(np.array([points[r["user_id"]] for r in labelled]), _scaled(centres))
    own = squares[np.arange(len(labelled)), [r["cluster"] for r in labelled]]
    assert np.allclose(own, squares.min(axis=1), atol=1e-12)
    assert sorted(sweep) == list(range(2, 9)) and sweep[5]["inertia"] == pytest.approx(own.sum())


def test_sweep_scores_match_numpy(spark):
    pts = segments._points(spark, FOLDER)
    fits = segments.fit_all(pts, (2, 4))
    x = _scaled(pts.scaled.collect())
    apart = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    for row in segments._sweep(pts, fits).collect():
        squares = _nearest(x, np.array(fits[row["k"]]))
        label, groups = squares.argmin(axis=1), range(len(fits[row["k"]]))
        sizes, means = [(label == c).sum() for c in groups], [x[label == c].mean(axis=0) for c in groups]
        within = sum(((x[label == c] - means[c]) ** 2).sum() for c in groups)
        between = sum(n * ((m - x.mean(axis=0)) ** 2).sum() for n, m in zip(sizes, means, strict=True))
        sums = np.stack([apart[:, label == c].sum(axis=1) for c in groups], axis=1)
        rows = np.arange(len(x))
        a = sums[rows, label] / np.maximum(np.array(sizes)[label] - 1, 1)
        other = sums / sizes
        other[rows, label] = np.inf
        b = other.min(axis=1)
        score = np.where(np.array(sizes)[label] > 1, (b - a) / np.maximum(a, b), 0).mean()
        assert row["inertia"] == pytest.approx(squares.min(axis=1).sum())
        assert row["ch"] == pytest.approx(between / (len(groups) - 1) / (within / (len(x) - len(groups))))
        assert row["silhouette"] == pytest.approx(score)


def test_partial_sample_scores_its_points_against_all(spark):
    x = np.random.default_rng(2).random(120)
    rows = [(i, float(v), int(v > 0.5)) for i, v in enumerate(x)]
    points = spark.createDataFrame(rows, "user_id long, x double, cluster int")
    got = sil.silhouette_sampled(points, cols=("x",), sample_size=30).first()
    assert got["sample_size"] == 30
    assert abs(got["score"] - sil.silhouette_exact(points, cols=("x",)).first()["score"]) < 0.2


def test_crosstab_and_summary_cover_every_customer(spark):
    tiers = {r["level"]: r["users"] for r in customers.tier_counts(spark, FOLDER).collect()}
    summary = {r["cluster"]: r["users"] for r in segments.kmeans_cluster_summary(spark, FOLDER).collect()}
    by_level, by_cluster = dict.fromkeys(tiers, 0), dict.fromkeys(summary, 0)
    for r in segments.tier_cluster_crosstab(spark, FOLDER).collect():
        by_level[r["level"]] += r["users"]
        by_cluster[r["cluster"]] += r["users"]
    assert by_level == tiers and by_cluster == summary


def test_density_of_each_cluster_matches_numpy(spark):
    members = {}
    for r in segments._final_model(spark, FOLDER).labelled.collect():
        members.setdefault(r["cluster"], []).append(float(r["recency"]))
    curves = segments.density_by_cluster(spark, FOLDER).where("feature = 'recency'").collect()
    assert curves
    for r in curves:
        values = np.array(members[r["cluster"]])
        h = values.std(ddof=1) * len(values) ** -0.2
        want = np.exp(-0.5 * ((r["x"] - values) / h) ** 2).sum() / (len(values) * h * np.sqrt(2 * np.pi))
        assert r["density"] == pytest.approx(want)


def test_customers_absent_from_a_run_keep_their_tier(spark, tmp_path):
    target = str(tmp_path / "tiers")
    first = customers.upsert_customer_tiers(spark, FOLDER, target)
    # A made-up customer that no run knows, and a known one with an outdated tier.
    known = first.orderBy("user_id").limit(1)
    old = known.selectExpr("-7L as user_id", "* except (user_id)").union(known.selectExpr("* except (tier)", "'old' as tier"))
    old.write.parquet(f"{target}/snapshot=00000002")
    got = customers.upsert_customer_tiers(spark, FOLDER, target)
    assert got.where("user_id = -7").count() == 1 and got.where("tier = 'old'").count() == 0
    assert got.count() == first.count() + 1
