"""Whitening and hard negatives against brute force on small tables made up for the tests."""

import numpy as np
import pytest

from retail_segments.llm import negatives, whitening


def table(spark, rows, columns="id long, label long, vector array<long>"):
    return spark.createDataFrame([(*r[:-1], None if r[-1] is None else [int(v) for v in r[-1]]) for r in rows], columns)


@pytest.mark.parametrize("far", [0, 10 ** 12])
def test_whitening_equals_plain_covariance(spark, far):
    # Invented vectors; far from zero, plain sums of squares would leave 64 bits.
    rng = np.random.default_rng(4)
    x = rng.integers(-90, 90, (400, 5)) @ rng.integers(-3, 4, (5, 5)) + far
    rows = [(i, v) for i, v in enumerate(x)] + [(900, None), (901, [])]
    got = whitening.whitened_components(table(spark, rows, "id long, vector array<long>"), 3).collect()
    centred = (x - far) - (x - far).mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(got) == 3 * len(x)
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    for r in got:
        assert abs(abs(r.whitened) - abs(want[r.id, r.component - 1])) < 1e-6
        assert int(r.deviation) == exact[r.id] and r.n == len(x) and r.identity_error < 1e-6
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9


def test_polarisation_gives_every_covariance():
    x = np.random.default_rng(2).integers(-5, 6, (50, 4))
    got = whitening.covariance_of([int(v) for v in whitening.square_sums(x)], [int(v) for v in x.sum(axis=0)], len(x))
    assert np.allclose(got, np.cov(x.T, bias=True), atol=1e-12)


def test_whitening_without_variance(spark):
    columns = "id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whitened_components(table(spark, rows, columns)).collect() == []
    flat = whitening.whitened_components(table(spark, [(1, [3, 4]), (2, [5, 4]), (None, [5])], columns), 8).collect()
    assert {r.component for r in flat} == {1, 2} and len(flat) == 6  # the short vector ends in a zero


def brute_negatives(rows, anchor, positives, count, least, most):
    kept = {}
    for i, label, v in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[1], list(r[2]))):
        kept.setdefault(i, (label, np.array(v)))
    out = []
    for a, (label, v) in kept.items():
        if not anchor(a):
            continue
        order = sorted(((-int(v @ w), i) for i, (_, w) in kept.items() if i != a))
        for p, i in [x for x in order if kept[x[1]][0] == label][:positives]:
            near = [x for x in order if kept[x[1]][0] != label and least * -p <= 100 * -x[0] <= most * -p][:count]
            out += [(a, i, k, j, -p, -n) for k, (n, j) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    # Invented vectors with ties, a hot label, zero vectors, nulls and a repeated id.
    monkeypatch.setattr(negatives, "ROWS", 64)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    rng = np.random.default_rng(7)
    x = rng.integers(-6, 12, (300, 4))
    x[5] = x[6] = 0
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), v.tolist()) for i, v in enumerate(x)]
    rows += [(7, 9, [1, 1, 1, 1]), (400, None, [1, 1, 1, 1]), (401, 1, None), (None, 1, [1, 2, 3, 4])]
    got = negatives.hard_negatives(table(spark, rows), "id % 10 = 0", 4, 2, 50, 95).collect()
    assert sorted(map(tuple, got)) == brute_negatives(rows, lambda i: i % 10 == 0, 4, 2, 50, 95)
    assert len(got) > 100


def test_negatives_never_broadcast_copied_anchors(spark, monkeypatch):
    # Invented vectors; small shelves stand for a table with many anchors and many blocks.
    monkeypatch.setattr(negatives, "ROWS", 16)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    monkeypatch.setattr(negatives, "SHELF", 32, raising=False)
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(np.random.default_rng(5).integers(0, 9, (200, 4)))]
    found = negatives.hard_negatives(table(spark, rows), "id % 2 = 0")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, lambda i: i % 2 == 0, 5, 3, 50, 95)


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.integers(-200, 200, (200, 6)), np.zeros((1, 6), int), np.full((2, 6), 99), np.full((1, 6), -99)])
    references = negatives.spread_directions(x, 5)
    angles, norms = negatives.angles_to(x, references), np.linalg.norm(x, axis=1)
    low, high = negatives.score_bounds(angles, norms, angles, norms)
    scores = x @ x.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < np.outer(norms, norms) - 1).any()


def test_negatives_of_odd_tables(spark):
    for rows in ([], [(0, 1, None)], [(0, 1, [1, 2])], [(0, 1, [0, 0]), (1, 2, [0, 0])]):
        assert negatives.hard_negatives(table(spark, rows), "true").collect() == []
