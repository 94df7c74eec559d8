"""Silhouette scores of a labelled point set.

Exact Euclidean silhouette needs, for every point, the sum of its distances
to every point of every cluster.  Sets of more than ``TILE_BLOCKS`` x ``tile_rows``
different points get these sums from ``distance_sums``, whose work grows with
the number of points.  Smaller sets, and samples, compare every pair in blocks:

* identical points of a cluster are merged into one weighted point;
* query and reference points are hashed into tiles, just enough to keep every
  core busy, of about ``TILE_BLOCKS`` x ``tile_rows`` points at most;
* each (query tile, reference tile) pair is one Spark group handled by a
  vectorised NumPy kernel that emits one row per query point holding its
  distance sum to every cluster of every labelling - never individual pairs;
* inside a group the distances are worked out ``STRIP_ROWS`` x ``NEAR_ROWS`` at a
  time, so they stay in the processor's cache whatever the size of the tiles;
* the sums are reduced per point by a normal aggregation; each task then
  scores its points with NumPy and keeps three numbers per labelling, which a
  small aggregation adds up.

Every group is bounded by the tile size whatever the data, so no task holds
more than two tiles.  The sampled variant scores a fixed-size sample of
points against all points with the same kernel.  The squared-distance
variant decomposes exactly and is linear: it only needs per-cluster sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.operators.clustering import SCALED
from retail_segments.operators.distance_sums import distances as _distances
from retail_segments.operators.distance_sums import sums_by_region

# Points per tile as long as cores are idle, and how many times as many at most: every
# point is copied once per tile, so large tiles keep the shuffle small.
TILE_ROWS = 2048
TILE_BLOCKS = 32
# Query and reference points whose distances are worked out at a time.
STRIP_ROWS, NEAR_ROWS = 64, 1024
# Distance-sum columns per pass; labellings with more clusters in total are
# scored in several passes.
MAX_BLOCKS = 256
_NUMPY_TYPES = {T.IntegerType: "int32", T.LongType: "int64", T.DoubleType: "float64"}


def _weighted(points: DataFrame, cols, labels) -> DataFrame:
    """Merge identical (labels, coordinates) rows into one row with a weight."""
    known = F.lit(True)
    for l in labels:
        known = known & F.col(l).isNotNull()
    return (points.where(known)
            .groupBy(*[F.col(l).alias(f"_l{j}") for j, l in enumerate(labels)],
                     *[F.col(c).alias(f"_x{i}") for i, c in enumerate(cols)])
            .agg(F.count(F.lit(1)).alias("_w")))


def _cluster_sizes(refs: DataFrame, m: int) -> list:
    """[(labelling j, cluster, total weight)] for every non-empty cluster (k rows per labelling)."""
    stacked = refs.select(F.inline(F.array(*[
        F.struct(F.lit(j).alias("_j"), F.col(f"_l{j}").cast("long").alias("_c"), F.col("_w").alias("_w"))
        for j in range(m)])))
    rows = stacked.groupBy("_j", "_c").agg(F.sum("_w").alias("_n")).collect()
    return sorted((r["_j"], r["_c"], int(r["_n"])) for r in rows)


def _tile_count(rows: int, tile_rows: int, cores: int) -> int:
    """Tiles for ``rows`` points: their pairs occupy all cores, and none is over its largest size."""
    busy = min(math.ceil(rows / tile_rows), math.ceil(math.sqrt(4 * cores)))
    return max(1, busy, math.ceil(rows / (TILE_BLOCKS * tile_rows)))


def _distance_sums(queries: DataFrame, refs: DataFrame, d: int, m: int, blocks: list,
                   tile_rows: int) -> DataFrame:
    """Per query point: the weighted distance sum to each reference cluster, one column each.

    ``queries`` and ``refs`` have columns _l0.._l{m-1}, _x0.._x{d-1}, _w;
    ``blocks`` lists the (labelling, cluster) pairs, and column _d{b} holds
    the sum for block b.  Points are hashed into tiles; each (query tile,
    reference tile) group computes its distance block once, and one matrix
    product with the weighted one-hot cluster membership gives every sum for
    every labelling.  A task emits one row per query point of its tile, so
    the shuffle carries n x (number of tiles) rows whatever the cluster count.
    """
    xs = [f"_x{i}" for i in range(d)]
    ls = [f"_l{j}" for j in range(m)]
    ds = [f"_d{b}" for b in range(len(blocks))]
    cores = queries.sparkSession.sparkContext.defaultParallelism
    t_q = _tile_count(queries.count(), tile_rows, cores)
    t_r = _tile_count(refs.count(), tile_rows, cores)
    tile = lambda t: F.pmod(F.xxhash64(*ls, *xs), F.lit(t)).cast("int")
    q = (queries.withColumn("_qt", tile(t_q))
         .withColumn("_rt", F.explode(F.sequence(F.lit(0), F.lit(t_r - 1)))))
    r = (refs.withColumn("_rt", tile(t_r))
         .withColumn("_qt", F.explode(F.sequence(F.lit(0), F.lit(t_q - 1)))))

    out_schema = T.StructType(
        [T.StructField(l, T.IntegerType()) for l in ls]
        + [T.StructField(x, T.DoubleType()) for x in xs]
        + [T.StructField("_w", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ds])
    block_label = [ls[j] for j, _, _ in blocks]
    block_value = [c for _, c, _ in blocks]

    def kernel(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or rp.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=_NUMPY_TYPES[type(f.dataType)])
                                 for f in out_schema.fields})
        qp = qp.sort_values(xs)  # strips of neighbours, whose distances round least
        qx = qp[xs].to_numpy(dtype=np.float64)
        rx = rp[xs].to_numpy(dtype=np.float64)
        rw = rp["_w"].to_numpy(dtype=np.float64)
        labels = {l: rp[l].to_numpy() for l in set(block_label)}
        dsum = np.zeros((len(qx), len(blocks)))
        for r0 in range(0, len(rx), NEAR_ROWS):
            near = slice(r0, r0 + NEAR_ROWS)
            onehot = np.stack([np.where(labels[lab][near] == value, rw[near], 0.0)
                               for lab, value in zip(block_label, block_value)], axis=1)
            for q0 in range(0, len(qx), STRIP_ROWS):
                rows = slice(q0, q0 + STRIP_ROWS)
                dsum[rows] += _distances(qx[rows], rx[near]) @ onehot
        out = qp[[*ls, *xs, "_w"]].reset_index(drop=True)
        return pd.concat([out, pd.DataFrame(dsum, columns=ds)], axis=1)

    sums = (q.groupBy("_qt", "_rt").cogroup(r.groupBy("_qt", "_rt"))
            .applyInPandas(kernel, out_schema))
    return sums.groupBy(*ls, *xs, "_w").agg(*[F.sum(c).alias(c) for c in ds])


def _scores(sums: DataFrame, m: int, blocks: list) -> dict:
    """{labelling j: (mean silhouette, points scored, more than one cluster?)}.

    Each task scores its own points with NumPy - a = distance sum to the own
    cluster / (size - 1), b = lowest mean distance to another cluster - and
    reduces them to three numbers per labelling; a small aggregation adds the
    per-task numbers.  No per-point row leaves its task.
    """
    per_label = []
    for j in range(m):
        idx = [b for b, (jj, _, _) in enumerate(blocks) if jj == j]
        values = np.array([blocks[b][1] for b in idx], dtype=np.int64)
        sizes = np.array([blocks[b][2] for b in idx], dtype=np.float64)
        per_label.append((idx, values, sizes))
    d_cols = [f"_d{b}" for b in range(len(blocks))]

    def partial_scores(batches):
        acc = np.zeros((m, 3))
        for pdf in batches:
            if pdf.empty:
                continue
            dist = pdf[d_cols].to_numpy(dtype=np.float64)
            w = pdf["_w"].to_numpy(dtype=np.float64)
            rows = np.arange(len(pdf))
            for j, (idx, values, sizes) in enumerate(per_label):
                if not idx:
                    continue
                order = np.argsort(values)
                labels = pdf[f"_l{j}"].to_numpy(dtype=np.int64)
                own = order[np.searchsorted(values[order], labels)]
                sums_j = dist[:, idx]
                own_n = sizes[own]
                with np.errstate(divide="ignore", invalid="ignore"):
                    a = sums_j[rows, own] / (own_n - 1)
                    means = sums_j / sizes
                means[rows, own] = np.inf
                b = means.min(axis=1)
                has_b = np.isfinite(b)
                top = np.maximum(a, b)
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = np.where((own_n <= 1) | ~has_b | (top == 0), 0.0, (b - a) / top)
                acc[j] += (float((score * w).sum()), float(w.sum()), float(has_b.any()))
        yield pd.DataFrame({"_j": np.arange(m, dtype=np.int32), "_sw": acc[:, 0],
                            "_wt": acc[:, 1], "_two": acc[:, 2]})

    schema = "_j int, _sw double, _wt double, _two double"
    rows = (sums.mapInPandas(partial_scores, schema)
            .groupBy("_j").agg(F.sum("_sw").alias("sw"), F.sum("_wt").alias("wt"),
                               F.max("_two").alias("two"))
            .collect())
    out = {j: (None, 0, False) for j in range(m)}
    for r in rows:
        out[r["_j"]] = (r["sw"] / r["wt"] if r["wt"] else None, int(r["wt"]), r["two"] > 0)
    return out


def _chunks(labels: list, sizes_per_label: list) -> list:
    """Consecutive groups of labelling indices whose clusters fit in one pass."""
    chunks, current, width = [], [], 0
    for j in range(len(labels)):
        k = sizes_per_label[j]
        if current and width + k > MAX_BLOCKS:
            chunks.append(current)
            current, width = [], 0
        current.append(j)
        width += k
    if current:
        chunks.append(current)
    return chunks


def _score_labellings(queries_of, ref_points: DataFrame, cols, labels, tile_rows) -> dict:
    """Exact scores per labelling index against every point of ``ref_points``.

    ``queries_of(labels)`` builds the weighted query points (None: the
    reference points themselves).  The cluster sizes of all labellings come
    from one aggregation; if together they exceed ``MAX_BLOCKS`` clusters the
    labellings are scored in several passes.
    """
    labels = list(labels)
    refs = _weighted(ref_points, cols, labels).persist()
    try:
        sizes = _cluster_sizes(refs, len(labels))
        if len(sizes) <= MAX_BLOCKS or len(labels) == 1:
            n_refs = refs.count()
            if queries_of is None and n_refs > TILE_BLOCKS * tile_rows:
                sums = sums_by_region(refs, n_refs, [f"_l{j}" for j in range(len(labels))], [f"_x{i}" for i in range(len(cols))],
                                      "_w", [(f"_l{j}", c) for j, c, _ in sizes], [f"_d{b}" for b in range(len(sizes))],
                                      max(1, tile_rows // 2))
            else:
                queries = refs if queries_of is None else queries_of(labels)
                sums = _distance_sums(queries, refs, len(cols), len(labels), sizes, tile_rows)
            return _scores(sums, len(labels), sizes)
    finally:
        refs.unpersist()
    per_label = [sum(1 for j, _, _ in sizes if j == i) for i in range(len(labels))]
    result = {}
    for chunk in _chunks(labels, per_label):
        sub = [labels[j] for j in chunk]
        result.update({chunk[local]: score for local, score in
                       _score_labellings(queries_of, ref_points, cols, sub, tile_rows).items()})
    return result


def silhouette_scores(points: DataFrame, labels, cols=SCALED,
                      tile_rows: int = TILE_ROWS) -> list:
    """Exact mean Euclidean silhouette for each label column (None with fewer than two clusters).

    All labellings share one pass of distance blocks (several passes only
    when they hold more than ``MAX_BLOCKS`` clusters together).
    """
    labels = list(labels)
    res = _score_labellings(None, points, cols, labels, tile_rows)
    return [res[j][0] if j in res and res[j][2] else None for j in range(len(labels))]


def silhouette_exact(points: DataFrame, cols=SCALED, label: str = "cluster",
                     tile_rows: int = TILE_ROWS) -> DataFrame:
    """Exact mean Euclidean silhouette over all points; NULL with fewer than two clusters."""
    score = silhouette_scores(points, [label], cols, tile_rows)[0]
    schema = T.StructType([T.StructField("score", T.DoubleType())])
    return points.sparkSession.createDataFrame([(score,)], schema)


def silhouette_sampled(points: DataFrame, cols=SCALED, label: str = "cluster",
                       key: str = "user_id", sample_size: int = 10_000, seed: int = 7,
                       tile_rows: int = TILE_ROWS) -> DataFrame:
    """Mean silhouette of a seeded sample of ``sample_size`` points scored against all points.

    The sample is the ``sample_size`` smallest keys by a seeded hash - a
    top-k that keeps only that many rows per task - so it is exact-size,
    reproducible and equals the whole set when it is smaller.
    """
    sample = (points.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))
              .limit(sample_size))
    res = _score_labellings(lambda sub: _weighted(sample, cols, sub), points, cols, [label],
                            tile_rows)
    score, size, two = res.get(0, (None, 0, False))
    score = score if two else None
    schema = T.StructType([T.StructField("sample_size", T.LongType()),
                           T.StructField("score", T.DoubleType())])
    return points.sparkSession.createDataFrame([(size, score)], schema)


def silhouette_squared(points: DataFrame, cols=SCALED, label: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, in linear time.

    The mean squared distance from x to the points of cluster C is
    (n_C*|x|^2 - 2 x.S_C + Q_C) / n_C with S_C the coordinate sums and Q_C the
    sum of squared norms; for x's own cluster the divisor is n_C - 1 because
    x itself contributes 0.  Only the k per-cluster rows reach the driver.
    """
    stats = (points.groupBy(label)
             .agg(F.count(F.lit(1)).alias("_n"),
                  *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(cols)],
                  F.sum(sum(F.col(c) * F.col(c) for c in cols)).alias("_q"))
             .collect())
    schema = T.StructType([T.StructField("score", T.DoubleType())])
    spark = points.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(None,)], schema)
    norm = sum(F.col(c) * F.col(c) for c in cols)
    own_a, others = None, []
    for r in stats:
        dot = sum(F.col(c) * F.lit(float(r[f"_s{i}"])) for i, c in enumerate(cols))
        total = F.lit(float(r["_n"])) * norm - F.lit(2.0) * dot + F.lit(float(r["_q"]))
        own = F.col(label) == F.lit(r[label])
        a_c = F.when(F.lit(r["_n"]) > 1, total / F.lit(float(r["_n"] - 1)))
        own_a = F.when(own, a_c) if own_a is None else own_a.when(own, a_c)
        others.append(F.when(~own, total / F.lit(float(r["_n"]))))
    sizes = None
    for r in stats:
        cond = F.col(label) == F.lit(r[label])
        sizes = F.when(cond, F.lit(r["_n"])) if sizes is None else sizes.when(cond, F.lit(r["_n"]))
    a = F.greatest(own_a, F.lit(0.0))
    b = F.greatest(F.least(*others), F.lit(0.0))
    s = (F.when(sizes <= 1, F.lit(0.0))
         .when(F.greatest(a, b) == 0, F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    return points.agg(F.avg(s).alias("score"))
