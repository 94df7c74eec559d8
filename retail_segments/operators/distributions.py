"""Distribution tables of customer features: value counts, histograms, kernel densities.

Histogram limits and kernel bandwidths are per-feature statistics (a few
numbers per feature), computed by aggregations and passed to the executors as
literals.  Kernel densities are sums over all values for each of 200 grid
points; each task reduces its own rows to 200 partial sums per curve with a
vectorised NumPy kernel (never emitting value-grid pairs), and a small
aggregation adds the partial sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.operators.quantiles import interpolated_quantiles

GRID_POINTS = 200
MAX_BINS = 50


def value_counts(df: DataFrame, col: str, count_name: str = "customers") -> DataFrame:
    """Rows per distinct value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def long_form(df: DataFrame, cols, keys=()) -> DataFrame:
    """(keys..., feature, value) with one row per input row and feature."""
    parts = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(*keys, F.inline(F.array(*parts)))


def bin_count(n: int, lo: float, hi: float, q1: float, q3: float, max_bins: int = MAX_BINS) -> int:
    """Freedman-Diaconis bin count, or floor(sqrt(n)) when the IQR is 0; within [1, max_bins]."""
    iqr = q3 - q1
    if iqr > 0:
        width = 2 * iqr * n ** (-1 / 3)
        bins = math.ceil((hi - lo) / width)
    else:
        bins = math.floor(math.sqrt(n))
    return int(min(max(bins, 1), max_bins))


def histogram_limits(df: DataFrame, cols, max_bins: int = MAX_BINS) -> dict:
    """{feature: (n, min, max, bins)} from exact interpolated quartiles."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        n, lo, hi = row[f"{c}__n"], row[f"{c}__lo"], row[f"{c}__hi"]
        if not n:
            continue
        if hi == lo:
            out[c] = (n, lo, hi, 1)
            continue
        q1, q3 = interpolated_quantiles(df, c, [0.25, 0.75])
        out[c] = (n, lo, hi, bin_count(n, lo, hi, q1, q3, max_bins))
    return out


def histograms(df: DataFrame, cols, max_bins: int = MAX_BINS) -> DataFrame:
    """Equal-width density histogram of each feature, empty bins included.

    Bins are closed on the left, the last one also on the right.  A value's
    bin is found by comparing it with the literal bin limits (at most 50), so
    a value on a limit always lands on the upper side of it.
    """
    spark = df.sparkSession
    limits = histogram_limits(df, cols, max_bins)
    schema = T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("bin", T.IntegerType()),
        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
        T.StructField("n", T.LongType()), T.StructField("density", T.DoubleType())])
    bins_rows, bin_of = [], None
    for c, (n, lo, hi, bins) in limits.items():
        edges = [float(e) for e in np.linspace(lo, hi, bins + 1)]
        for b in range(bins):
            bins_rows.append((c, b + 1, edges[b], edges[b + 1], n))
        # bin = 1 + number of inner limits at or below the value (closed on the left)
        expr = F.lit(1)
        for e in edges[1:-1]:
            expr = expr + (F.col("value") >= F.lit(e)).cast("int")
        cond = F.col("feature") == F.lit(c)
        bin_of = F.when(cond, expr) if bin_of is None else bin_of.when(cond, expr)
    if not bins_rows:
        return spark.createDataFrame([], schema)
    counts = (long_form(df, list(limits)).where(F.col("value").isNotNull())
              .groupBy("feature", bin_of.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    frame = spark.createDataFrame(bins_rows, "feature string, bin int, lo double, hi double, total long")
    joined = frame.join(counts, ["feature", "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    density = F.when(F.col("hi") > F.col("lo"),
                     n / (F.col("total") * (F.col("hi") - F.col("lo"))))
    return joined.select("feature", "bin", "lo", "hi", n.alias("n"), density.alias("density"))


def kde_parameters(df: DataFrame, cols, keys=()) -> list[dict]:
    """Per (keys..., feature): n, min, max, bandwidth h = sd * n^(-1/5); curves with n < 2 or sd = 0 skipped."""
    lf = long_form(df, cols, keys).where(F.col("value").isNotNull())
    rows = (lf.groupBy(*keys, "feature")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                 F.max("value").alias("hi"), F.stddev_samp("value").alias("sd"))
            .collect())
    out = []
    for r in rows:
        if r["n"] < 2 or not r["sd"] or r["sd"] <= 0:
            continue
        h = r["sd"] * r["n"] ** (-0.2)
        out.append({"keys": tuple(r[k] for k in keys), "feature": r["feature"], "n": r["n"],
                    "lo": r["lo"] - 3 * h, "hi": r["hi"] + 3 * h, "h": h})
    return out


def kernel_density(df: DataFrame, cols, keys=(), key_types=(), grid: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of each feature (per group of ``keys``) on an evenly spaced grid.

    density(x) = sum_v exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi)); the grid
    runs from min - 3h to max + 3h with ``grid`` points, both ends included.
    """
    spark = df.sparkSession
    params = kde_parameters(df, cols, keys)
    key_fields = [T.StructField(k, t) for k, t in zip(keys, key_types)]
    out_schema = T.StructType(key_fields + [
        T.StructField("feature", T.StringType()), T.StructField("point", T.IntegerType()),
        T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType())])
    if not params:
        return spark.createDataFrame([], out_schema)
    curves = {}
    for p in params:
        xs = np.linspace(p["lo"], p["hi"], grid)
        curves[(p["keys"], p["feature"])] = (xs, p["h"], p["n"])
    partial_schema = T.StructType(key_fields + [
        T.StructField("feature", T.StringType()), T.StructField("point", T.IntegerType()),
        T.StructField("x", T.DoubleType()), T.StructField("part", T.DoubleType())])
    keys_l = list(keys)

    def partial_sums(batches):
        acc = {}
        for pdf in batches:
            pdf = pdf[pdf["value"].notna()]
            if pdf.empty:
                continue
            for group, sub in pdf.groupby(keys_l + ["feature"], sort=False):
                group = group if isinstance(group, tuple) else (group,)
                curve = curves.get((tuple(group[:-1]), group[-1]))
                if curve is None:
                    continue
                xs, h, _ = curve
                values = sub["value"].to_numpy(dtype=np.float64)
                total = acc.setdefault(group, np.zeros(len(xs)))
                for start in range(0, len(values), 4096):
                    z = (xs[None, :] - values[start:start + 4096, None]) / h
                    total += np.exp(-0.5 * z * z).sum(axis=0)
        for group, total in acc.items():
            xs = curves[(tuple(group[:-1]), group[-1])][0]
            frame = {k: [v] * len(xs) for k, v in zip(keys_l, group[:-1])}
            frame.update({"feature": [group[-1]] * len(xs), "point": np.arange(len(xs), dtype=np.int32),
                          "x": xs, "part": total})
            yield pd.DataFrame(frame)

    lf = long_form(df, cols, keys)
    parts = lf.mapInPandas(partial_sums, partial_schema)
    sums = parts.groupBy(*keys, "feature", "point").agg(F.first("x").alias("x"), F.sum("part").alias("s"))
    norm_rows = [(*p["keys"], p["feature"], float(p["n"] * p["h"] * math.sqrt(2 * math.pi)))
                 for p in params]
    norm_schema = T.StructType(key_fields + [T.StructField("feature", T.StringType()),
                                             T.StructField("norm", T.DoubleType())])
    norms = spark.createDataFrame(norm_rows, norm_schema)
    return (sums.join(F.broadcast(norms), [*keys, "feature"])
            .select(*keys, "feature", "point", "x", (F.col("s") / F.col("norm")).alias("density")))
