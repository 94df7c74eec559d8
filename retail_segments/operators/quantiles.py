"""Exact order statistics on a distributed column.

Spark's ``percentile`` interpolates and keeps every distinct value of a
group in one aggregation buffer, ``percentile_disc`` and ``ntile`` use other
ranks, and ``percentile_approx`` is approximate.  The scores need the value
at an exact zero-based sorted position, so this module selects it:

1. count each distinct value (a distributed aggregation with map-side combine);
2. if at most ``max_collect`` distinct values remain in the search range,
   bring those (value, count) pairs to the driver and walk the running count;
3. otherwise cut the range at approximate splitters, count rows per piece,
   keep only the pieces that contain a wanted position, and repeat.

Every step moves a bounded number of rows to the driver; the answer is exact.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLLECT = 50_000
PIECES = 64


def nearest_rank_positions(n: int, probs) -> list[int]:
    """Zero-based positions round((n - 1) * p), halves to even, computed exactly."""
    out = []
    for p in probs:
        exact = Fraction(n - 1) * Fraction(str(p))
        out.append(int(round(exact)))
    return out


class _Range:
    """Value range (lo, hi]: lo exclusive, hi inclusive; None is unbounded."""

    def __init__(self, lo=None, hi=None, below=0):
        self.lo, self.hi, self.below = lo, hi, below

    def condition(self, c):
        cond = F.lit(True)
        if self.lo is not None:
            cond = cond & (c > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (c <= F.lit(self.hi))
        return cond


def _resolve(rows, positions, below):
    """Values at ``positions`` from sorted (value, count) rows starting at rank ``below``."""
    result = {}
    wanted = sorted(set(positions))
    i = 0
    seen = below
    for value, count in rows:
        seen += count
        while i < len(wanted) and wanted[i] < seen:
            result[wanted[i]] = value
            i += 1
        if i == len(wanted):
            break
    return result


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, _n) per distinct non-null value of ``col``."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n")))


def values_at_positions(df: DataFrame, col: str, positions_for_n,
                        max_collect: int = MAX_COLLECT, pieces: int = PIECES):
    """Exact values at zero-based ascending positions of the non-null values of ``col``.

    ``positions_for_n`` maps the non-null count n to the wanted positions.
    Returns (n, {position: value}).  With n = 0 the dict is empty.
    """
    vc = value_counts(df, col)
    head = vc.limit(max_collect + 1).collect()
    if len(head) <= max_collect:
        rows = sorted((r["_v"], r["_n"]) for r in head)
        n = sum(c for _, c in rows)
        if n == 0:
            return 0, {}
        positions = positions_for_n(n)
        return n, _resolve(rows, positions, 0)

    vc = vc.persist()
    try:
        n = vc.agg(F.sum("_n")).first()[0]
        positions = positions_for_n(n)
        found = {}
        pending = {_key(_Range()): (_Range(), sorted(set(positions)))}
        while pending:
            nxt = {}
            for rng, wanted in pending.values():
                sub = vc.where(rng.condition(F.col("_v")))
                head = sub.limit(max_collect + 1).collect()
                if len(head) <= max_collect:
                    rows = sorted((r["_v"], r["_n"]) for r in head)
                    found.update(_resolve(rows, wanted, rng.below))
                    continue
                probs = [i / pieces for i in range(1, pieces)]
                splitters = sub.agg(
                    F.percentile_approx("_v", probs, 10_000).alias("s")).first()["s"]
                splitters = sorted(set(splitters))
                piece = sum((F.col("_v") > F.lit(s)).cast("int") for s in splitters)
                sizes = dict((r["p"], r["c"]) for r in
                             sub.groupBy(piece.alias("p")).agg(F.sum("_n").alias("c")).collect())
                bounds = [rng.lo] + splitters + [rng.hi]
                start = rng.below
                for p in range(len(splitters) + 1):
                    size = sizes.get(p, 0)
                    inside = [w for w in wanted if start <= w < start + size]
                    if inside:
                        child = _Range(bounds[p], bounds[p + 1], start)
                        nxt.setdefault(_key(child), (child, []))[1].extend(inside)
                    start += size
            pending = nxt
        return n, found
    finally:
        vc.unpersist()


def _key(rng: _Range):
    return (repr(rng.lo), repr(rng.hi))


def nearest_quantiles(df: DataFrame, col: str, probs) -> list:
    """Values at positions round((n - 1) * p) (halves to even), one per p; real data values."""
    probs = list(probs)
    n, found = values_at_positions(df, col, lambda n: nearest_rank_positions(n, probs))
    if n == 0:
        return [None] * len(probs)
    return [found[pos] for pos in nearest_rank_positions(n, probs)]


def interpolated_quantiles(df: DataFrame, col: str, probs) -> list:
    """Linear-interpolation quantiles at sorted position (n - 1) * p, as floats."""
    probs = list(probs)

    def positions(n):
        out = []
        for p in probs:
            x = (n - 1) * p
            out += [math.floor(x), math.ceil(x)]
        return out

    n, found = values_at_positions(df, col, positions)
    if n == 0:
        return [None] * len(probs)
    result = []
    for p in probs:
        x = (n - 1) * p
        lo, hi = math.floor(x), math.ceil(x)
        vlo, vhi = float(found[lo]), float(found[hi])
        result.append(vlo + (vhi - vlo) * (x - lo))
    return result


def median(df: DataFrame, col: str):
    """Median with the mean of the two middle values for an even count."""
    return interpolated_quantiles(df, col, [0.5])[0]
