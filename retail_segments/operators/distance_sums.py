"""Sums of the distances from every point of a large set to each of its clusters.

Comparing every two points takes time by the square of their number.  Here
only neighbours are compared one by one:

* points are dealt to regions of space, and each region is halved into cells of
  few points;
* a cell is also described by stand-ins, a few points on a grid over it, each
  carrying a weight for every cluster.  Seen from a distance, their weighted
  distances add up to those of the cell's own points;
* a far cell is therefore read as its stand-ins, and a small cell takes the sums of
  all it sees from afar at its own stand-ins, from which those of its points follow.

Every pair counts.  What the grid polynomials leave out is about ``1e-8`` of a
sum at most.  A region is one task, which reads the points of the cells around
it and the stand-ins of all others, merged into ever larger cells.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_segments.operators.common import materialize

# More than the rounding error of a squared distance, relative to the squares it is made of.
ROUNDING = 1e-14
# Stand-ins along the longest side of a cell.
GRID = 10
# A cell's stand-ins are used across gaps of more than this many times its diagonal.
GAP = 0.6
# Points compared at a time, so that their distances stay in the processor's cache.
STRIP_ROWS, NEAR_ROWS = 64, 1024
# Cells of a region, and points per region that decide on the borders between regions.
CELLS = 16
BORDER_POINTS = 128


def _factors(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matrices whose product holds the squared distance of each row of ``one`` to each of ``other``.

    Squares are taken from a point of ``one``, so rounding is relative to its
    extent; what could be rounding alone becomes negative, as for equal points.
    """
    one, other = one - one[len(one) // 2], other - one[len(one) // 2]
    squares = np.square(one).sum(axis=1)
    left = np.column_stack([-2 * one, squares - ROUNDING * squares.max(), np.ones(len(one))])
    return left, np.vstack([other.T, np.ones(len(other)), np.square(other).sum(axis=1)])


def _roots(squares: np.ndarray) -> np.ndarray:
    np.maximum(squares, 0, out=squares)
    return np.sqrt(squares, out=squares)


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``one`` to each of ``other``, from one matrix product."""
    left, right = _factors(one, other)
    return _roots(left @ right)


def _sums(one: np.ndarray, other: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted distances of each row of ``one`` to all of ``other``, added up per column of ``weights``."""
    left, right = _factors(one, other)
    total = np.zeros((len(one), weights.shape[1]))
    for r in range(0, len(other), NEAR_ROWS):
        near, weight = right[:, r:r + NEAR_ROWS], weights[r:r + NEAR_ROWS]
        for q in range(0, len(one), STRIP_ROWS):
            total[q:q + STRIP_ROWS] += _roots(left[q:q + STRIP_ROWS] @ near) @ weight
    return total


def _cut(x: np.ndarray) -> tuple[int, float] | None:
    """(axis, value) that halves the points across their longest side; None if all are equal."""
    sides = np.ptp(x, axis=0)
    axis = int(sides.argmax())
    if sides[axis] == 0:
        return None
    at = x[:, axis]
    middle = np.median(at)
    return axis, float(middle if middle < at.max() else at[at < middle].max())


def _region(x: np.ndarray, names: list[str], numbers) -> Column:
    """Number of a point's region; ``x`` is a sample of the points, which only decides on the borders."""
    cut = _cut(x) if len(x) > BORDER_POINTS else None
    if cut is None:
        return F.lit(next(numbers))
    low = x[:, cut[0]] <= cut[1]
    return (F.when(F.col(names[cut[0]]) <= F.lit(cut[1]), _region(x[low], names, numbers))
            .otherwise(_region(x[~low], names, numbers)))


def _cells(x: np.ndarray, rows: int) -> tuple[list[np.ndarray], list[int]]:
    """Places of the points of each cell, and the number of the first of its two halves (-1: not halved)."""
    cells, halves = [np.arange(len(x))], []
    for at in cells:
        cut = _cut(x[at]) if len(at) > rows else None
        halves.append(-1 if cut is None else len(cells))
        if cut is not None:
            low = x[at, cut[0]] <= cut[1]
            cells += [at[low], at[~low]]
    return cells, halves


def _knots(low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Chebyshev knots in [-1, 1] per axis; short sides need fewer for the same precision."""
    sides = high - low
    with np.errstate(divide="ignore"):
        thinner = np.log(max(sides.max(), np.finfo(float).tiny) / sides)
    counts = np.maximum(np.ceil(GRID * np.log(4) / (np.log(4) + thinner)), 1).astype(int)
    return [np.cos(np.pi * (np.arange(n) + 0.5) / n) for n in counts]


def stand_ins(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Points of the grid over a cell."""
    axes = [(a + b) / 2 + (b - a) / 2 * knots for a, b, knots in zip(low, high, _knots(low, high), strict=True)]
    return np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, len(axes))


def shares(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Share of each stand-in (column) in each point (row): its Lagrange polynomial there."""
    result = np.ones((len(x), 1))
    for i, knots in enumerate(_knots(low, high)):
        side = high[i] - low[i]
        at = np.clip((2 * x[:, i] - low[i] - high[i]) / side, -1, 1) if side > 0 else np.zeros(len(x))
        order = np.arange(1, len(knots))
        waves = np.cos(np.arccos(at)[:, None] * order) @ np.cos(np.arccos(knots)[:, None] * order).T
        result = (result[:, :, None] * ((1 + 2 * waves) / len(knots))[:, None, :]).reshape(len(x), -1)
    return result


def partners(cells: pd.DataFrame, targets: np.ndarray) -> pd.DataFrame:
    """Cells that together hold every point once for each of ``targets``.

    ``condensed`` tells that the cell is far enough for its stand-ins to speak for
    it, ``distant`` that the target is small enough to be seen through its own.
    """
    low, high, half = np.stack(cells["low"]), np.stack(cells["high"]), cells["half"].to_numpy()
    size = GAP * np.linalg.norm(high - low, axis=1)
    roots = np.flatnonzero(cells["cell"] == 0)
    one, other = np.repeat(targets, len(roots)), np.tile(roots, len(targets))
    found = []
    while len(one):
        gap = np.linalg.norm(np.maximum(np.maximum(low[one] - high[other], low[other] - high[one]), 0), axis=1)
        pairs = pd.DataFrame({"target": one, "number": other, "condensed": gap > size[other], "distant": gap > size[one]})
        taken = pairs["condensed"] | (half[other] < 0)
        found.append(pairs[taken])
        one, other = np.repeat(one[~taken], 2), (half[other[~taken]][:, None] + [0, 1]).ravel()
    return pd.concat(found, ignore_index=True)


def sums_by_region(points: DataFrame, n_points: int, labels: list[str], xs: list[str], weight: str,
                   blocks: list[tuple[str, int]], names: list[str], cell_rows: int) -> DataFrame:
    """``points`` with the sum of weighted distances to each of ``blocks``, pairs (label column, cluster), in ``names``."""
    spark = points.sparkSession
    d, columns = len(xs), [*xs, *labels, weight]

    def members(table: np.ndarray) -> np.ndarray:
        return np.column_stack([np.where(table[:, columns.index(label)] == cluster, table[:, -1], 0.0)
                                for label, cluster in blocks])

    def describe(pdf: pd.DataFrame) -> pd.DataFrame:
        table = pdf[columns].to_numpy(dtype=np.float64)
        cells, halves = _cells(table[:, :d], cell_rows)
        rows = []
        for number, (at, half) in enumerate(zip(cells, halves, strict=True)):
            held = table[at]
            low, high = held[:, :d].min(axis=0), held[:, :d].max(axis=0)
            weights = sum(shares(part[:, :d], low, high).T @ members(part)
                          for part in np.array_split(held, len(held) // NEAR_ROWS + 1))
            rows.append((pdf["region"].iloc[0], number, half, low, high, held.T.tobytes() if half < 0 else None,
                         weights.T.tobytes()))
        return pd.DataFrame(rows, columns=["region", "cell", "half", "low", "high", "points", "weights"])

    wanted = BORDER_POINTS * max(1, n_points // (CELLS * cell_rows))
    sample = (points.where(F.pmod(F.xxhash64(*xs), F.lit(1 << 40)) < F.lit(int((1 << 40) * min(1.0, wanted / n_points))))
              .select(*xs).toPandas().to_numpy(dtype=np.float64).reshape(-1, d))
    numbers = iter(range(len(sample) + 1))
    region = _region(sample, xs, numbers)
    n_regions = next(numbers)
    stored = materialize(
        points.withColumn("region", region).repartitionById(n_regions, "region").groupBy("region").applyInPandas(
            describe, "region int, cell int, half int, low array<double>, high array<double>, points binary, weights binary"),
        "cells")

    cells = (stored.select("region", "cell", "half", "low", "high").toPandas()
             .sort_values(["region", "cell"], ignore_index=True))
    start = cells.index.to_numpy() - cells["cell"].to_numpy()
    cells["half"] = np.where(cells["half"] < 0, -1, cells["half"] + start)
    needed = []
    for target, held in cells[cells["half"] < 0].groupby("region"):
        needed.append(partners(cells, held.index.to_numpy())[["number", "condensed"]].drop_duplicates().assign(target=target))
    needed = pd.concat(needed).join(cells[["region", "cell"]], on="number")
    needs = spark.createDataFrame(pa.Table.from_pandas(needed, preserve_index=False))
    schema = T.StructType([*(points.schema[c] for c in columns), *(T.StructField(c, T.DoubleType()) for c in names)])

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = np.stack(cells["low"]), np.stack(cells["high"])
        tables, given = {}, {}
        for number, condensed, data in zip(pdf["number"], pdf["condensed"], pdf["data"], strict=True):
            if condensed:
                at, weights = stand_ins(low[number], high[number]), np.frombuffer(data).reshape(len(blocks), -1).T
            else:
                table = tables[number] = np.frombuffer(data).reshape(len(columns), -1).T
                at, weights = table[:, :d], members(table)
            used = np.flatnonzero(weights.any(axis=0))
            given[number, condensed] = tuple(used), at, weights[:, used]

        def seen_from(x: np.ndarray, others: pd.DataFrame) -> np.ndarray:
            alike = defaultdict(list)  # cells with points of the same clusters are read as one
            for key in zip(others["number"], others["condensed"], strict=True):
                used, *held = given[key]
                alike[used].append(held)
            total = np.zeros((len(x), len(blocks)))
            for used, held in alike.items():
                at, weights = map(np.concatenate, zip(*held, strict=True))
                total[:, list(used)] += _sums(x, at, weights)
            return total

        results = []
        targets = np.flatnonzero((cells["region"] == pdf["target"].iloc[0]) & (cells["half"] < 0))
        for target, others in partners(cells, targets).groupby("target"):
            table = tables[target]
            x, a, b = table[:, :d], low[target], high[target]
            total = seen_from(x, others[~others["distant"]])
            total += shares(x, a, b) @ seen_from(stand_ins(a, b), others[others["distant"]])
            results.append(np.column_stack([table, total]))
        return pd.DataFrame(np.concatenate(results), columns=[*columns, *names]).astype(dict.fromkeys([*labels, weight], "int64"))

    return (stored.join(F.broadcast(needs), ["region", "cell"])
            .select(F.col("target").cast("int"), "number", "condensed",
                    F.when(F.col("condensed"), F.col("weights")).otherwise(F.col("points")).alias("data"))
            .repartitionById(n_regions, "target").groupBy("target").applyInPandas(compare, schema))
