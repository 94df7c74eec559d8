"""Whitening of embedding vectors from exact sums of squares.

The covariance of two dimensions follows from three variances, those of each
dimension and of their sum: Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2.
Vectors are whole numbers, so every sum of squares is exact at any size, and
rounding starts only with the finished matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, read_documents, store
from retail_segments.llm.search import quantized

#: Vectors worked on at a time.
BATCH = 4096
#: Eigenvalues below this share of the largest count as no variance.
FLAT = 1e-12


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as 64-bit numbers, or as Python's unbounded ones where results up to ``largest`` need them."""
    return values if largest < 2 ** 63 else values.astype(object)


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values.ravel()], pa.decimal128(38, 0))


def _totals(vectors: DataFrame, width: int, measure) -> dict[int, int]:
    """Sums over all vectors of the numbers that ``measure`` returns per matrix, by their position."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                total = total + measure(_rows(batch.column(0).slice(at, BATCH), width)).astype(object)
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(np.arange(len(total))), _decimals(total)], ["at", "total"])

    summed = vectors.select("vector").mapInArrow(add, "at long, total decimal(38,0)").groupBy("at").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    return {r["at"]: int(r["total"]) for r in summed.collect()}


def square_sums(rows: np.ndarray) -> np.ndarray:
    """Per dimension, then per pair of dimensions a < b, the sum of the squares of x[a] and of x[a] + x[b]."""
    rows = _exact(rows, 4 * int(np.abs(rows).max(initial=0)) ** 2 * max(len(rows), 1))
    pairs = [((rows[:, a:a + 1] + rows[:, a + 1:]) ** 2).sum(axis=0) for a in range(rows.shape[1] - 1)]
    return np.concatenate([(rows ** 2).sum(axis=0), *pairs])


@dataclass(frozen=True)
class Whitening:
    """Sums and covariance of ``n`` vectors, and the components with variance, the largest first."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance."""
        return self.variances / np.trace(self.covariance)


def covariance_of(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """Covariance matrix (divisor n) from ``square_sums`` and sums of the same rows, each entry rounded once."""
    width = len(sums)
    spread = [n * q - s * s for q, s in zip(squares, sums, strict=False)]  # n * n * variance
    out, at = np.zeros((width, width)), width
    for a in range(width):
        out[a, a] = Fraction(spread[a], n * n)
        for b in range(a + 1, width):
            both = n * squares[at] - (sums[a] + sums[b]) ** 2
            out[a, b] = out[b, a] = Fraction(both - spread[a] - spread[b], 2 * n * n)
            at += 1
    return out


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Whitening of all rows of ``vectors`` (vector array<long>); None without any.

    Values are centred at the whole number next to their mean before they are
    squared.  The sums, one number per dimension and pair of dimensions, are
    all that reaches the session.  Shorter vectors count as ending in zeros.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size["n"], size["width"]
    if not n or not width:
        return None
    totals = _totals(vectors, width, lambda rows: _exact(rows, int(np.abs(rows).max(initial=0)) * len(rows)).sum(axis=0))
    sums = [totals[k] for k in range(width)]
    centre = np.array([s // n for s in sums])
    squares = _totals(vectors, width, lambda rows: square_sums(rows - centre))
    covariance = covariance_of([squares[k] for k in range(len(squares))], [s - n * int(c) for s, c in zip(sums, centre, strict=True)], n)
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1].T
    kept = variances > FLAT * max(variances[0], 0)
    return Whitening(n, sums, covariance, components[kept], variances[kept])


def whiten(vectors: DataFrame, fitted: Whitening, most: int = 8) -> DataFrame:
    """(id, deviation, whitened) per row of ``vectors`` (id, vector).

    ``whitened`` holds the row's place on up to ``most`` components, scaled to
    variance 1.  ``deviation`` is the exact sum over the dimensions of
    (n * x - sum) squared, n * n times the squared distance from the mean.
    """
    n, sums = fitted.n, fitted.sums
    centre = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    scaled = (fitted.components[:most] / np.sqrt(fitted.variances[:most])[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                near = _rows(batch.column(1), len(sums)) - centre
                largest = len(sums) * (n * (int(np.abs(near).max(initial=0)) + 1)) ** 2
                off = _exact(near, largest) * n - rest
                placed = (near - rest / n) @ scaled
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(placed) + 1, dtype=np.int32) * placed.shape[1]), pa.array(placed.ravel()))
                yield pa.record_batch([batch.column(0), _decimals((off ** 2).sum(axis=1)), lists], ["id", "deviation", "whitened"])

    rows = vectors.select("id", "vector")
    return rows.mapInArrow(project, f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(placed: DataFrame, n: int, width: int) -> float:
    """Largest absolute entry of the covariance of ``placed`` (whitened) minus the identity."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, width)
            products, sums = products + rows.T @ rows, sums + rows.sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(width * width + width)), pa.array(np.concatenate([products.ravel(), sums]))], ["at", "total"])

    total = np.zeros(width * width + width)
    for r in placed.select("whitened").mapInArrow(multiply, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total[r["at"]] = r["total"]
    means = total[width * width:] / n
    return float(np.abs(total[:width * width].reshape(width, width) / n - np.outer(means, means) - np.eye(width)).max())


def whitened_components(vectors: DataFrame, most: int = 8) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row of ``vectors`` and component.

    ``vectors`` has (id, vector array<long>); null and empty vectors take no
    part, rows that repeat count each time.  Components are numbered from 1 by
    falling variance; those without variance are left out, so rows that are
    all alike, and an empty table, give no rows.
    """
    kept = store(vectors.where("vector is not null and size(vector) > 0"), "whitening-vectors")
    fitted = fit_whitening(kept)
    id_type = kept.schema["id"].dataType.simpleString()
    if fitted is None or not len(fitted.variances):
        return kept.sparkSession.createDataFrame([], f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
                                                     "explained double, identity_error double")
    placed = store(whiten(kept, fitted, most), "whitening-places")
    error = identity_error(placed, fitted.n, len(fitted.variances[:most]))
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained[:most]])
    return placed.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings, in 1024ths, on their first 8 whitened components.

    ``deviation`` is a 64-bit number here, null where it does not fit.
    """
    vectors = read_documents(spark, data_dir, "embeddings").select(
        column("vec_id").alias("id"), F.transform(quantized(F.col("embedding"), 1024), lambda x: x + 100000).alias("vector"))
    return whitened_components(vectors).withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as long)"))
