"""Hard negatives for contrastive training, found through angles to reference directions.

Every vector's angles to a few fixed directions are stored with it.  By the
triangle inequality, the angle between two vectors lies between the difference
and the sum of their angles to any direction.  Times both norms, the cosines
bound the score of a pair from below and above; only pairs whose bounds reach
into the wanted window are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_segments.llm.columns import store

#: Rows and anchors per block.
ROWS, ANCHORS = 4096, 256
#: Rows or anchors that one task holds at a time, about.
SHELF = 32768
#: Reference directions, and the rows from which they are chosen.
REFERENCES, SAMPLE = 16, 1024
#: Anchors whose bounds are worked out together.
STRIP = 16
#: More than the rounding error of two angles, and of a product of norms relative to it.
ANGLE_SLACK, NORM_SLACK = 1e-7, 1e-12


def matrix_of(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, longer ones are cut to ``width``."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out[:, :width]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector to every unit vector of ``references``; a right angle for zero vectors."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the directions of ``vectors``, each the farthest from those before it."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    unit = vectors[norms > 0] / norms[norms > 0][:, None]
    if not len(unit):
        return np.zeros((0, vectors.shape[1]))
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def score_bounds(angles: np.ndarray, norms: np.ndarray, other_angles: np.ndarray, other_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers that the inner product of each pair is not below and not above."""
    least, far = np.zeros((2, len(norms), len(other_norms)))
    held = np.empty((STRIP, len(other_norms)))
    for at in range(0, len(norms), STRIP):  # a strip of both bounds stays in the processor's cache
        near, wide = least[at:at + STRIP], far[at:at + STRIP]
        gap = held[:len(near)]
        for one, other in zip(angles[at:at + STRIP].T, other_angles.T, strict=True):
            np.abs(np.subtract(one[:, None], other, out=gap), out=gap)
            np.maximum(near, gap, out=near)
            np.abs(np.subtract(one[:, None], math.pi - other, out=gap), out=gap)
            np.maximum(wide, gap, out=wide)
    most = math.pi - far
    product = norms[:, None] * other_norms
    low = product * np.cos(np.minimum(most + ANGLE_SLACK, math.pi)) - product * NORM_SLACK
    high = product * np.cos(np.maximum(least - ANGLE_SLACK, 0)) + product * NORM_SLACK
    return np.ceil(low), np.floor(high)


class Block:
    """Rows that are compared together: ids, labels, vectors, norms and stored angles."""

    def __init__(self, packed: bytes, width: int):
        self.table = pa.ipc.open_stream(packed).read_all()
        self.ids, self.labels = self.table["id"].to_numpy(), self.table["label"].to_numpy()
        self.vectors = matrix_of(self.table["vector"], width)
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.positives = self.table["positives"].to_pylist() if "positives" in self.table.column_names else []
        self.angles = self.table["angles"].combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        if float(np.abs(self.vectors).max(initial=0)) ** 2 * width < 2 ** 52:
            self.vectors = self.vectors.astype(float)  # products of whole numbers stay exact

    def scores(self, rows: Block) -> np.ndarray:
        """Inner product of each vector with each of ``rows``."""
        return (self.vectors @ rows.vectors.T).astype(np.int64)


def _blocks(rows: DataFrame, size: int, references: np.ndarray) -> DataFrame:
    """(packed): up to ``size`` rows each, with their angles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                if sum(b.num_rows for b in held) + some.num_rows > size:
                    yield block(held)
                    held = []
                held.append(some)
        if held:
            yield block(held)

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        angles = angles_to(matrix_of(table["vector"], references.shape[1]), references)
        table = table.append_column("angles", pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), len(references)))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        return pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["packed"])

    return rows.mapInArrow(pack, "packed binary")


def _shelved(blocks: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """``blocks`` with their own shelf, copied for every shelf of the other side."""
    shelf = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_own)).cast("int")
    return blocks.select("packed", shelf.alias(own)).select("packed", own, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))


def _compare(anchors: DataFrame, n_anchors: int, blocks: DataFrame, n_rows: int, references: np.ndarray,
             find: Callable[[Block, Block], Iterator[tuple[np.ndarray, ...]]], columns: str) -> DataFrame:
    """The columns that ``find`` yields for every block of ``anchors`` with every one of ``blocks``, a stored table (packed).

    One shelf of anchors meets one shelf of rows at a time.  Both have a
    largest size, so no task and no broadcast grows with the table.
    """
    width, names = references.shape[1], [c.split()[0] for c in columns.split(", ")]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def visit(asking: pa.Table, waiting: pa.Table) -> pa.Table:
        out, askers = [], [Block(packed.as_py(), width) for packed in asking["packed"]]
        for packed in waiting["packed"]:
            rows = Block(packed.as_py(), width)
            for asker in askers:
                out += [pa.record_batch([pa.array(x, pa.int64()) for x in found], names) for found in find(asker, rows)]
        return pa.Table.from_batches(out, schema)

    cores = anchors.sparkSession.sparkContext.defaultParallelism
    n_asking, n_waiting = n_anchors // SHELF + 1, max(n_rows // SHELF + 1, min(n_rows // ROWS + 1, 4 * cores))
    asked = _shelved(_blocks(anchors, ANCHORS, references), "asking", n_asking, "waiting", n_waiting)
    rows = _shelved(blocks, "waiting", n_waiting, "asking", n_asking)
    return asked.groupBy("asking", "waiting").cogroup(rows.groupBy("asking", "waiting")).applyInArrow(visit, columns)


def _best(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows of highest score per key, ties to the smaller id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _top(scores: np.ndarray, able: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of the ``k`` highest ``able`` scores of every line, ties to the smaller of ``ids``."""
    if scores.shape[1] > k:
        kept = np.where(able, scores, np.iinfo(np.int64).min)
        able = able & (kept >= np.partition(kept, -k, axis=1)[:, -k, None])
    line, of = np.nonzero(able)
    order = np.lexsort((ids[of], -scores[line, of], line))
    line, of = line[order], of[order]
    best = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[best], of[best]


def nearest_of_label(k: int) -> Callable[[Block, Block], Iterator[tuple[np.ndarray, ...]]]:
    """Finds (anchor, row, score) for the ``k`` best rows of each anchor's own label."""
    def find(asking: Block, rows: Block) -> Iterator[tuple[np.ndarray, ...]]:
        low, high = score_bounds(asking.angles, asking.norms, rows.angles, rows.norms)
        same = (asking.labels[:, None] == rows.labels) & (asking.ids[:, None] != rows.ids)
        low[~same] = -np.inf
        bar = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        able = same & (high >= bar[:, None])
        if able.any():
            scores = asking.scores(rows)
            line, of = _top(scores, able, rows.ids, k)
            yield asking.ids[line], rows.ids[of], scores[line, of]

    return find


def best_in_windows(k: int, least: int, most: int) -> Callable[[Block, Block], Iterator[tuple[np.ndarray, ...]]]:
    """Finds (anchor, positive, positive score, row, score) for the ``k`` best rows of other labels in each positive's window."""
    def find(asking: Block, rows: Block) -> Iterator[tuple[np.ndarray, ...]]:
        low, high = score_bounds(asking.angles, asking.norms, rows.angles, rows.norms)
        other = (asking.labels[:, None] != rows.labels) & (asking.ids[:, None] != rows.ids)
        known, scores = asking.positives, None
        for nth in range(max(map(len, known), default=0)):
            having = np.array([at for at, of in enumerate(known) if len(of) > nth])
            ids, near = np.array([[known[at][nth]["id"], known[at][nth]["score"]] for at in having]).T
            bottom, top = -(-least * near // 100)[:, None], (most * near // 100)[:, None]
            able = other[having] & (high[having] >= bottom) & (low[having] <= top)
            if not able.any():
                continue
            scores = asking.scores(rows) if scores is None else scores
            reached = scores[having]
            line, of = _top(reached, able & (reached >= bottom) & (reached <= top), rows.ids, k)
            yield asking.ids[having[line]], ids[line], near[line], rows.ids[of], reached[line, of]

    return find


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): negatives that score nearly like positives.

    ``vectors`` has (id long, label long, vector array<long>); ``anchors`` is a
    condition on its rows.  An anchor's positives are the ``positives`` other
    rows of its label with the highest inner product.  For each, the best
    ``negatives`` rows of other labels are returned whose score lies between
    ``least`` % and ``most`` % of the positive's.  Ties go to the smaller id.

    Rows with a null take no part; rows that repeat an id count as one, the
    least by label, then vector.  Shorter vectors count as ending in zeros.
    Anchors without positives or negatives give no rows.  Up to SAMPLE rows,
    chosen by hash, reach the session to choose the reference directions.
    """
    known = vectors.where("id is not null and label is not null and vector is not null")
    rows = store(known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*"), "negative-rows")
    size = rows.agg(F.count("*").alias("n"), F.count_if(F.expr(anchors)).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"]
    references = spread_directions(matrix_of(sample, width), REFERENCES)
    if not len(references):
        references = np.eye(1, width)

    blocks = store(_blocks(rows.repartition(size["n"] // ROWS + 1, "id"), ROWS, references), "negative-blocks")
    asking = rows.where(anchors)
    near = _compare(asking, size["anchors"], blocks, size["n"], references, nearest_of_label(positives), "anchor_id long, positive_id long, score long")
    pairs = _best(near, ["anchor_id"], "score", "positive_id", positives)
    wanted = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    asking = store(asking.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "negative-anchors")
    found = _compare(asking, size["anchors"], blocks, size["n"], references, best_in_windows(negatives, least, most),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
