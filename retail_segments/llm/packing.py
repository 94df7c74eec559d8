"""Packing token sequences by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is computed on the
counts per length: at most ``capacity`` lengths and open capacities exist,
however many documents there are.  Every piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, read_documents, store
from retail_segments.llm.tokens import TextTokens

#: Parts into which all pieces are dealt for ranking, besides one per length, and the pieces that make a part worth while.
LANES, IN_LANE = 10_000, 1000
#: Documents tokenized at a time.
BATCH = 2500


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """(id, piece, start, length, ids_crc32, token_ids): the tokens of every document, ``end_id`` last.

    Only documents longer than ``capacity`` are cut, into pieces of that
    length and a shorter last one.  Null and empty texts give the end token
    alone.  Repeated rows give repeated pieces.  ``vocabulary`` is the text of
    a tokenizer file in the JSON format of the tokenizers library.
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit
    numbers; without ``with_ids`` it stands for them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TextTokens.of(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                flat, sizes = tokens.encode(batch.column(1), end_id)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                data = memoryview(flat.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                columns = [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                           pa.array(length), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
                yield pa.record_batch(columns, names[:len(columns)])

    names = ["id", "piece", "start", "length", "ids_crc32", "token_ids"]
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_ids)


class OpenSequences:
    """Sequences with room left, by capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, room: int) -> None:
        node = room + self.width
        self.filled[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences numbered from ``first`` with ``room`` tokens free."""
        self.runs[room].append((first, count))
        self._refresh(room)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` consecutive sequences with exactly ``room`` free: (first, count)."""
        first, count = self.runs[room].pop()
        if count > most:
            self.runs[room].append((first + most, count - most))
            count = most
        self._refresh(room)
        return first, count

    def tightest(self, length: int) -> int | None:
        """The smallest free room of at least ``length``."""
        node = length + self.width
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.width


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, first sequence, offset, count) that place ``counts[length]`` pieces each.

    Longest first, each piece goes to the open sequence it fills most tightly;
    pieces of one length move together wherever the sequences are alike.
    """
    rooms, rows, sequences = OpenSequences(capacity), [], 0
    for length in range(capacity, 0, -1):
        rank, left = 0, int(counts[length])
        while left:
            room = rooms.tightest(length)
            if room is None:
                # A new sequence stays the tightest fit until it is full, so new ones are filled whole.
                count = left // (capacity // length) or 1
                each, first, free = min(capacity // length, left), sequences, capacity
                sequences += count
            else:
                (first, count), each, free = rooms.take(room, left), 1, room
            for _ in range(each):
                rows.append((length, rank, first, capacity - free, count))
                rank, left, free = rank + count, left - count, free - length
            if free:
                rooms.put(free, first, count)
    return rows


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places in as few sequences as best fit finds.

    Lengths lie between 1 and ``capacity``; offsets leave no gaps.  The table
    is stored once in the shared folder.  Pieces of one length are ranked in
    lanes, more of them the more pieces there are; the counts per lane, at
    most ``capacity + LANES`` rows, are all that reaches the session.  Columns
    of ``pieces`` named like a result column are replaced.
    """
    length = column(length_col)
    kept = pieces.drop("sequence_id", "offset", "row_")
    stored = store(kept.withColumn("row_", F.monotonically_increasing_id()), "packing-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in stored.groupBy(length).count().toPandas().itertuples(index=False):
        if not 1 <= size <= capacity:
            raise ValueError(f"length {size} is not between 1 and {capacity}")
        counts[size] = n
    places = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    ranks = (np.cumsum(counts) - counts)[places[:, 0]] + places[:, 1]  # over all lengths, shortest first

    lanes = np.maximum(-(-counts // max(IN_LANE, int(counts.sum()) // LANES)), 1)
    firsts = np.cumsum(lanes) - lanes
    lane = F.get(F.lit(firsts.tolist()), length) + F.pmod(F.col("row_"), F.get(F.lit(lanes.tolist()), length))
    laned = stored.withColumn("lane_", lane)
    held = np.zeros(lanes.sum(), np.int64)
    for at, n in laned.groupBy("lane_").count().toPandas().itertuples(index=False):
        held[at] = n
    before = np.cumsum(held) - held
    nth = F.row_number().over(Window.partitionBy("lane_").orderBy("row_")) - 1

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lane: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = before[lane] + rank.to_numpy()
        row = np.searchsorted(ranks, at, side="right") - 1
        return pd.DataFrame({"sequence_id": places[row, 2] + at - ranks[row], "offset": places[row, 3]})

    return (laned.withColumn("place_", placed("lane_", nth.cast("long")))
            .select(*[column(c) for c in kept.columns], "place_.*"))


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece; its ids follow from the text."""
    return pack(token_pieces(docs, vocabulary, capacity, with_ids=False).withColumnRenamed("id", "doc_id"), capacity)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens."""
    return packed_documents(read_documents(spark, data_dir), read_vocabulary())
