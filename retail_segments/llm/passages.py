"""Removal of every byte that lies in a long string found more than once in the corpus.

Every string of the given length has an anchor: the part of it, a third as
long, whose hash is least.  Equal strings have equal anchors, so only strings
of one anchor need comparing.  Neighbouring strings mostly share theirs and
travel as one run of text.  The runs of an anchor meet in a suffix array; of
runs that are equal as a whole, as copies of documents give, two go there and
the answer holds for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, maybe_wanted, read_documents, store
from retail_segments.llm.suffixes import repeated_starts

#: Length in bytes from which on a repeated string is removed.
LENGTH = 400
#: Bytes of text sorted together.
SORTED = 1 << 18
#: Anchors with more different runs than this have their strings counted by hash, spread over all tasks.
RUNS = 500
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0 to ``n`` of the base and of its inverse."""
    return [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, x, np.uint64)])) for x in (_BASE, _INVERSE)]


#: Texts up to this length share their powers.
SHORT = 1 << 16
_SHORT_POWERS = _powers(SHORT)


def string_hashes(data: bytes, length: int = LENGTH) -> np.ndarray:
    """64-bit hash of the string of ``length`` bytes that starts at each place."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.int64)
    power, inverse = _SHORT_POWERS if n <= SHORT else _powers(n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * power[:n])])
    value = (sums[length:] - sums[:-length]) * inverse[:n - length + 1]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (value ^ (value >> np.uint64(32))).view(np.int64)


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(begin, count, anchor, again) of the runs of strings of ``length`` bytes that share their anchor.

    A run covers ``count`` neighbouring starts; ``again`` tells that its anchor
    occurs more than once in it, so it may repeat a string by itself.
    """
    part = max(length // 3, 1)
    width = length - part + 1
    hashes = string_hashes(data, part)
    n = len(data) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(bool)
    blocks = np.full(-(-len(hashes) // width) * width, np.iinfo(np.int64).max)
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = np.minimum(from_here[:n], to_here[width - 1:width - 1 + n])
    begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    pieces = -(-(np.append(begin[1:], n) - begin) // width)  # periodic text would give runs without end
    begin = np.repeat(begin, pieces) + width * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    count = np.append(begin[1:], n) - begin
    ordered = np.sort(hashes)
    again = np.isin(anchor[begin], ordered[1:][ordered[1:] == ordered[:-1]])
    for k in np.flatnonzero(again).tolist():
        again[k] = np.count_nonzero(hashes[begin[k]:begin[k] + count[k] + width - 1] == anchor[begin[k]]) > 1
    return begin, count, anchor[begin], again


def _runs(keyed: DataFrame, length: int) -> DataFrame:
    """(id, text_key, begin, count, anchor, content, again) of every run; ``content`` is a hash of its text."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, contents = [], []
            for text in batch.column(2):
                data = (text.as_py() or "").encode()
                found.append(anchored_runs(data, length))
                contents += [int.from_bytes(hashlib.blake2b(data[b:b + c + length - 1], digest_size=8).digest(), "little", signed=True)
                             for b, c in zip(found[-1][0].tolist(), found[-1][1].tolist(), strict=True)]
            if found:
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                begin, count, anchor, again = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(begin.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(contents, pa.int64()), pa.array(again)],
                    ["id", "text_key", "begin", "count", "anchor", "content", "again"])

    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(runs, f"id {kind}, text_key long, begin int, count int, anchor long, content long, again boolean")


def _run_texts(keyed: DataFrame, contents: DataFrame, length: int) -> DataFrame:
    """(anchor, content, n_runs, run) with the text of each row of ``contents``."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_py().encode()
                begin, count, *rest = runs.values.flatten()
                cut = [data[b:b + c + length - 1] for b, c in zip(begin.to_pylist(), count.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(cut, pa.binary())], ["anchor", "content", "n_runs", "run"])

    wanted = store(contents.groupBy("at.id", "at.text_key").agg(
        F.collect_list(F.struct("at.begin", "at.count", "anchor", "content", "n_runs")).alias("runs")).toDF("of", "key", "runs"), "run-places")
    held = maybe_wanted(keyed, "text_key", wanted, "key")
    return (held.join(wanted, held["id"].eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key"))).select("text", "runs")
            .mapInArrow(texts, "anchor long, content long, n_runs long, run binary"))


def _repeats(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, content, spans) of the runs with strings found more than once; spans of starts, ends excluded."""
    def ranges(repeated: np.ndarray) -> list[dict[str, int]]:
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).tolist()
        return [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]

    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def compare(table: pa.Table) -> pa.Table:
        spans = [ranges(repeated) for repeated in repeated_starts(table["run"].to_pylist(), length)]
        return pa.table({"anchor": table["anchor"], "content": table["content"], "spans": pa.array(spans, kind)})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts in batch.column(2):
                at = starts.values.to_numpy()
                repeated = np.zeros(at.max() + 1, bool)
                repeated[at] = True
                spans.append(ranges(repeated))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(spans, kind)], ["anchor", "content", "spans"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array([string_hashes(run, length) for run in batch.column(2).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), hashes], ["anchor", "content", "hashes"])

    groups = (texts.agg(F.sum(F.length("run"))).first()[0] or 0) // SORTED + 1
    sorted_together = (texts.where(F.col("n_runs") <= RUNS).select("anchor", "content", "run")
                       .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
                       .applyInArrow(compare, "anchor long, content long, spans array<struct<start int, stop int>>"))
    places = (texts.where(F.col("n_runs") > RUNS).select("anchor", "content", "run").mapInArrow(strings, "anchor long, content long, hashes array<long>")
              .select("anchor", "content", F.posexplode("hashes").alias("start", "hash")))
    several = places.groupBy("anchor", "hash").count().where("count > 1").select("anchor", "hash")
    starts = places.join(several, ["anchor", "hash"]).groupBy("anchor", "content").agg(F.collect_set("start").alias("starts"))
    counted = starts.mapInArrow(merged, "anchor long, content long, spans array<struct<start int, stop int>>")
    return sorted_together.where(F.size("spans") > 0).union(counted)


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """(id, text_key, spans): starts of strings found more than once, for the rows (id, text_key, text) that have any."""
    runs = store(_runs(keyed, length), "runs")
    anchors = store(runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
                    .where("n > 1 or again").select("anchor"), "repeated-anchors")
    near = store(maybe_wanted(runs, "anchor", anchors, "anchor").join(anchors, "anchor"), "repeated-runs")

    # Two texts stand for all copies of a run, so that a suffix array sees that it is repeated.
    place = F.struct("id", "text_key", "begin", "count")
    contents = store(near.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(place).alias("first"), F.max(place).alias("last")), "run-contents")
    contents_of = contents.groupBy("anchor").agg(F.count("*").alias("n_runs"))
    places = contents.select("anchor", "content", F.explode(
        F.when(F.col("copies") > 1, F.array("first", "last")).otherwise(F.array("first"))).alias("at"))
    texts = store(_run_texts(keyed, places.join(contents_of, "anchor"), length), "run-texts")
    answers = _repeats(texts, length).dropDuplicates(["anchor", "content"])
    spans = near.join(answers, ["anchor", "content"]).select("id", "text_key", "begin", F.explode("spans").alias("span"))
    return spans.groupBy("id", "text_key").agg(F.collect_set(F.struct(
        (F.col("begin") + F.col("span.start")).alias("start"), (F.col("begin") + F.col("span.stop")).alias("stop"))).alias("spans"))


def drop_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) per row of ``docs``; ``kept`` holds the remaining bytes.

    A byte goes when a string of ``length`` bytes over it also starts anywhere
    else, in the same text or another; all copies go, and overlaps count.
    Texts are UTF-8 and never matched across their ends; a null text is empty.
    Repeated rows are copies of each other.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, stop = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, stop - 1 + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select(column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("text_key"), column(text_col).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    spans = store(repeated_spans(keyed, length), "repeated-strings").toDF("of", "key", "spans")
    joined = keyed.join(spans, keyed["id"].eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select("id", "text", "spans").mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in strings of 400 bytes found more than once."""
    return drop_passages(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
