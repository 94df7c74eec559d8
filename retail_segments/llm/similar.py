"""Exact similarity join of documents on their sets of word shingles.

Sets are ordered by how common their shingles are, so similar sets share one
of their first, rare shingles.  Each of those has a list of the sets that hold
it, with their positions; entries too far back to reach the threshold are
skipped.  The set at the front of a list is compared with the others first,
and its answers settle most of the remaining comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, maybe_wanted, read_documents, store, unused
from retail_segments.llm.components import connected_components

#: Counters of the frequency sketch, shared by shingles of equal low hash bits.
COUNTERS = 1 << 18
#: Documents turned into sets at a time.
BATCH = 400
#: Classes of shingles that each set counts, for a cheap upper bound on what two sets share.
CLASSES = 256
#: Bits of the map of listed shingles that every task holds.
LISTED_BITS = 1 << 26


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit hash) of every shingle, repeats included.

    Texts with fewer words than ``width`` have one shingle of all their words.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    filled = words.dictionary.to_numpy(zero_copy_only=False)
    codes = pd.util.hash_array(filled, categorize=False)[words.indices.to_numpy()] if len(filled) else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    keep = codes != 0 if not len(codes) else pc.not_equal(pc.binary_length(words.dictionary), 0).to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
    codes, doc = codes[keep], doc[keep]
    counts = np.bincount(doc, minlength=len(split))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(doc))  # words from here to the text's end
    first = np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, bool)
    held = np.minimum(left, width)
    out = np.zeros(len(codes), np.uint64)
    for k in range(width):
        following = np.concatenate([codes[k:], np.zeros(min(k, len(codes)), np.uint64)])
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(held > k, following, np.uint64(k))
    whole = (left >= width) | first
    return doc[whole], _mixed(out[whole])


def shingle_sets(texts: pa.Array, width: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every distinct shingle, each text's rarest first."""
    doc, code = shingle_hashes(texts, width)
    rank = (doc.astype(np.int64) << 40) | np.minimum(common[(code & np.uint64(COUNTERS - 1)).astype(np.int64)], (1 << 40) - 1)
    order = np.lexsort((code, rank))
    doc, code = doc[order], code[order]
    own = np.concatenate([[True], (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])]) if len(doc) else np.zeros(0, bool)
    return doc[own], code[own]


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def shingle_frequencies(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """Occurrences over the whole corpus per counter; COUNTERS numbers reach the session."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                _, code = shingle_hashes(whole.column(0).slice(at, BATCH), width)
                total += np.bincount((code & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = (docs.select(column(text_col)).mapInArrow(count, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    common = np.zeros(COUNTERS, np.int64)
    common[counted["counter"]] = counted["n"]
    return common


def _profiles(keyed: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """(id, text_key, node, size, prefix, marks): a hash of each set, its size, the shingles that lists need, and its count per class."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                doc, code = shingle_sets(batch.column("text"), width, common)
                size = np.bincount(doc, minlength=batch.num_rows)
                start = np.cumsum(size) - size
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(code))])
                node = _mixed(sums[start + size] - sums[start] + size.astype(np.uint64))
                held = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
                prefix = code[np.arange(len(code)) - start[doc] < held[doc]]
                classes = np.bincount(doc * CLASSES + (code % np.uint64(CLASSES)).astype(np.int64), minlength=batch.num_rows * CLASSES)
                marks = [row.tobytes() for row in classes.astype("<u4").reshape(-1, CLASSES)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_key"), pa.array(node.view(np.int64)), pa.array(size.astype(np.int32)),
                     _lists(held, prefix), pa.array(marks, pa.binary())], ["id", "text_key", "node", "size", "prefix", "marks"])

    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(profile, f"id {kind}, text_key long, node long, size int, prefix array<long>, marks binary")


def _sets(keyed: DataFrame, width: int, common: np.ndarray) -> DataFrame:
    """(node, shingles) for rows (node, text)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                doc, code = shingle_sets(batch.column("text"), width, common)
                yield pa.RecordBatch.from_arrays([batch.column("node"), _lists(np.bincount(doc, minlength=batch.num_rows), code)],
                                                 ["node", "shingles"])

    return keyed.select("node", "text").mapInArrow(sets, "node long, shingles array<long>")


def _entries(nodes: DataFrame) -> DataFrame:
    """(token, node, size, pos) of every prefix shingle that several sets list.

    A map of those shingles goes to every task, so most of the others are
    dropped before they are shuffled; it has a fixed size and never drops one
    that is listed.
    """
    listed = nodes.select(F.explode("prefix").alias("token")).groupBy("token").count().where("count > 1").select("token")
    listed = store(listed, "join-listed")
    slot = F.pmod("token", F.lit(LISTED_BITS)) + 1  # buckets and positions count from 1
    maps = listed.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    held = np.zeros(LISTED_BITS // 8, np.uint8)
    for bucket, bits in maps.toPandas().itertuples(index=False):
        held[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
            token = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            pos = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = token & np.int64(LISTED_BITS - 1)
            kept = np.flatnonzero(held[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            of = pa.array(row[kept])
            yield pa.record_batch([pa.array(token[kept]), batch.column("node").take(of), batch.column("size").take(of), pa.array(pos[kept].astype(np.int32))],
                                  ["token", "node", "size", "pos"])

    rows = nodes.select("node", "size", "prefix").mapInArrow(entries, "token long, node long, size int, pos int")
    return rows.join(listed, "token")


def _needed(one: Column, other: Column, percent: int) -> Column:
    """Shingles that sets of these sizes must share."""
    return F.ceil((one + other) * percent / (100 + percent))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sets whose first common shingle has these positions can still share enough.

    ``reach`` is the position filter solved for the other set's size.
    """
    return (F.col(f"{x}.reach") >= percent * F.col(f"{y}.size")) & (F.col(f"{y}.reach") >= percent * F.col(f"{x}.size"))


def _able(postings: DataFrame, percent: int) -> DataFrame:
    """``postings`` (token, node, size, pos) with ``reach``, without entries that no other entry of their list can match."""
    reached = postings.withColumn("reach", 100 * F.col("size") - (100 + percent) * F.col("pos"))
    bounds = reached.groupBy("token").agg(F.min("size").alias("smallest"), F.max("reach").alias("furthest"))
    near = (reached.join(bounds, "token").where((F.col("reach") >= percent * F.col("smallest")) & (F.col("furthest") >= percent * F.col("size")))
            .drop("smallest", "furthest"))
    return near.alias("x").join(near.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.node") != F.col("y.node"))
                                & _may_link("x", "y", percent), "left_semi")


def _possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) whose counts per class do not rule out that they are similar.

    Two sets share at most the smaller count of every class; most sets that
    merely have a passage in common fail this, and are never compared in full.
    """
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, CLASSES) for c in ("marks_a", "marks_b")]
            most, total = np.minimum(*counts).sum(axis=1, dtype=np.int64), (counts[0].astype(np.int64) + counts[1]).sum(axis=1)
            yield batch.filter(pa.array((100 + percent) * most >= percent * total)).select(["a", "b"])

    return (pairs.select("a", "b").join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b")
            .mapInArrow(test, "a long, b long"))


def _shared(pairs: DataFrame, keyed: DataFrame, profiles: DataFrame, width: int, common: np.ndarray) -> DataFrame:
    """``pairs`` (a, b), a stored table, with the sizes of both sets and ``shared``, the number of common shingles.

    Only the texts of these sets are read again.  A row that is repeated in
    the table is reduced to one, so that it does not repeat its set.
    """
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "join-wanted")
    rows = maybe_wanted(profiles.select("node", "id", "text_key"), "node", wanted, "node").join(wanted, "node")
    chosen = store(rows.groupBy("node", "id", "text_key").count().groupBy("node").agg(F.min(F.struct("id", "text_key", "count")).alias("row"))
                   .select("node", "row.*"), "join-chosen")
    texts = maybe_wanted(keyed, "text_key", chosen, "text_key")
    texts = texts.join(chosen, keyed["id"].eqNullSafe(chosen["id"]) & keyed["text_key"].eqNullSafe(chosen["text_key"])).select("node", "text", "count")
    repeated = texts.where("count > 1").groupBy("node").agg(F.first("text").alias("text"))
    sets = store(_sets(texts.where("count = 1").select("node", "text").union(repeated), width, common), "join-sets")
    return (pairs.join(maybe_wanted(sets, "node", pairs, "a").toDF("a", "in_a"), "a")
            .join(maybe_wanted(sets, "node", pairs, "b").toDF("b", "in_b"), "b")
            .select("a", "b", F.size("in_a").alias("size_a"), F.size("in_b").alias("size_b"),
                    F.size(F.array_intersect("in_a", "in_b")).alias("shared")))


def _links(postings: DataFrame, marks: DataFrame, shared: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) that connect every two sets that are similar, directly or through others."""
    front = postings.groupBy("token").agg(F.min(F.struct("pos", "node", "size", "reach")).alias("front"))
    listed = postings.join(front, "token").select("token", F.struct("node", "size", "reach").alias("x"), "front")
    tried = listed.where(F.col("x.node") != F.col("front.node")).where(_may_link("x", "front", percent))
    tries = tried.select(F.col("x.node").alias("a"), F.col("front.node").alias("b")).distinct()
    answers = store(shared(store(_possible(tries, marks, percent), "join-tries")), "join-answers")
    enough = F.col("shared") >= _needed(F.col("size_a"), F.col("size_b"), percent)
    links = answers.where(enough).select("a", "b")

    # What is left: pairs of one list in different components.  At least one of the two lies outside
    # the list's largest component, so a large group of similar sets is not paired with itself.
    roots = connected_components(links)
    known = (listed.withColumn("node", F.col("x.node")).join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")).withColumn("b", F.col("front.node")))
    known = store(known.join(answers.select(F.col("a").alias("node"), "b", "shared"), ["node", "b"], "left").select(
        "token", "x", "root", "front", F.when(F.col("node") == F.col("b"), F.col("x.size")).otherwise(F.col("shared")).alias("shared")), "join-lists")
    largest = (known.groupBy("token", "root").count().groupBy("token")
               .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n"))
    split = known.join(largest, "token")
    rest = split.where("root <> main").where(F.col("x.node") != F.col("front.node")).select("token", "x", "root", "shared", "front")
    others = known.where(F.col("x.node") != F.col("front.node")).select(
        "token", F.col("x").alias("y"), F.col("root").alias("root_y"), F.col("shared").alias("shared_y"))
    pairs = rest.join(others, (rest["token"] == others["token"]) & (F.col("root") != F.col("root_y")) & _may_link("x", "y", percent))
    needed = _needed(F.col("x.size"), F.col("y.size"), percent)
    least = F.col("shared") + F.col("shared_y") - F.col("front.size")
    most = F.least("shared", "shared_y") + F.least(F.col("x.size") - F.col("shared"), F.col("y.size") - F.col("shared_y"))
    derived = store(pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"),
                                 F.when(least >= needed, True).when(most < needed, False).alias("similar"))
                    .groupBy("a", "b").agg(F.max("similar").alias("similar")), "join-pairs")
    open_pairs = store(_possible(derived.where("similar is null"), marks, percent), "join-open")
    checked = shared(open_pairs).where(enough).select("a", "b")
    return links.union(derived.where("similar").select("a", "b")).union(checked)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(id, text_key, n_shingles, group_id, is_first) per row of ``docs``: groups of similar texts.

    Two texts are linked when they share at least ``percent`` % of the distinct
    ``width``-word shingles that either has; ``group_id`` is the smallest id
    reachable by links.  Words are separated by ASCII white space, A-Z count
    as a-z.  A text of fewer words has one shingle of them all; null and empty
    texts have none, are linked with nothing and keep their own id.  Repeated
    rows fall into one group; ``text_key`` is the text's hash.
    """
    keyed = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), F.xxhash64(column(text_col)).alias("text_key"))
    common = shingle_frequencies(docs, text_col, width)
    profiles = store(_profiles(keyed, width, percent, common), "join-profiles")

    # Equal sets are one node of the join.
    nodes = store(profiles.where("size > 0").groupBy("node", "size").agg(F.first("prefix").alias("prefix")), "join-nodes")
    postings = store(_able(store(_entries(nodes), "join-postings"), percent), "join-postings")
    listed = postings.select("node").distinct()
    marks = store(maybe_wanted(profiles.select("node", "marks"), "node", listed, "node").join(listed, "node").dropDuplicates(["node"]), "join-marks")

    roots = connected_components(_links(postings, marks, lambda pairs: _shared(pairs, keyed, profiles, width, common), percent))
    placed = profiles.select("id", "text_key", "node", F.col("size").cast("long").alias("n_shingles")).join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min(own).alias("least"))
    alone = F.col("n_shingles") == 0
    return placed.join(least, "root", "left").select(
        "id", "text_key", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("group_id"),
        (alone | own.eqNullSafe(F.col("least"))).alias("is_first"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of ``similar_groups``, columns unchanged: the one of the smallest id.

    Only the keys of rows that go or repeat are looked up, so the texts stay
    where they are as long as those keys are few enough to be broadcast.
    """
    key, = unused(docs, "text_key")
    rows = similar_groups(docs, id_col, text_col, width, percent).groupBy("id", F.col("text_key").alias("key"), "is_first").count()
    marked = store(rows.where("not is_first or count > 1").select("id", "key", "is_first"), "join-marked")
    keyed = docs.withColumn(key, F.xxhash64(column(text_col)))
    same = column(key).eqNullSafe(F.col("key_of_row")) & column(id_col).eqNullSafe(F.col("id_of_row"))
    marked = marked.toDF("id_of_row", "key_of_row", "is_first")
    repeated = keyed.join(marked.where("is_first").drop("is_first"), same, "left_semi").dropDuplicates([id_col, key])
    return keyed.join(marked.drop("is_first"), same, "left_anti").union(repeated).drop(key)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    groups = similar_groups(read_documents(spark, data_dir), width=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group_id").alias("component_id"))
