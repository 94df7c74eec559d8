"""Exact top-k search by inner product, reading sorted lists without random access.

Candidates lie in blocks, each with one sorted list per dimension.  All lists
are read from the end that suits the query, some way at a time; what has been
read bounds every candidate's score from below and above.  Reading stops when
few candidates can still be among the best, and only those are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, read_documents, store

#: Candidates and queries per block.
CANDIDATES, QUERIES = 4096, 256
#: Candidates per query and block that are scored rather than read further for.
SCORED = 64


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers floor(scale * x); null where any is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(odd, F.lit(True)), F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(ids, width, numbers): up to ``size`` vectors (id, vector) per row, cut from the tasks' own rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held, count = [*held, batch], count + batch.num_rows
            if count >= size:
                rows = pa.Table.from_batches(held)
                yield from (block(rows.slice(at, size)) for at in range(0, count - size + 1, size))
                held = rows.slice(count - count % size).to_batches()
                count %= size
        if count:
            yield block(pa.Table.from_batches(held))

    def block(rows: pa.Table) -> pa.RecordBatch:
        vectors = rows.column("vector").combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        width = int(sizes.max())
        numbers = np.zeros((len(sizes), width), np.int64)  # shorter vectors end in zeros
        numbers[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        return pa.RecordBatch.from_arrays([pa.array([rows.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([width], pa.int32()),
                                           pa.array([numbers.astype("<i8").tobytes()], pa.binary())], ["ids", "width", "numbers"])

    return vectors.mapInArrow(pack, "ids array<long>, width int, numbers binary")


def best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, candidates, scores) for all candidates that can be among the query's ``k`` best.

    ``ids`` are in ascending order; candidates of one id take one place among
    the best.  ``own`` marks (query, candidate) pairs to leave out.
    """
    n, _ = vectors.shape
    firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    small = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).sum(axis=1).max(initial=0)) < 2 ** 23
    kind = np.float32 if small else np.float64  # sums of whole numbers stay exact
    order = np.argsort(-vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    ranked = np.take_along_axis(vectors, order, axis=0)
    up, down = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    ends = up @ ranked[-1].astype(kind), down @ ranked[0].astype(kind)
    open_queries = np.arange(len(queries))
    for depth in (n // 4, n // 2, n):
        if not len(open_queries) or not depth:
            continue
        high, low = rank < depth, rank >= n - depth
        a, b = up[open_queries], down[open_queries]
        # Above its worst possible score a candidate has what was read, and at most what comes next in the other lists.
        read = a @ ((vectors - ranked[-1]) * high).T.astype(kind) + b @ ((vectors - ranked[0]) * low).T.astype(kind)
        least = read + (ends[0] + ends[1])[open_queries, None]
        following, preceding = ranked[min(depth, n - 1)] - ranked[-1], ranked[max(n - depth - 1, 0)] - ranked[0]
        most = least + a @ (following * ~high).T.astype(kind) + b @ (preceding * ~low).T.astype(kind)
        least[own[open_queries]] = most[own[open_queries]] = -np.inf
        per_id = np.maximum.reduceat(least, firsts, axis=1) if len(firsts) < n else least
        bar = np.partition(per_id, len(firsts) - k, axis=1)[:, len(firsts) - k] if len(firsts) > k else np.full(len(least), -np.inf)
        able = (most >= bar[:, None]) & ~own[open_queries]
        done = (able.sum(axis=1) <= max(SCORED, k)) | (depth == n)
        for row in np.flatnonzero(done):
            query, left = open_queries[row], np.flatnonzero(able[row])
            yield query, left, vectors[left] @ queries[query]
        open_queries = open_queries[~done]


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates of highest inner product per query.

    Both tables have (id long, vector array<long>).  A query is not matched
    with its own id; ties go to the smaller id; rows repeating an id count as
    one with its best score.  Null vectors take no part, shorter ones count as
    ending in zeros, and queries without candidates give no rows.
    """
    blocks = store(_blocks(candidates.where("vector is not null and size(vector) > 0 and id is not null"), CANDIDATES)
                   .withColumn("block", F.monotonically_increasing_id()), "search-blocks")
    asked = (_blocks(queries.where("vector is not null and size(vector) > 0 and id is not null"), QUERIES)
             .toDF("query_ids", "query_width", "query_numbers"))
    # Every query block visits every candidate block; slots spread the visits over the tasks.
    slots = max(1, blocks.count())
    visits = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    waiting = blocks.select("ids", "numbers", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int").alias("slot"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asking = np.array(row["ids"]), np.array(row["query_ids"])
                vectors = np.frombuffer(row["numbers"], "<i8").reshape(len(ids), -1)
                wanted = np.frombuffer(row["query_numbers"], "<i8").reshape(len(asking), -1)
                width = min(vectors.shape[1], wanted.shape[1])
                order = np.argsort(ids, kind="stable")
                ids, vectors = ids[order], vectors[order]
                found = []
                for query, left, scores in best_in_block(wanted[:, :width], vectors[:, :width], ids, asking[:, None] == ids, k):
                    best = np.lexsort((ids[left], -scores))
                    best = best[np.sort(np.unique(ids[left][best], return_index=True)[1])[:k]]  # each id's best score
                    found.append((np.full(len(best), asking[query]), ids[left][best], scores[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    partial = (visits.join(waiting, "slot").select("ids", "numbers", "query_ids", "query_numbers")
               .mapInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others."""
    vectors = read_documents(spark, data_dir, "embeddings").select(
        column("vec_id").cast("long").alias("id"), quantized(F.col("embedding")).alias("vector"))
    return top_matches(vectors.where("id % 50 = 0"), vectors)
