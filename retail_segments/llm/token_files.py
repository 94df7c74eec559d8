"""Token ids in compact binary files: patched frames of reference.

Ids are cut into blocks.  A block stores its smallest id once and every other
id as the difference to it, in just enough bits for most of them; the few that
need more follow in a list of exceptions.  An index of block starts and of
documents closes the file, so any document can be read alone.

A file is: blocks; the documents as an Arrow stream (id, n_tokens); the start
of every block (uint64); and five numbers (uint64): blocks, bytes of the
documents, ids in all, ids per block, and a mark that names the format.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, read_documents, store
from retail_segments.llm.packing import read_vocabulary
from retail_segments.llm.tokens import TextTokens
from retail_segments.sources.storage import work_dir

#: Ids per block.
BLOCK = 4096
#: Share of a block's ids, in percent, that its width must hold.
HELD = 95
_MARK = int.from_bytes(b"PFORv1\0\0", "little")
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("n_exceptions", "<u2"), ("n", "<u2")])


def encode_block(ids: np.ndarray) -> bytes:
    """One block of 1 to 65535 unsigned 32-bit ids."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    held = np.partition(rest, (len(rest) - 1) * HELD // 100)[(len(rest) - 1) * HELD // 100]
    width = int(held).bit_length()
    over = np.flatnonzero(rest >> np.uint64(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    head = np.array([(least, width, len(over), len(ids))], _HEAD)
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), over.astype("<u2").tobytes(), rest[over].tobytes()])


def decode_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    least, width, n_over, n = np.frombuffer(data, _HEAD, 1)[0].tolist()
    at = _HEAD.itemsize
    size = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    over = np.frombuffer(data, "<u2", n_over, at + size)
    rest[over] = np.frombuffer(data, "<u4", n_over, at + size + 2 * n_over)
    return rest + np.uint32(least)


class TokenFileWriter:
    """Writes documents one after the other; holds one block and the index in memory."""

    def __init__(self, file):
        self.file, self.waiting, self.n_waiting = file, [], 0
        self.starts, self.at, self.n_tokens = [], 0, 0
        self.documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Documents with ``sizes`` ids each, which follow each other in ``ids``."""
        self.documents.append(pa.record_batch([doc_ids, pa.array(sizes, pa.int64())], ["id", "n_tokens"]))
        self.waiting.append(ids.astype(np.uint32))
        self.n_waiting += len(ids)
        self._write(BLOCK)

    def _write(self, least: int) -> None:
        if self.n_waiting < least:
            return
        ids = np.concatenate(self.waiting)
        stop = len(ids) - len(ids) % least
        for at in range(0, stop, BLOCK):
            block = encode_block(ids[at:at + BLOCK])
            self.starts.append(self.at)
            self.file.write(block)
            self.at += len(block)
        self.n_tokens += stop
        self.waiting, self.n_waiting = [ids[stop:]], len(ids) - stop

    def finish(self) -> None:
        """Write what waits and the index."""
        if self.n_waiting:
            self._write(1)
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        self.file.write(sink.getvalue())
        self.file.write(np.array([*self.starts, len(self.starts), sink.tell(), self.n_tokens, BLOCK, _MARK], "<u8").tobytes())


@dataclass
class TokenFile:
    """An open file of token ids: ``documents`` (id, n_tokens), and the ids of any stretch of it."""

    file: pa.NativeFile
    documents: pa.Table
    starts: np.ndarray
    n_tokens: int
    block: int

    @classmethod
    def open(cls, file: pa.NativeFile) -> TokenFile:
        size = file.size()
        file.seek(size - 40)
        n_blocks, n_bytes, n_tokens, block, mark = np.frombuffer(file.read(40), "<u8").tolist()
        if mark != _MARK:
            raise ValueError("not a file of token ids")
        file.seek(size - 40 - 8 * n_blocks - n_bytes)
        documents = pa.ipc.open_stream(file.read(n_bytes)).read_all()
        starts = np.frombuffer(file.read(8 * n_blocks), "<u8").astype(np.int64)
        return cls(file, documents, np.append(starts, size - 40 - 8 * n_blocks - n_bytes), n_tokens, block)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; reads only their blocks."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block + 1
        self.file.seek(int(self.starts[first]))
        data, base = self.file.read(int(self.starts[last] - self.starts[first])), self.starts[first]
        found = [decode_block(data[a - base:b - base]) for a, b in zip(self.starts[first:last], self.starts[first + 1:last + 1], strict=True)]
        return np.concatenate(found)[start - first * self.block:stop - first * self.block]


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it; ``file:/x`` and ``file:///x`` are the same."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of all documents below ``folder``, in ascending order of id; returns the list of files.

    The list (part, file, n_docs, n_tokens, start) has one row per file; parts
    follow each other, and ``start`` is the number of ids before the file.
    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Null ids come first; rows that repeat an id are all kept, in order
    of their texts' hashes.  An empty table gives no files.

    A task that is run again writes a file of another name, and the list,
    written by Spark, names only those of tasks that succeeded.  ``folder``
    must be a path that all executors reach, on a disk, HDFS or an object store.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, writer, n_docs = TextTokens.of(vocabulary), None, 0
        system, base = _opened(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if batch.num_rows and writer is None:
                system.create_dir(base)
                part = batch.column("part")[0].as_py()
                writer = TokenFileWriter(system.open_output_stream(f"{base}/{name}"))
            for at in range(0, batch.num_rows, 2500):
                some = batch.slice(at, 2500)
                ids, sizes = tokens.encode(some.column("text"), end_id)
                writer.add(some.column("id"), sizes, ids)
                n_docs += some.num_rows
        if writer is not None:
            writer.finish()
            writer.file.close()
            yield pa.record_batch([pa.array(x, t) for x, t in (([part], pa.int32()), ([name], pa.string()), ([n_docs], pa.int64()), (
                [writer.n_tokens], pa.int64()))], ["part", "file", "n_docs", "n_tokens"])

    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text"), F.col("row")]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "id", "text")
    files = store(sorted_rows.mapInArrow(write, "part int, file string, n_docs long, n_tokens long"), "token-file-lists")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in ``files``, the list that writing them returned.

    ``start`` is the number of ids before the document over all files;
    ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['file']}") as opened:
                    held = TokenFile.open(opened)
                    ends = np.cumsum(held.documents["n_tokens"].to_numpy())
                    starts = ends - held.documents["n_tokens"].to_numpy()
                    at = 0
                    while at < len(ends):  # about a million ids at a time, whole documents
                        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), side="right")))
                        ids = held.ids(int(starts[at]), int(ends[stop - 1])).astype("<u4").tobytes()
                        sums = [zlib.crc32(ids[4 * (a - starts[at]):4 * (b - starts[at])]) for a, b in zip(starts[at:stop], ends[at:stop], strict=True)]
                        some = held.documents.slice(at, stop - at)
                        yield pa.record_batch([some["id"].combine_chunks(), pa.array(starts[at:stop] + row["start"]), some["n_tokens"].combine_chunks(),
                                               pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
                        at = stop

    spread = files.select("part", "file", "start").repartition("part")
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in binary files and read back where each lies, with a checksum."""
    docs, folder = read_documents(spark, data_dir), work_dir(spark, "token-files")
    files = write_token_files(docs, read_vocabulary(name="byte_bpe_50k.json"), folder)
    return read_token_files(files, folder, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")
