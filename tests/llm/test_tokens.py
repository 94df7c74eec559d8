"""Token ids and their files against the tokenizers library on texts made up for the tests."""

import collections
import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_segments.llm import packing, token_files
from retail_segments.llm.packing import read_vocabulary
from retail_segments.llm.tokens import TextTokens

#: Invented texts of pieces that tokenizers treat specially: marks, white space, accents, other scripts, special tokens.
PIECES = ["a", "Z", "9", "'", "'s", "'ll", " ", "  ", "\n", "\n\n", "\t", ".", ",", "...", "!?", "İ", "é", "é", "́", "ß", "Σ", "中",
          " ", " ", "\u0085", "\x0b", "\x1f", "_", "-", "(", "²", "½", "<|endoftext|>", "<|ENDOFTEXT|>", "😀", "K", "×", "The",
          " word", "\r\n", "\x00", "̇", "<", "̸"]


def odd_texts(count):
    draw = random.Random(11)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 25))) for _ in range(count)] + ["", None, "İ. b", "word " * 9000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name, monkeypatch):
    monkeypatch.setattr("retail_segments.llm.tokens.BATCH_BYTES", 20_000)
    vocabulary, texts = read_vocabulary(name=name), odd_texts(8000)
    plain, tokens = Tokenizer.from_str(vocabulary), TextTokens(vocabulary)
    ids, sizes = tokens.encode(pa.array(texts), 3)
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert got.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 3], text


def test_pieces_of_long_documents(spark):
    vocabulary, texts = read_vocabulary(), odd_texts(300)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    plain, held = Tokenizer.from_str(vocabulary), {}
    for r in packing.token_pieces(docs, vocabulary, 50).collect():
        assert r.start == 50 * r.piece and r.length == len(r.token_ids) <= 50
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        held.setdefault(r.id, {})[r.piece] = r.token_ids
    for i, text in enumerate(texts):
        ids = [x for k in range(len(held[i])) for x in held[i][k]]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def id_blocks():
    draw = np.random.default_rng(1)
    return [np.array(x, np.uint32) for x in ([5], [0] * 100, draw.integers(0, 50257, 4096), draw.integers(70, 90, 4096), [0, 2 ** 32 - 1] * 30,
                                             [*draw.integers(0, 9, 4000), 2 ** 31], list(range(65535)))]


@pytest.mark.parametrize("ids", id_blocks(), ids=len)
def test_block_round_trip(ids):
    assert token_files.decode_block(token_files.encode_block(ids)).tolist() == ids.tolist()


def test_outliers_do_not_widen_a_block():
    ids = np.random.default_rng(1).integers(0, 16, 4096).astype(np.uint32)
    plain = len(token_files.encode_block(ids))
    ids[[7, 900]] = 2 ** 31
    assert len(token_files.encode_block(ids)) == plain + 2 * (2 + 4)


def test_any_stretch_of_a_file():
    ids, out = np.random.default_rng(2).integers(0, 50257, 20_000).astype(np.uint32), io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for a, b in ((0, 3), (3, 9000), (9000, 20_000)):
        writer.add(pa.array([a]), np.array([b - a]), ids[a:b])
    writer.finish()
    held = token_files.TokenFile.open(pa.BufferReader(out.getvalue()))
    assert held.documents["n_tokens"].to_pylist() == [3, 8997, 11_000] and held.n_tokens == 20_000
    for a, b in ((0, 20_000), (4095, 4097), (8192, 8192), (19_999, 20_000), (0, 1)):
        assert held.ids(a, b).tolist() == ids[a:b].tolist()


def test_documents_follow_each_other_over_all_files(spark, tmp_path):
    vocabulary, texts = read_vocabulary(name="byte_bpe_50k.json"), odd_texts(400)
    rows = [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts)] + [(5, "again", None), (5, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    files = token_files.write_token_files(docs, vocabulary, f"file://{tmp_path}/ids")
    got = token_files.read_token_files(files, f"file://{tmp_path}/ids").orderBy("start").collect()
    assert [r.id or -1 for r in got] == sorted(r[0] or -1 for r in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    plain = Tokenizer.from_str(vocabulary)
    want = sorted((str(i), zlib.crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for i, t, _ in rows)
    assert sorted((str(r.id), r.ids_crc32) for r in got) == want
    none = token_files.write_token_files(docs.where("false"), vocabulary, f"file://{tmp_path}/none")
    assert token_files.read_token_files(none, f"file://{tmp_path}/none").collect() == []


def test_packed_pieces_leave_no_gaps(spark, monkeypatch):
    # Invented lengths, most of them alike; many lanes per length.
    monkeypatch.setattr(packing, "IN_LANE", 7)
    sizes = [100] * 500 + np.random.default_rng(3).integers(1, 100, 700).tolist()
    table = spark.createDataFrame(list(enumerate(sizes)), "id long, length long").withColumn("offset", F.lit("clash")).repartition(6)
    rows = packing.pack(table, 100).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(sizes))
    filled = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 100 and len(filled) <= sum(sizes) / 100 + 15
