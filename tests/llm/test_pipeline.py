"""Every stage of the corpus pipeline on documents made up for the test."""

import collections
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_removed_lines string, text_key string"
VERDICTS = ("kept as it was", "lines as they were", "key as it was")


def invented_prose(seed, n_words=90):
    """Prose of invented words with English stop words, nine words a line."""
    draw = random.Random(seed)
    words = ["the" if k % 6 == 0 else "".join(draw.choices("abcdefghij", k=5)) for k in range(n_words)]
    return "\n".join(" ".join(words[k:k + 9]) for k in range(0, n_words, 9))


@pytest.fixture(scope="module")
def texts():
    clean = {i: invented_prose(i) for i in range(40)}
    clean[40] = invented_prose(40, 20_000)
    flat = invented_prose(50).replace("\n", " ")
    words = flat.split()
    words[45] = "changed"
    return clean | {
        50: flat, 51: " ".join(words), 52: flat.upper(),  # near copies on one line, out of the line rule's reach
        60: clean[3], 61: "\n".join(invented_prose(61).split("\n") + clean[4].split("\n")[:5]),  # a copy, and a borrowed passage
        70: None, 71: "", 72: " \n ", 73: "too short", 74: "again and again " * 50}


def make_documents(spark, texts):
    rows = [(i, t, "en", ["hot", "hot", "small", None][i % 4], len(t or ""), *VERDICTS) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[5:6], COLUMNS)


def test_stages(spark, texts):
    docs, got = make_documents(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.store(stage(spark, docs, ""), "stage-test")
        got[name] = docs.collect()
        if name != "sequence packing":
            assert docs.columns == before.columns
            assert {(r.kept, r.n_removed_lines, r.text_key) for r in got[name]} == {VERDICTS}

    assert {r.doc_id for r in got["quality rules"]} == set(texts) - {70, 71, 72, 73, 74}
    lines = {r.doc_id: r for r in got["line dedup"]}
    assert set(lines) == set(texts) - {60, 70, 71, 72, 73, 74}
    assert lines[61].text == invented_prose(61) and all(r.n_chars == len(r.text) for r in lines.values())
    assert all(lines[i].text == texts[i] for i in [*range(41), 50, 51, 52])
    assert sorted(r.doc_id for r in got["near duplicates"]) == [*range(41), 50, 61]

    copies = collections.Counter(r.doc_id for r in got["source mix"])
    assert max(copies.values()) <= 2 and set(copies) <= {*range(41), 50, 61}
    filled, pieces = collections.Counter(), collections.defaultdict(set)
    for r in sorted(got["sequence packing"], key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        pieces[r.doc_id].add((r.start, r.length))
    assert set(pieces) == set(copies) and max(filled.values()) <= 2048
    for parts in pieces.values():
        ends = [start + length for start, length in sorted(parts)]
        assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]]


def test_no_documents(spark, tmp_path):
    make_documents(spark, {1: "x"}).where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
