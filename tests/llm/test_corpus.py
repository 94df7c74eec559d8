"""Corpus operators against brute force on small tables made up for the tests."""

import collections
import hashlib
import re

import numpy as np
import pytest

from retail_segments.llm import licenses, lines, mixing, packing, passages, quality, search, similar
from retail_segments.llm.credentials import find_secrets
from retail_segments.llm.suffixes import repeated_starts, suffix_array

#: Invented texts: copies, near copies, nulls, blanks and short texts.
WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:120])
TEXTS = [BASE, BASE, BASE.replace("w60 ", "x "), " ".join(WORDS[100:300]), None, "", " \n ", "one two", "ONE two",
         BASE + " " + BASE, "a\nb\nc\nd", "z\na\nb\nc", "mit license and the GNU General Public License"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_bytes_match_brute_force(docs):
    seen = collections.Counter()
    data = [(t or "").encode() for t in TEXTS]
    for d in data:
        seen.update(d[i:i + 50] for i in range(len(d) - 49))
    got = by_id(passages.drop_passages(docs, length=50), "id")
    for i, d in enumerate(data):
        gone = {k for j in range(len(d) - 49) if seen[d[j:j + 50]] > 1 for k in range(j, j + 50)}
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), len(gone))
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)


@pytest.mark.parametrize("runs", [500, 1])
def test_repeats_of_periodic_and_repeated_rows(spark, monkeypatch, runs):
    # Invented texts: one byte or a short pattern over and over, a shared middle, repeated rows and a null id.
    monkeypatch.setattr(passages, "RUNS", runs)
    rng = np.random.default_rng(5)
    pieces = ["".join(rng.choice(list("abcé "), 90)) for _ in range(6)]
    texts = ["x" * 700, "ab" * 30, pieces[0] + pieces[1] + pieces[2], pieces[3] + pieces[1] + pieces[4], pieces[5], pieces[5], "é" * 24, None]
    texts += [pieces[3][40:] + pieces[1] + pieces[0][:50], "y" * 50, "z" * 51]
    ids = [0, 1, 2, 3, 4, 4, None, 7, 8, 9, 10]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 50] for d in data for i in range(len(d) - 49))
    want = []
    for i, d in zip(ids, data, strict=True):
        gone = {k for j in range(len(d) - 49) if seen[d[j:j + 50]] > 1 for k in range(j, j + 50)}
        want.append((str(i), len(gone), bytes(b for k, b in enumerate(d) if k not in gone)))
    table = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    got = [(str(r.id), r.n_removed, bytes(r.kept)) for r in passages.drop_passages(table, length=50).collect()]
    assert sorted(got) == sorted(want)


def test_copies_are_judged_by_suffix_arrays(spark, monkeypatch):
    # Invented texts: two copies.  With a suffix array that sees no repeats, nothing may go.
    table = spark.createDataFrame([(0, BASE), (1, BASE)], "doc_id long, text string")
    assert {r.n_removed for r in passages.drop_passages(table, length=50).collect()} == {len(BASE)}
    monkeypatch.setattr(passages, "repeated_starts", lambda runs, length: [np.zeros(len(r) - length + 1, bool) for r in runs])
    assert {r.n_removed for r in passages.drop_passages(table, length=50).collect()} == {0}


def test_suffix_array_matches_plain_sort():
    rng = np.random.default_rng(3)
    for text in [b"", b"a", b"aaaa", b"banana", b"mississippi", *(bytes(rng.integers(97, 97 + k, 300).astype(np.uint8)) for k in (1, 2, 5, 26))]:
        assert suffix_array(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert [r.tolist() for r in repeated_starts([b"abcd", b"xbcd", b"b"], 3)] == [[False, True], [False, True], []]


def test_similar_groups_match_brute_force(docs):
    sets = []
    for t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(similar.similar_groups(docs, width=4, percent=85), "id")
    assert [(got[i].n_shingles, got[i].group_id) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_later_passages_go(docs):
    got = by_id(lines.dedup_lines(docs))
    assert got[10].text == "a\nb\nc\nd"
    assert (got[11].text, got[11].n_removed_lines) == ("z", 3)
    assert got[4].text is None


def test_later_copies_of_short_texts_go(spark):
    # Invented texts of one and two lines, and one that only starts like another.
    texts = ["one line", "one line", "two\nlines", "two\nlines", "two\nlines\nand more", "other\none line", "\n", "\n"]
    got = by_id(lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(got[i].text, got[i].n_removed_lines) for i in range(8)] == [
        ("one line", 0), ("", 1), ("two\nlines", 0), ("", 2), ("and more", 2), ("other\none line", 0), ("\n", 0), ("\n", 0)]


def test_rules_and_counts(docs):
    got = by_id(quality.score_quality(docs))
    assert got[9].n_repeat_words == 240 and "repeated_text" in got[9].failed_rules
    assert got[4].n_words == 0 and not got[4].kept


def test_license_places(docs):
    found = by_id(licenses.find_licenses(docs))[12].licenses
    assert [(m.label, m.start) for m in found if m.is_phrase] == [("mit", 0), ("gpl", 5)]


def test_notice_is_found_without_its_rarest_words(spark):
    # Invented corpus: one notice, misspelt on purpose in three words that stand nowhere else.
    text = ("this program is free softwere you can redistribut it and or modifie it under the terms of the "
            "gnu general public license")
    table = spark.createDataFrame([(0, text)] + [(i, "nothing") for i in range(1, 20)], "doc_id long, text string")
    found = by_id(licenses.find_licenses(table))[0].licenses
    assert [(m.label, m.start, m.n_words) for m in found if not m.is_phrase] == [("gpl", 0, len(text.split()))]


def test_copied_secrets_are_examples(spark):
    # Invented credentials: one in three sources, one in a single source.
    rows = [(i, f"token = shared{'0' * 8}", f"s{i}") for i in range(3)] + [(3, "é password=own12345", "s0"), (4, None, None)]
    got = by_id(find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not got[0].secrets[0].live and got[3].secrets[0].live
    assert (got[3].secrets[0].start, got[3].secrets[0].end) == (2, 19) and got[4].secrets == []


def test_mix_stays_near_targets(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('a b c ', id) as text", "concat('s', id % 3) as source")
    drawn = mixing.draw_keys(docs)
    for r in mixing.plan_mix(drawn, mixing.cycled_weights(drawn)).groupBy("source").agg(
            {"target": "max", "copies": "max"}).collect():
        assert r["max(copies)"] <= 2
    assert abs(mixing.mix_sources(docs, mixing.cycled_weights(docs)).count() - 4500) <= 3


def test_best_fit_fills_without_overflow():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 30, 100]] = 5, 4, 3, 2
    rows = packing.best_fit_decreasing(counts, 100)
    used = collections.Counter()
    for length, _, first, offset, count in rows:
        for s in range(first, first + count):
            assert used[s] == offset
            used[s] += length
    assert max(used.values()) <= 100 and len(used) == 8


def test_search_equals_brute_force(spark):
    x = np.random.default_rng(1).integers(-50, 50, (300, 8))
    table = spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(x)] + [(999, None)], "id long, vector array<long>")
    got = search.top_matches(table.where("id < 5"), table, 3).orderBy("query_id", "rank").collect()
    want = [(q, s) for q in range(5) for s in sorted((int(x[q] @ x[j]) for j in range(300) if j != q), reverse=True)[:3]]
    assert [(r.query_id, r.score) for r in got] == want


def test_search_merges_rows_of_one_id(spark):
    # The best candidate's id stands in many rows, which must not crowd out the others.
    rows = [(1, [100 - i % 3, 1]) for i in range(200)] + [(i, [i, 0]) for i in range(2, 80)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").coalesce(1)
    query = spark.createDataFrame([(0, [1, 0])], "id long, vector array<long>")
    got = search.top_matches(query, table, 3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 100), (79, 79), (78, 78)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for frame in (lines.dedup_lines(none), similar.similar_groups(none), passages.drop_passages(none), quality.score_quality(none),
                  licenses.find_licenses(none), find_secrets(none), packing.pack(none.selectExpr("doc_id", "1L as length"))):
        assert frame.count() == 0


def test_kept_bytes_digest(docs):
    row = by_id(passages.drop_passages(docs), "id")[7]
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == hashlib.sha256(b"one two").hexdigest()
