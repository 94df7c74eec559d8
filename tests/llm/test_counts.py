"""Counts of the quality rules and places of license phrases against plain Python on texts made up for the tests."""

import collections
import random
import re

from retail_segments.llm import licenses, quality

PIECES = ["mit", "MIT", "license", "License", "apache", "gnu", "general", "public", "é", "word#", "a|b", "<x>", "$5", "\n", "\n\n", "\t", " ", ".", "one two",
          "same eight words that come again and again"]
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def invented_texts():
    draw = random.Random(8)
    return [draw.choice(["", " ", "\n"]).join(draw.choice(PIECES) + draw.choice([" ", " ", "\n"]) for _ in range(draw.randint(0, 40)))
            for _ in range(300)] + ["", None, " \n ", "x" * 5000]


def test_quality_counts(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for r in quality.score_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = collections.Counter(runs)
        repeated = {p for k, run in enumerate(runs) if seen[run] > 1 for p in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text


def test_stop_words_are_asked_of_listed_languages_only(spark):
    finnish = " ".join(f"sana{k} kirja{k}" for k in range(50))
    rows = [(1, finnish, "fi"), (2, finnish, "en"), (3, finnish, "EN-gb"), (4, finnish, None), (5, finnish, ""), (6, "too short", "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.failed_rules for r in quality.score_quality(docs).collect()}
    assert got == {1: [], 2: ["stop_words"], 3: ["stop_words"], 4: [], 5: [], 6: ["too_short"]}
    assert not quality.score_quality(docs.drop("lang")).where("kept").collect()


def test_license_phrases(spark):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.find_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate({c: c + 32 for c in range(65, 91)}))
        want = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if tuple(words[k:k + len(phrase)]) == phrase)
        assert sorted((m.start, m.label) for m in r.licenses if m.is_phrase) == want, texts[r.doc_id]
