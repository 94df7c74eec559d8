"""Licence detection by a positional index of rare words.

Short licence notices form an index from word to (notice, relative position).
A document is probed only with the rarest word of each notice's key phrase,
rarity being counted over the whole corpus.  Every match holds the key phrase,
so none is missed.  Each hit proposes the place where a notice would have to
start, and the words found at their relative positions decide.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm.columns import (LETTER_WORD, add_fields, bind, column, lower_ascii, read_documents,
                                         words_of)


@dataclass(frozen=True)
class Notice:
    """A notice's label, its words, and the phrase in it that must be present word for word."""

    label: str
    text: str
    key: str


#: Names of licences that count wherever their words stand together.
PHRASES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)
#: Opening sentences and short names of common public licences.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                  "gnu general public license", "gnu general public license"),
    Notice("lgpl", "lesser general public license", "lesser general public license"),
    Notice("agpl", "affero general public license", "affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("bsd", "bsd license", "bsd license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", "with or without fee"),
    Notice("mpl", "mozilla public license", "mozilla public license"),
    Notice("epl", "eclipse public license", "eclipse public license"),
    Notice("boost", "boost software license", "boost software license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
) + tuple(Notice(f"cc-{kind.replace(' ', '-')}", f"cc {kind} {version}", f"cc {kind} {version}")
          for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd") for version in ("3 0", "4 0"))

#: Share of a notice's word weight that must stand at its relative positions.
LEAST_SHARE = 0.7


def word_rarity(docs: DataFrame, text_col: str, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all rows of ``docs``.

    One row per vocabulary word reaches the session, whatever the corpus size.
    """
    words = words_of(lower_ascii(column(text_col)), LETTER_WORD)
    seen = F.array_intersect(words, F.array(*[F.lit(w) for w in vocabulary]))
    counts = {r["word"]: r["count"] for r in docs.select(
        F.explode(F.concat(F.array(F.lit("")), seen)).alias("word")).groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def key_start(words: list[str], key: list[str]) -> int:
    """Where the words of ``key`` first stand in a row among ``words``."""
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def notice_matches(words: Column, notices: tuple[Notice, ...], rarity: dict[str, float]) -> Column:
    """Array of (notice, start, share) for every place where a notice stands among ``words``."""
    tokens = [n.text.split() for n in notices]
    postings: dict[str, list[tuple[int, int]]] = {}
    for k, (notice, own) in enumerate(zip(notices, tokens, strict=True)):
        key = notice.key.split()
        word = min(key, key=lambda w: (-rarity[w], w))
        postings.setdefault(word, []).append((k, key_start(own, key) + key.index(word)))
    index = F.array(*[F.struct(F.lit(w).alias("word"), F.array(*[
        F.struct(F.lit(k).cast("long").alias("notice"), F.lit(at).alias("at")) for k, at in places]).alias("places"))
        for w, places in sorted(postings.items())])

    def expected(notice: Notice, own: list[str]) -> Column:
        key, total = notice.key.split(), sum(rarity[w] for w in own)
        begin = key_start(own, key)
        return F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("at"), F.lit(rarity[w] / total).alias("weight"),
                                  F.lit(begin <= i < begin + len(key)).alias("key")) for i, w in enumerate(own)])

    table = F.array(*[expected(n, own) for n, own in zip(notices, tokens, strict=True)])
    span = 1 << 32  # a candidate place is notice * span + start

    def places(word: Column, i: Column) -> Column:
        hits = F.flatten(F.transform(F.filter(index, lambda e: e["word"] == word), lambda e: e["places"]))
        return F.when(word.isin(sorted(postings)), F.transform(
            F.filter(hits, lambda p: p["at"] <= i), lambda p: p["notice"] * span + (i - p["at"])))

    def judged(place: Column) -> Column:
        notice, start = F.floor(place / span).cast("int"), F.pmod(place, F.lit(span)).cast("int")
        found = F.filter(F.get(table, notice), lambda t: F.get(words, start + t["at"]) == t["word"])
        complete = F.size(F.filter(found, lambda t: t["key"])) == F.size(F.filter(F.get(table, notice), lambda t: t["key"]))
        share = F.aggregate(found, F.lit(0.0), lambda total, t: total + t["weight"])
        return F.when(complete, F.struct(notice.alias("notice"), start.alias("start"), F.least(share, F.lit(1.0)).alias("share")))

    candidates = F.array_distinct(F.flatten(F.array_compact(F.transform(words, places))))
    return F.filter(F.array_compact(F.transform(candidates, judged)), lambda m: m["share"] >= LEAST_SHARE)


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: (label, start, n_words, share, is_phrase) by start.

    Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case; ``start`` counts them from 0.  Null and empty texts have no
    words and no licences; repeated rows are judged alike; columns of ``docs``
    named like a result column are replaced.
    """
    both = phrases + notices
    rarity = word_rarity(docs, text_col, sorted({w for n in both for w in n.text.split()}))
    about = F.array(*[F.struct(F.lit(n.label).alias("label"), F.lit(len(n.text.split())).alias("n_words")) for n in both])

    def scan(words: Column) -> Column:
        found = F.transform(notice_matches(words, both, rarity), lambda m: F.struct(
            m["start"].alias("start"), F.get(about, m["notice"])["label"].alias("label"),
            F.get(about, m["notice"])["n_words"].alias("n_words"), m["share"].alias("share"),
            (m["notice"] < len(phrases)).alias("is_phrase")))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_sort(found).alias("licenses"))

    return add_fields(docs, bind(words_of(lower_ascii(column(text_col)), LETTER_WORD), scan), ["n_words", "licenses"])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain licence names."""
    found = find_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    phrases = F.filter("licenses", lambda m: m["is_phrase"])
    starts = F.transform(phrases, lambda m: m["start"].cast("long"))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"))
