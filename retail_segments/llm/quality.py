"""Quality rules: a table of thresholds compiled into one Spark projection.

Every metric is a built-in column expression over the whole text, so the
filter reads each document once and shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm.columns import SPACED_WORD, add_fields, bind, column, read_documents, words_of

#: Languages of STOP_WORDS.
STOP_WORD_LANGS = ("en", "fr", "de", "es")
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it was for on with as be by at this are from or an "
    "de la le et les des en un une du est dans pour par sur qui que pas avec au "
    "der die und das den von zu mit ein auf ist im dem als für nicht auch sich "
    "el los las y se del al por una con no su es lo para").split()

#: Length in words of the windows whose repetition counts as repeated text.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document fails when ``metric`` lies outside [low, high]; shorter ones and those in other than ``langs`` are exempt."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0
    langs: tuple[str, ...] = ()


#: Rules that hold for any corpus.
BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_text", "repeat_ratio", high=0.3),
)
#: Rules on the make-up of the text.
CONTENT_RULES = (
    Rule("word_length", "mean_word_length", low=2.5, high=12),
    Rule("symbols", "symbol_ratio", high=0.2),
    Rule("exclamations", "exclamation_ratio", high=0.5),
    Rule("stop_words", "stop_word_ratio", low=0.05, min_words=60, langs=STOP_WORD_LANGS),
    Rule("repeated_lines", "duplicate_line_ratio", high=0.5),
)
RULES = BASE_RULES + CONTENT_RULES

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "mean_word_length",
           "symbol_ratio", "exclamation_ratio", "stop_word_ratio", "duplicate_line_ratio", "repeat_ratio"]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word runs that the array holds twice or more."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.when(i == 0, window).otherwise(
            F.least(F.lit(window), p - F.get(starts, i - 1))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(placed, lambda s: F.sort_array(F.array_compact(F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(starts, covered))

    def joined(step: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    # A run's hash combines those of its halves, so each doubling costs two look-ups a word.
    hashes, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < window:
        step = min(length, window - length)
        hashes = bind(hashes, joined(step))
        length += step
    hashes = bind(hashes, lambda h: F.slice(h, 1, F.size(h) - (window - 1)))
    return F.when(F.size(words) < window, 0).otherwise(bind(hashes, repeats))


def text_metrics(text: Column) -> Column:
    """Struct of the METRICS of a text; a null text counts as empty, ratios of nothing are 0."""
    text = F.coalesce(text, F.lit(""))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(SPACED_WORD))
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit("!")).alias("bangs"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("stops"),
            bind(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"))
        return bind(counts, lambda c: F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            (c["lines"]["all"] - c["lines"]["own"]).cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            ratio(c["word_chars"], c["n_words"]).alias("mean_word_length"),
            ratio(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
            ratio(c["bangs"], c["n_words"]).alias("exclamation_ratio"),
            ratio(c["stops"], c["n_words"]).alias("stop_word_ratio"),
            ratio(c["lines"]["all"] - c["lines"]["own"], c["lines"]["all"]).alias("duplicate_line_ratio"),
            ratio(c["n_repeat_words"], c["n_words"]).alias("repeat_ratio")))

    return bind(words_of(text), measure)


def failed_rules(rules: tuple[Rule, ...], lang: Column | None = None) -> Column:
    """Names of the rules that the metric columns of a row break.

    ``lang`` is a language code such as ``en`` or ``en-GB``; rules for certain
    languages pass over texts in others or in none known.  Without it they
    hold for all texts.
    """
    def breaks(rule: Rule) -> Column:
        value, out = F.col(rule.metric), F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        if rule.langs and lang is not None:
            out = out & F.coalesce(F.lower(F.regexp_extract(lang.cast("string"), "^[A-Za-z]*", 0)).isin(*rule.langs), F.lit(False))
        return out & (F.col("n_words") >= rule.min_words)

    return F.array_compact(F.array(*[F.when(breaks(r), F.lit(r.name)) for r in rules]))


def score_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, lang_col: str | None = "lang") -> DataFrame:
    """``docs`` with the METRICS, ``failed_rules`` (names) and ``kept`` (no rule is broken).

    Null and empty texts have no words and fail ``too_short``.  Repeated rows
    are judged alike, an empty table gives an empty result, and columns of
    ``docs`` named like a result column are replaced.  Stop words are asked only
    of texts whose ``lang_col`` names a language of the list, or of all texts
    where ``docs`` has no such column.
    """
    lang = column(lang_col) if lang_col and lang_col.lower() in {c.lower() for c in docs.columns} else None
    out = add_fields(docs, text_metrics(column(text_col)), METRICS)
    return out.withColumn("failed_rules", failed_rules(rules, lang)).withColumn("kept", F.size("failed_rules") == 0)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document and whether it is kept."""
    scored = score_quality(read_documents(spark, data_dir).select("doc_id", "text", "lang"))
    base = F.arrays_overlap("failed_rules", F.array(*[F.lit(r.name) for r in BASE_RULES]))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failed_rules")
