"""From raw documents to packed training sequences.

Low-quality documents go first, then repeated passages, then near copies; the
sources of what is left are mixed to their target weights, and the mix is
packed into sequences.  Each stage takes all that the one before it kept and
is written to the shared folder, so a restart or a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_segments.llm import lines, mixing, packing, quality, similar
from retail_segments.llm.columns import read_documents, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    whole = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    return quality.score_quality(whole).where("kept").select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    cleaned = lines.dedup_lines(docs.select("doc_id", "text", rest.alias("rest")))
    cleaned = cleaned.where("n_removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.when(
        F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))}
    return cleaned.select(*[changed.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return similar.drop_similar(docs, width=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed 5 : 2 : 1 to 150% of all words, small ones repeated up to twice."""
    return mixing.mix_sources(docs, mixing.cycled_weights(docs), total_share=1.5)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens."""
    return packing.packed_documents(docs, packing.read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
