"""Credential scan that tells copied examples from live secrets by who holds them.

Candidates come from patterns; how many documents and owners hold the same
value over the whole corpus decides whether it is a widely copied example or
a credential of one owner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_segments.llm.columns import column, read_documents, store, unused


@dataclass(frozen=True)
class Kind:
    """A pattern whose ``group`` holds the secret; shorter values are no candidates.

    Strict kinds are reported wherever they match, the others only where the
    value does not look like a copied example.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    strict: bool = False


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, strict=True),
    Kind("access", r"AKIA[A-Z0-9]{16,}", strict=True),
    Kind("hex", r"[0-9a-f]{24,}", strict=True),
    Kind("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Kind("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Kind("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
)
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3


def _matches(text: Column, k: int, kind: Kind) -> Column:
    """Array of (kind, nth, gap, length, value): each match, and the length of the text before it.

    Splitting by the pattern gives the text between matches, so the places
    follow from running sums of lengths.
    """
    pattern = F.lit(kind.pattern)
    found, values = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(kind.group))
    gaps = F.split(text, kind.pattern, -1)
    rows = F.transform(F.arrays_zip(found.alias("found"), values.alias("secret"), F.slice(gaps, 1, F.size(found)).alias("gap")),
                       lambda m, i: F.struct(F.lit(k).alias("kind"), i.alias("nth"), F.length(m["gap"]).cast("long").alias("gap"),
                                             F.length(m["found"]).cast("long").alias("length"),
                                             F.when(F.length(m["secret"]) >= kind.least, F.sha2(m["secret"], 256)).alias("value")))
    return F.when(text.rlike(kind.pattern), rows)


def secret_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, kinds: tuple[Kind, ...]) -> DataFrame:
    """(id, key, owner, kind, start, end, value): one row per match, for documents that have any."""
    text = column(text_col)
    found = F.array_compact(F.array(*[_matches(text, k, kind) for k, kind in enumerate(kinds)]))
    rows = (docs.select(column(id_col).alias("id"), F.xxhash64(text).alias("key"), column(owner_col).cast("string").alias("owner"),
                        F.explode(F.flatten(found)).alias("m")).select("id", "key", "owner", "m.*").distinct())
    before = Window.partitionBy("id", "key", "owner", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    return (rows.withColumn("end", end).where("value is not null")
            .select("id", "key", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value"))


def value_holders(candidates: DataFrame) -> DataFrame:
    """Distinct documents and owners per value; partial counts per owner keep popular values cheap."""
    return (candidates.groupBy("value", "owner", "id", "key").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("*").alias("n_docs"))
            .groupBy("value").agg(F.sum("n_docs").alias("n_docs"), F.count("*").alias("n_owners")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 kinds: tuple[Kind, ...] = KINDS, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` with ``secrets``: (start, kind_no, kind, end, strict, n_docs, n_owners, live) by start.

    Places are code points from 0, ends exclusive.  A value held by fewer than
    ``example_owners`` owners is ``live``.  Null and empty texts have no
    secrets.  Rows equal in id, text and owner are one document and share its
    result; null owners count as one owner.  A column ``secrets`` is replaced.
    """
    candidates = store(secret_candidates(docs, id_col, text_col, owner_col, kinds), "secret-candidates")
    names = F.array(*[F.lit(k.name) for k in kinds])
    strict = F.array(*[F.lit(k.strict) for k in kinds])
    judged = candidates.join(value_holders(candidates), "value").select("id", "key", "owner", F.struct(
        "start", F.col("kind").alias("kind_no"), F.get(names, F.col("kind")).alias("kind"), "end",
        F.get(strict, F.col("kind")).alias("strict"), "n_docs", "n_owners",
        (F.col("n_owners") < example_owners).alias("live")).alias("secret"))
    text_key, found = unused(docs, "text_key", "found")
    per_doc = judged.groupBy("id", "key", "owner").agg(F.array_sort(F.collect_list("secret")).alias(found))
    keyed = docs.withColumn(text_key, F.xxhash64(column(text_col)))
    joined = keyed.join(per_doc, keyed[text_key].eqNullSafe(per_doc["key"]) & column(id_col).eqNullSafe(per_doc["id"])
                        & column(owner_col).cast("string").eqNullSafe(per_doc["owner"]), "left")
    nothing = F.array().cast(per_doc.schema[found].dataType)
    return joined.select(*[keyed[f"`{c}`"] for c in docs.columns if c != "secrets"],
                         F.coalesce(F.col(found), nothing).alias("secrets"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, their places, and how many look live."""
    found = find_secrets(read_documents(spark, data_dir).select("doc_id", "text", "source"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["strict"])), 256).alias("base_sha256"),
        places(F.filter("secrets", lambda s: s["strict"] | s["live"])).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
