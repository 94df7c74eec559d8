"""Readers for the shop tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_segments.sources.schemas import SCHEMAS, RETAIL_LINES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def read_behavior_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_codes")


def normalize_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns by ``{source name: our name}``; unmapped columns pass through.

    A metadata-only projection: nothing is recomputed or moved.
    """
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def read_sales_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: T.StructType = RETAIL_LINES_SCHEMA,
                     options: dict | None = None, columns: dict | None = None) -> DataFrame:
    """Load sales lines from splittable files (Parquet, ORC, CSV, JSON) with a declared schema.

    CSV is read with a header by default; every format is split across tasks
    by Spark's file source, so the load scales with the cluster.  When the
    files use other column names, pass ``columns`` as {source name: our name}
    and a ``schema`` written with the source names.
    """
    reader = spark.read.schema(schema).format(fmt)
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    return normalize_columns(reader.options(**opts).load(path), columns or {})
