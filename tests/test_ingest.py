import pytest
from pyspark.sql import functions as F

from retail_segments.plans import ingest, ingest_sql
from retail_segments.sources.tables import read_retail_lines, read_user_actions
from retail_segments.sources.ingest import split_actions, split_lines
from tests.helpers import assert_same_rows, data_dir

NAMES = ["ingest_user_actions", "ingest_retail_lines", "dedup_user_actions", "action_null_profile",
         "action_quality_report", "retail_line_quality_report", "actions_in_time_order"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    sql = getattr(ingest_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(ingest, name)(spark, data_dir(folder)), sql, data_dir(folder))


def test_valid_plus_quarantine_equals_input(spark):
    actions = read_user_actions(spark, data_dir("odd"))
    valid, bad = split_actions(actions)
    assert valid.count() + bad.count() == actions.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    lines = read_retail_lines(spark, data_dir("odd"))
    v, q = split_lines(lines)
    assert v.count() + q.count() == lines.count()


def test_time_order_never_decreases(spark):
    rows = ingest.actions_in_time_order(spark, data_dir("sf0.01")).select("event_ts").collect()
    ts = [r[0] for r in rows]
    assert ts == sorted(ts)


def test_dedup_is_idempotent(spark):
    from retail_segments.operators.dedup import dedup_redeliveries
    once = dedup_redeliveries(read_user_actions(spark, data_dir("odd")))
    twice = dedup_redeliveries(once)
    assert once.count() == twice.count() == once.select(*once.columns[:-1]).distinct().count()


def test_sales_lines_round_trip_through_renamed_csv(spark):
    """Lines written as CSV under other column names read back equal to the source."""
    from pyspark.sql import types as T

    from retail_segments.sources.schemas import RETAIL_LINES_SCHEMA
    from retail_segments.sources.storage import work_dir, write_tables
    from retail_segments.sources.tables import read_sales_lines

    lines = read_retail_lines(spark, data_dir("odd"))
    source_names = {c: f"src_{c}" for c in lines.columns}
    out = work_dir(spark, "csv_round_trip")
    paths = write_tables({"lines": lines.withColumnsRenamed(source_names)}, out, fmt="csv")
    source_schema = T.StructType([T.StructField(source_names[f.name], f.dataType)
                                  for f in RETAIL_LINES_SCHEMA.fields])
    back = read_sales_lines(spark, paths["lines"], fmt="csv", schema=source_schema,
                            options={"header": "true", "emptyValue": ""},
                            columns={v: k for k, v in source_names.items()})
    assert back.columns == lines.columns
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
