"""Cases at the edges: long lookups and clusters without spread."""

import datetime as dt

from pyspark.sql import functions as F

from retail_segments.operators import clustering, funnel, visits
from retail_segments.operators.common import by_size
from retail_segments.plans import customers, ingest
from retail_segments.sources import storage
from retail_segments.sources.tables import read_user_actions
from retail_segments.streaming import actions as live_actions


def test_funnel_takes_any_number_of_stages(spark):
    codes = spark.range(1, 101).selectExpr("cast(id as string) behavior_type", "concat('stage ', id) behavior_name",
                                           "cast(id as int) funnel_order")
    usable = spark.range(1, 101).selectExpr("cast(id as string) behavior_type")
    rows = funnel.conversion_funnel(usable, funnel.funnel_stages(codes)).collect()
    assert len(rows) == 100 and {(r.events, r.rate_pct) for r in rows} == {(1, 100.0)}


def test_clusters_of_equal_points_have_no_score(spark):
    points = [(c, 0.1 + c * 0.7, 0.3, 0.1) for c in (0, 1) for _ in range(3)]
    frame = spark.createDataFrame(points, "cluster int, x double, y double, z double")
    assert clustering.calinski_harabasz_score(frame, ["x", "y", "z"]) == (2, None)
    spread = frame.union(spark.createDataFrame([(1, 0.9, 0.3, 0.1)], frame.schema))
    assert clustering.calinski_harabasz_score(spread, ["x", "y", "z"])[1] > 0


def test_counts_in_size_order(spark):
    counts = spark.createDataFrame([(1, 5), (2, 9), (3, 5), (4, 7)], "level int, users long")
    assert [r.level for r in by_size(counts, "users", "level").collect()] == [2, 4, 1, 3]


def test_tiers_in_size_order(spark, sf0001):
    rows = customers.tier_counts_by_size(spark, sf0001).collect()
    total = sum(r.users for r in rows)
    assert [(r.users, r.level) for r in rows] == sorted(((r.users, r.level) for r in rows), key=lambda x: (-x[0], x[1]))
    assert all(abs(float(r.share.removesuffix("%")) - 100 * r.users / total) <= 0.0051 for r in rows)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_crawler_runs_keep_many_tasks(spark, sf0001):
    assert "REPARTITION_BY_NUM" in _plan(visits.crawlers(read_user_actions(spark, sf0001)))


def test_trending_items_keep_many_tasks(spark, tmp_path):
    state = spark.createDataFrame([(1, 2, dt.datetime(2020, 12, 1))], "user_id long, item_id long, event_ts timestamp_ntz")
    state.withColumn("batch_id", F.lit(0)).write.partitionBy("batch_id").parquet(f"{tmp_path}/sights")
    live = live_actions.current_trending_items(spark, str(tmp_path))
    assert _plan(live).count("REPARTITION_BY_NUM") == 2 and live.count() == 24


def test_day_partitions_are_dealt_before_they_are_written(spark, sf0001, monkeypatch):
    written = {}

    def keep(tables, path, **options):
        written.update(tables)
        return storage.write_tables(tables, path, **options)

    monkeypatch.setattr(ingest, "write_tables", keep)
    ingest.ingest_user_actions(spark, sf0001)
    assert "REBALANCE_PARTITIONS" in _plan(written["actions"])
