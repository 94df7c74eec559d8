"""Compaction of per-batch streaming partials keeps every live aggregate unchanged."""

from pyspark.sql import functions as F

from retail_segments.operators.actions import usable_actions
from retail_segments.operators.sales import clean_sales_lines, customer_features, rfm_features
from retail_segments.plans.customers import SALES_AS_OF
from retail_segments.sources.storage import work_dir
from retail_segments.sources.tables import read_retail_lines, read_user_actions
from retail_segments.streaming import actions as live_actions
from retail_segments.streaming import sales as live_sales
from retail_segments.streaming.batches import latest_snapshot
from tests.helpers import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_keeps_traffic_and_stage_totals(spark):
    actions = read_user_actions(spark, data_dir("odd"))
    parts = actions.randomSplit([1.0, 1.0, 1.0], seed=11)
    plain, compacted = work_dir(spark, "plain_state"), work_dir(spark, "compacted_state")
    handlers = [live_actions.visit_partials_handler, live_actions.stage_partials_handler]
    for batch_id, part in enumerate(parts):
        part = part.persist()
        for state in (plain, compacted):
            for make in handlers:
                make(state)(part, batch_id)
        if batch_id == 1:
            live_actions.compact_state(spark, compacted)
            assert latest_snapshot(spark, f"{compacted}/visits") == 1
    for read in (live_actions.current_daily_traffic, live_actions.current_paying_rate,
                 live_actions.current_stage_totals):
        assert _rows(read(spark, compacted)) == _rows(read(spark, plain))
    live_actions.compact_state(spark, compacted)
    live_actions.compact_state(spark, compacted)  # nothing new: the snapshot is reused
    assert latest_snapshot(spark, f"{compacted}/visits") == 2
    assert _rows(live_actions.current_daily_traffic(spark, compacted)) == \
        _rows(live_actions.current_daily_traffic(spark, plain))
    total = live_actions.current_daily_traffic(spark, compacted).agg(F.sum("pv")).first()[0]
    assert total == usable_actions(actions).count()


def test_named_batches_count_once_through_stops_and_compaction(spark):
    state = work_dir(spark, "named_batches")
    lines = read_retail_lines(spark, data_dir("odd"))
    parts = [lines.where(F.coalesce(F.pmod("transaction_no", F.lit(3)), F.lit(0)) == i) for i in range(3)]
    assert live_sales.refresh_with_batch(spark, state, "2020/12/01", parts[0])
    # A stop after the partials and before the marker: nothing of that batch counts, and an empty one replaces it.
    live_sales.customer_partials(parts[1]).write.parquet(f"{state}/customers/batch_id=1")
    live_sales.compact_rfm_state(spark, state)
    assert _rows(live_sales.rfm_state(spark, state, SALES_AS_OF)) == _features(parts[0])
    assert live_sales.refresh_with_batch(spark, state, "nothing: new", lines.limit(0))
    assert _rows(live_sales.rfm_state(spark, state, SALES_AS_OF)) == _features(parts[0])
    for name, part in zip(["2020/12/01", "2020/12/02", "100%"], parts, strict=True):
        assert live_sales.refresh_with_batch(spark, state, name, part) == (name != "2020/12/01")
    assert _rows(live_sales.rfm_state(spark, state, SALES_AS_OF)) == _features(lines)
    live_sales.compact_rfm_state(spark, state)
    assert _rows(live_sales.rfm_state(spark, state, SALES_AS_OF)) == _features(lines)


def _features(lines):
    return _rows(rfm_features(customer_features(clean_sales_lines(lines), SALES_AS_OF)))
