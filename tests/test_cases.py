"""Small hand-worked cases: every input row here is made up for the test."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from retail_segments.functions.dates import elapsed_days
from retail_segments.operators import funnel, quantiles, recency, repurchase, rfm, sales, traffic
from retail_segments.operators.actions import buy_actions, usable_actions
from retail_segments.sources.schemas import RETAIL_LINES_SCHEMA, USER_ACTIONS_SCHEMA

AS_OF_ACTIONS = dt.date(2020, 12, 19)
AS_OF_SALES = dt.date(2020, 12, 10)
LOAD = dt.datetime(2020, 12, 20)

# f1, user, item, behaviour, day
EVENTS = [
    (1, 1, 10, "1", "2020-12-01"), (2, 1, 10, "4", "2020-12-01"), (3, 1, 10, "4", "2020-12-01"),
    (4, 2, 20, "1", "2020-12-01"), (5, 2, 20, "2", "2020-12-01"), (6, 1, 10, "4", "2020-12-04"),
    (7, 2, 20, "3", "2020-12-04"), (8, 2, 20, "4", "2020-12-04"), (9, 3, 30, "1", "2020-12-04"),
    (10, 3, 30, "4", "2020-12-18"), (11, 1, 11, "4", "2020-12-18"), (12, 4, 40, "1", "2020-12-18"),
]


@pytest.fixture(scope="module")
def actions(spark):
    rows = [(u, i, b, None, None, f"{d} 00", k, LOAD) for k, u, i, b, d in EVENTS]
    return spark.createDataFrame(rows, USER_ACTIONS_SCHEMA)


def _by_day(df, *cols):
    return {r["day"].isoformat(): tuple(r[c] for c in cols) for r in df.collect()}


def test_traffic_and_paying_rate(actions):
    usable = usable_actions(actions)
    kpi = _by_day(traffic.daily_kpi_summary(usable), "pv", "uv", "paying_rate")
    assert kpi == {"2020-12-01": (5, 2, 0.5), "2020-12-04": (4, 3, pytest.approx(2 / 3)),
                   "2020-12-18": (3, 3, pytest.approx(2 / 3))}
    assert _by_day(traffic.daily_paying_rate(usable), "buyers", "active_users") == {
        "2020-12-01": (1, 2), "2020-12-04": (2, 3), "2020-12-18": (2, 3)}


def test_repurchase(actions):
    pairs = repurchase.item_purchase_counts(buy_actions(actions))
    rate = repurchase.repurchase_rate(pairs).first()
    assert (rate["repeats"], rate["purchases"]) == (2, 6)
    assert rate["rate_pct"] == pytest.approx(100 * 2 / 6)
    dist = repurchase.repurchase_distribution(repurchase.repeat_purchase_pairs(pairs)).collect()
    assert [(r["repeats"], r["pairs"]) for r in dist] == [(2, 1)]


def test_purchase_gaps(actions):
    gaps = repurchase.purchase_gaps(repurchase.purchase_days(buy_actions(actions)))
    assert sorted((r["user_id"], r["gap_days"]) for r in gaps.collect()) == [(1, 3), (1, 14)]


def test_funnel_rates(spark, actions):
    codes = spark.createDataFrame([("1", "click", 1), ("2", "favorite", 3), ("3", "cart", 2), ("4", "buy", 4)],
                                  "behavior_type string, behavior_name string, funnel_order int")
    rows = funnel.conversion_funnel(usable_actions(actions), funnel.funnel_stages(codes)).collect()
    assert [(r["stage"], r["events"], r["rate_pct"]) for r in rows] == [
        ("click", 4, 100.0), ("cart", 1, 25.0), ("favorite", 1, 25.0), ("buy", 6, 150.0)]


def test_rf_features_and_segments(actions):
    feats = recency.rf_features(recency.buyer_activity(buy_actions(actions), AS_OF_ACTIONS))
    assert sorted(tuple(r) for r in feats.collect()) == [(1, 1, 4), (2, 15, 1), (3, 1, 1)]
    seg = {r["user_id"]: r["code"] for r in recency.rf_segments(feats).collect()}
    assert seg == {1: "22", 2: "11", 3: "21"}
    with pytest.raises(ValueError):
        recency.rf_segments(feats, strict=True)


def test_rf_segments_all_four(spark):
    feats = spark.createDataFrame([(1, 1, 4), (2, 2, 1), (3, 10, 3), (4, 15, 2)],
                                  "user_id long, recency int, frequency long")
    seg = {r["user_id"]: (r["code"], r["segment"]) for r in recency.rf_segments(feats).collect()}
    assert seg == {1: ("22", "valuable"), 2: ("21", "develop"), 3: ("12", "retain"), 4: ("11", "win_back")}


def test_sales_features(spark):
    rows = [
        (1, "2020/12/01", "P1", "A", 2, Decimal("5.00"), 1, "UK"),
        (1, "2020/12/01", "P2", "B", 1, Decimal("20.00"), 1, "UK"),
        (2, "2020/12/8", "P3", "C", 3, Decimal("10.00"), 1, "UK"),
        (3, "2020/11/10", "P4", "D", 4, Decimal("2.50"), 2, "UK"),
        (4, "2020/12/09", "P4", "D", -1, Decimal("2.50"), 2, "UK"),
        (5, "2020/12/09", "P5", "E", 1, Decimal("0.00"), 3, "UK"),
        (6, "2020/12/09", "P6", "F", 1, Decimal("7.00"), None, "UK"),
        (7, "2020/12/09", "P7", "G", 1, Decimal("9.00"), 2, None),
        (8, "2020/2/30", "P7", "G", 1, Decimal("9.00"), 2, "UK"),
    ]
    lines = spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)
    feats = sales.customer_features(sales.clean_sales_lines(lines), AS_OF_SALES)
    got = sorted((r["user_id"], r["recency"], r["frequency"], r["monetary"], r["avg_spend"])
                 for r in feats.collect())
    assert got == [(1, 2, 3, Decimal("60.00"), 20.0), (2, 30, 1, Decimal("10.00"), 10.0)]


def test_nearest_quantiles_boundaries(spark):
    ten = spark.createDataFrame([(i,) for i in range(1, 11)], "v int")
    edges = quantiles.nearest_quantiles(ten, "v", rfm.QUINTILES)
    assert edges[1:-1] == [3, 5, 6, 8]
    bins = [r[0] for r in ten.select(rfm.bin_index("v", edges[1:-1])).orderBy("v").collect()]
    assert bins == [1, 1, 1, 2, 2, 3, 4, 4, 5, 5]
    five = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    assert quantiles.nearest_quantiles(five, "v", [0.125, 0.375, 0.625, 0.875]) == [1, 3, 3, 5]
    rep = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]], "v int")
    e = quantiles.nearest_quantiles(rep, "v", rfm.QUINTILES)
    assert e[1:-1] == [1, 1, 1, 3]
    bins = [r[0] for r in rep.select(rfm.bin_index("v", e[1:-1])).orderBy("v").collect()]
    assert bins == [1, 1, 1, 1, 1, 1, 4, 4, 5, 5]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=80),
       st.lists(st.sampled_from([0.0, 0.1, 0.125, 0.2, 0.25, 0.5, 0.6, 0.875, 1.0]), min_size=1, max_size=5))
def test_narrowing_search_matches_sorting(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    n, found = quantiles.values_at_positions(
        df, "v", lambda n: quantiles.nearest_rank_positions(n, probs), max_collect=3, pieces=4)
    ordered = sorted(values)
    for pos in quantiles.nearest_rank_positions(n, probs):
        assert found[pos] == ordered[pos]


def test_interpolated_median(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 10, 15]], "v int")
    assert quantiles.median(df, "v") == 6.0
    assert quantiles.interpolated_quantiles(df, "v", [0.25, 0.75]) == pytest.approx(
        list(np.percentile([1, 2, 10, 15], [25, 75])))


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 9, 22), dt.datetime(2020, 12, 10)),
                                (dt.datetime(2020, 12, 10, 2), dt.datetime(2020, 12, 10))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days("s", "e")).collect()] == [0, -1]


def test_null_order_keys_count_once(spark):
    rows = [(1, 5, "4", None, None, "2020-12-01 00", k, LOAD) for k in (7, None, None)]
    df = spark.createDataFrame(rows, USER_ACTIONS_SCHEMA)
    assert repurchase.item_purchase_counts(buy_actions(df)).first()["purchases"] == 2


def test_top_customers_order(spark):
    rows = [(i, 30, 5, Decimal(i), 3, 3, 3, 333 if i % 2 else 444, 1 + i % 8) for i in range(1, 300)]
    scores = spark.createDataFrame(rows, "user_id long, recency int, frequency long, monetary decimal(38,2), "
                                         "r_score int, f_score int, m_score int, rfm int, level int")
    tiers = scores.withColumn("tier", F.lit("x"))
    top = rfm.top_customers_by_level(tiers, 100).collect()
    assert [r["rank"] for r in top] == list(range(1, 101))
    keys = [(-r["level"], -r["rfm"], -r["monetary"], r["user_id"]) for r in top]
    assert keys == sorted(keys)


# Made-up lines for the cohort tests: a same-day repeat, a line exactly 30 and
# one 31 days after the first day, a repeated row, a return and a null country.
COHORT_LINES = [
    (1, "2020/11/30", "P1", "A", 1, Decimal("10.00"), 1, "UK"),
    (2, "2020/11/30", "P1", "A", 1, Decimal("10.00"), 1, "UK"),
    (3, "2020/12/30", "P1", "A", 1, Decimal("10.00"), 1, "UK"),
    (4, "2020/12/2", "P1", "A", 1, Decimal("10.00"), 2, "UK"),
    (4, "2020/12/2", "P1", "A", 1, Decimal("10.00"), 2, "UK"),
    (5, "2021/1/2", "P1", "A", 1, Decimal("10.00"), 2, "UK"),
    (6, "2020/12/06", "P1", "A", 1, Decimal("10.00"), 3, "UK"),
    (7, "2020/12/07", "P1", "A", -1, Decimal("10.00"), 3, "UK"),
    (8, "2020/12/08", "P1", "A", 1, Decimal("10.00"), 3, None),
    (9, "2020/12/07", "P1", "A", 1, Decimal("10.00"), 4, "UK"),
    (10, "2020/12/08", "P1", "A", 1, Decimal("10.00"), 4, "UK"),
    (11, "2020/12/07", "P1", "A", 1, Decimal("10.00"), 5, "UK"),
    (12, "2020/12/07", "P1", "A", 1, Decimal("10.00"), 5, "UK"),
]


def test_buyer_retention_by_first_week(spark):
    clean = sales.clean_sales_lines(spark.createDataFrame(COHORT_LINES, RETAIL_LINES_SCHEMA))
    got = {r["cohort_week"].isoformat(): (r["new_buyers"], r["retained_buyers"], r["retention_rate"])
           for r in sales.buyer_retention_by_first_week(clean, 30).collect()}
    assert got == {"2020-11-30": (3, 1, 1 / 3), "2020-12-07": (2, 1, 0.5)}


def test_cohort_monthly_spend(spark):
    clean = sales.clean_sales_lines(spark.createDataFrame(COHORT_LINES, RETAIL_LINES_SCHEMA))
    got = {(r["cohort_month"].isoformat(), r["months_since"]):
           (r["active_buyers"], r["spend"], r["cohort_buyers"], r["active_share"])
           for r in sales.cohort_monthly_spend(clean).collect()}
    assert got == {("2020-11-01", 0): (1, Decimal("20.00"), 1, 1.0),
                   ("2020-11-01", 1): (1, Decimal("10.00"), 1, 1.0),
                   ("2020-12-01", 0): (4, Decimal("70.00"), 4, 1.0),
                   ("2020-12-01", 1): (1, Decimal("10.00"), 4, 0.25)}


def test_view_to_buy_lag(spark):
    # Made-up events: (user, item, behaviour, category, hour)
    events = [
        (1, 10, "1", 7, "2020-12-01 22"), (1, 10, "4", 7, "2020-12-02 21"),
        (2, 10, "1", 7, "2020-12-01"), (2, 10, "1", 7, "2020-12-01 22"), (2, 10, "4", 7, "2020-12-02 22"),
        (3, 11, "4", 8, "2020-12-01 10"), (3, 11, "1", 8, "2020-12-02 10"),
        (4, 11, "1", 8, "2020-12-01 10"),
        (5, 12, "1", None, "2020-12-01 10"), (5, 12, "4", None, "2020-12-02 10"),
        (6, 12, "1", 8, "2020-12-01 05"), (6, 12, "1", 8, "2020-12-01 05"),
        (6, 12, "4", 8, "2020-12-04 04"), (6, 12, "4", 8, "2020-12-05 04"),
    ]
    rows = [(u, i, b, None, c, t, k, LOAD) for k, (u, i, b, c, t) in enumerate(events)]
    usable = usable_actions(spark.createDataFrame(rows, USER_ACTIONS_SCHEMA))
    got = {(r["item_category"], r["lag_days"]): r["pairs"] for r in funnel.view_to_buy_lag(usable).collect()}
    # Item 12 has rows without a category; it belongs to the one of its other rows.
    assert got == {(7, 0): 1, (7, 1): 1, (8, 1): 1, (8, 2): 1}


def test_cart_abandonment_by_day(spark):
    # Made-up events: (user, item, behaviour, hour)
    events = [
        (1, 1, "3", "2020-12-01 10"), (1, 1, "4", "2020-12-01 10"),
        (2, 1, "3", "2020-12-01 10"), (2, 1, "4", "2020-12-08 10"),
        (3, 1, "3", "2020-12-01 10"), (3, 1, "4", "2020-12-08 09"),
        (4, 2, "4", "2020-11-30 10"), (4, 2, "3", "2020-12-01 10"),
        (5, 2, "3", "2020-12-02 08"), (5, 2, "4", "2020-12-02 09"), (5, 2, "3", "2020-12-02 11"),
        (6, None, "3", "2020-12-02 08"),
    ]
    rows = [(u, i, b, None, 1, t, k, LOAD) for k, (u, i, b, t) in enumerate(events)]
    usable = usable_actions(spark.createDataFrame(rows, USER_ACTIONS_SCHEMA))
    got = {r["day"].isoformat(): (r["carted_pairs"], r["abandoned_pairs"], r["abandonment_rate"])
           for r in funnel.cart_abandonment_by_day(usable, 7).collect()}
    assert got == {"2020-12-01": (4, 2, 0.5), "2020-12-02": (1, 0, 0.0)}


def test_purchase_before_the_first_view_does_not_hide_a_later_one(spark):
    rows = [(1, 7, "4", "2020-12-01 08:00:00", 5), (1, 7, "1", "2020-12-02 08:00:00", 5), (1, 7, "4", "2020-12-04 09:00:00", None)]
    usable = (spark.createDataFrame(rows, "user_id long, item_id long, behavior_type string, ts string, item_category long")
              .withColumn("event_ts", F.to_timestamp("ts")))
    assert [tuple(r) for r in funnel.view_to_buy_lag(usable).collect()] == [(5, 2, 1)]


def test_percent_label_of_null_is_null(spark):
    from retail_segments.functions.labels import percent_label
    row = spark.createDataFrame([(0.5, None)], "a double, b double").select(percent_label("a"), percent_label("b")).first()
    assert tuple(row) == ("50.00%", None)


def test_batch_names_may_hold_any_character(spark, tmp_path):
    from retail_segments.sources import hadoop_fs
    from retail_segments.streaming import sales
    for name in ("b1", "2020/12/02", "2020/12/03"):
        hadoop_fs.write_text(spark, f"{tmp_path}/commits/batch={sales.quote(name, safe='')}/_COMMITTED", name)
    assert sales.committed_batches(spark, str(tmp_path)) == {"b1", "2020/12/02", "2020/12/03"}
