"""Jobs without one SQL statement: tier history, back-test, returns, purchase scores, pair counts of large sets."""

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_segments.functions.labels import percent_label, percent_of
from retail_segments.operators import history, propensity
from retail_segments.operators.actions import usable_actions
from retail_segments.operators.sales import clean_sales_lines, kept_sales
from retail_segments.plans import campaigns
from retail_segments.sources.storage import work_dir
from retail_segments.sources.tables import read_retail_lines, read_user_actions
from tests.helpers import data_dir, duck_rows
from tests.test_customers import _tiers_sql

DAYS = [dt.date(2020, 1, 1), dt.date(2020, 5, 1), dt.date(2020, 9, 10), dt.date(2020, 12, 10)]


def tiers_on(day, folder):
    cols, rows = duck_rows(_tiers_sql(day.isoformat()), data_dir(folder))
    return {r[cols.index("user_id")]: (r[cols.index("level")], r[cols.index("tier")]) for r in rows}


def test_tier_history_over_several_runs(spark):
    periods = {}
    for day in DAYS:
        for user, now in tiers_on(day, "odd").items():
            held = periods.setdefault(user, [])
            if held and held[-1][2:] != now:
                held[-1] = (held[-1][0], day, *held[-1][2:])
            if not held or held[-1][1]:
                held.append((day, None, *now))
    want = sorted((user, *p) for user, held in periods.items() for p in held)
    target = work_dir(spark, "history-test")
    got = sorted(map(tuple, campaigns.tier_history_job(spark, data_dir("odd"), target, DAYS).collect()), key=lambda r: r[:2])
    assert got == sorted(want, key=lambda r: r[:2])
    again = campaigns.tier_history_job(spark, data_dir("odd"), target, DAYS[-1:]).collect()
    assert sorted(map(tuple, again), key=lambda r: r[:2]) == got


def test_history_keeps_customers_absent_from_a_run(spark):
    columns, day = "user_id long, level int, tier string", dt.date(2020, 2, 1)
    first = history.apply_run(None, spark.createDataFrame([(1, 3, "c"), (2, 4, "d")], columns), dt.date(2020, 1, 1))
    second = history.apply_run(first, spark.createDataFrame([(1, 5, "e"), (3, 3, "c")], columns), day)
    want = {(1, dt.date(2020, 1, 1), day, 3), (1, day, None, 5), (2, dt.date(2020, 1, 1), None, 4), (3, day, None, 3)}
    assert {tuple(r)[:4] for r in second.collect()} == want
    corrected = history.apply_run(second, spark.createDataFrame([(1, 3, "c")], columns), day)
    assert {tuple(r)[:4] for r in corrected.collect()} == {(1, dt.date(2020, 1, 1), None, 3), (2, dt.date(2020, 1, 1), None, 4)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_counts_later_business(spark, folder):
    tiers, spend = tiers_on(campaigns.TESTED_ON, folder), collections.Counter()
    for r in clean_sales_lines(read_retail_lines(spark, data_dir(folder))).collect():
        if campaigns.TESTED_ON <= r.transaction_day <= campaigns.TESTED_UNTIL:
            spend[r.user_id] += r.sales
    got = {r.level: r for r in campaigns.tier_backtest(spark, data_dir(folder)).collect()}
    assert set(got) == {level for level, _ in tiers.values()}
    for level, row in got.items():
        users = [u for u, (held, _) in tiers.items() if held == level]
        back = [u for u in users if u in spend]
        assert (row.users, row.returned) == (len(users), len(back)) and row.later_spend == sum((spend[u] for u in back), Decimal(0))
        assert row.return_rate == pytest.approx(len(back) / len(users)) and row.spend_per_user == pytest.approx(float(row.later_spend) / len(users))


def test_returns_cancel_the_earliest_kept_units(spark):
    # Invented lines of two customers and two products; minus marks returns, some of which find nothing to cancel.
    draw, rows = random.Random(5), []
    for n in range(400):
        rows.append((n // 3, f"2020/{draw.randint(1, 3)}/{draw.randint(1, 9)}", draw.choice("ab"), "name", draw.choice([1, 2, 5, -1, -2, -4]),
                     Decimal(draw.randint(1, 4)), draw.choice([1, 2]), "x"))
    rows += [(900, None, "a", "name", -50, Decimal(1), 1, "x"), (901, "2020/1/1", "a", "name", -50, Decimal(1), None, "x")]
    schema = "transaction_no long, transaction_date string, product_no string, product_name string, quan long, item_price decimal(10,2), user_id long, country string"
    units, returns = collections.defaultdict(list), collections.defaultdict(list)
    for no, day, product, _, quan, price, user, _ in rows[:-2]:
        when = tuple(map(int, day.split("/")))
        if quan > 0:
            units[user, product].append([when, no, price, quan, 0])
        else:
            returns[user, product].append((when, -quan))
    for key, back in returns.items():
        for when, count in sorted(back):
            for sale in sorted(units[key], key=lambda s: s[:4]):
                taken = min(count, sale[3] - sale[4]) if sale[0] <= when else 0
                sale[4], count = sale[4] + taken, count - taken
    want = sorted((user, product, no, quan, price, gone) for (user, product), sales in units.items() for _, no, price, quan, gone in sales)
    got = kept_sales(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.user_id, r.product_no, r.transaction_no, r.quan, r.item_price, r.returned) for r in got) == want
    assert all(r.net_sales == (r.quan - r.returned) * r.item_price for r in got)


def rank_quality(rows):
    """Chance that a buyer scores above another shopper (area under the ROC curve)."""
    ranked, below, won = sorted(rows), 0, 0.0
    for _, tied in itertools.groupby(ranked, key=lambda r: r[0]):
        tied = [b for _, b in tied]
        won += sum(tied) * (below + (len(tied) - sum(tied)) / 2)
        below += len(tied) - sum(tied)
    return won / (below * (len(rows) - below))


def test_purchase_scores_rank_buyers_and_read_no_later_row(spark):
    day, usable = dt.date(2020, 12, 12), usable_actions(read_user_actions(spark, data_dir("sf0.1")))
    scores = {r.user_id: r.score for r in propensity.purchase_scores(usable, day).collect()}
    earlier = {r.user_id: r.score for r in propensity.purchase_scores(usable.where(F.col("day") < F.lit(day)), day).collect()}
    assert scores == pytest.approx(earlier, abs=1e-9)
    bought = {r.user_id for r in propensity.buyers_between(usable, day, dt.date(2020, 12, 18)).collect()}
    counts = {r.user_id: r["count"] for r in usable.where(F.col("day") < F.lit(day)).groupBy("user_id").count().collect()}
    assert set(counts) == set(scores) and all(0 <= s <= 1 for s in scores.values())
    assert rank_quality([(scores[u], int(u in bought)) for u in scores]) > rank_quality([(n, int(u in bought)) for u, n in counts.items()]) - 0.02


def test_purchase_scores_without_buyers(spark):
    usable = usable_actions(read_user_actions(spark, data_dir("odd")))
    assert propensity.purchase_scores(usable.where("false"), dt.date(2020, 12, 12)).collect() == []
    clicks = propensity.purchase_scores(usable.where("behavior_type = '1'"), dt.date(2020, 12, 12)).collect()
    assert clicks and {r.score for r in clicks} == {0.0}


def test_percentages_round_exact_halves_up(spark):
    rows = spark.createDataFrame([(1, 800), (1, 8), (2, 3), (0, 5), (5, 5), (3, 0), (1, 20000)], "part long, whole long")
    got = [r[0] for r in rows.select(percent_of(F.col("part"), F.col("whole"))).collect()]
    assert got == ["0.13%", "12.50%", "66.67%", "0.00%", "100.00%", None, "0.01%"]
    labels = spark.createDataFrame([(0.00125,), (0.5,), (None,), (0.12345,)], "r double").select(percent_label("r")).collect()
    assert [r[0] for r in labels] == ["0.13%", "50.00%", None, "12.35%"]
