"""Forecasts learn from earlier lines only, cover every row and rank or fit at least as well as plain ones."""

import collections
import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retail_segments.functions.parsing import transaction_day
from retail_segments.operators import forecast
from retail_segments.operators.sales import clean_sales_lines
from retail_segments.plans import campaigns
from retail_segments.sources.tables import read_retail_lines
from tests.helpers import data_dir


def rank_correlation(a: pd.Series, b: pd.Series) -> float:
    return a.rank().corr(b.rank())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_value_forecast(spark, folder):
    clean = clean_sales_lines(read_retail_lines(spark, data_dir(folder))).toPandas()
    clean["sales"] = clean["sales"].astype(float)
    got = campaigns.customer_value_forecast_job(spark, data_dir(folder)).toPandas().set_index("user_id").astype(float)
    earlier = clean[clean.transaction_day < dt.date(2020, 9, 10)]
    assert got.index.is_unique and set(got.index) == set(earlier.user_id)
    later = clean[clean.transaction_day.between(dt.date(2020, 9, 10), dt.date(2020, 12, 9))]
    spent = later.groupby("user_id").sales.sum().reindex(got.index).fillna(0)
    assert np.allclose(got.spent, spent) and (got.forecast >= 0).all() and np.isfinite(got.forecast).all()
    if folder == "sf0.1":
        before = earlier[earlier.transaction_day >= dt.date(2020, 6, 12)].groupby("user_id").sales.sum().reindex(got.index).fillna(0)
        assert rank_correlation(got.forecast, spent) > rank_correlation(before, spent)
        assert spent.sum() / 3 < got.forecast.sum() < spent.sum() * 3


def test_later_lines_change_no_forecast(spark):
    day = dt.date(2020, 9, 10)
    clean = clean_sales_lines(read_retail_lines(spark, data_dir("sf0.01")))
    whole, cut = (dict(forecast.spend_forecast(c, day).collect()) for c in (clean, clean.where(F.col("transaction_day") < F.lit(day))))
    assert whole == pytest.approx(cut)
    weekly = forecast.weekly_orders(read_retail_lines(spark, data_dir("sf0.01")).where(transaction_day("transaction_date").isNotNull()), day)
    whole, cut = (dict(forecast.order_forecast(w).collect()) for w in (weekly, weekly.where("week < 0")))
    assert whole == pytest.approx(cut)


def test_forecasts_with_nothing_to_learn_from(spark):
    clean = clean_sales_lines(read_retail_lines(spark, data_dir("sf0.001")))
    assert forecast.spend_forecast(clean.where("false"), dt.date(2020, 9, 10)).collect() == []
    only_new = forecast.spend_forecast(clean.where("transaction_day >= '2020-09-01'"), dt.date(2020, 9, 2)).collect()
    assert {r.forecast for r in only_new} <= {0.0}
    weekly = spark.createDataFrame([("a", -1, 4), ("a", -2, 2), ("b", 0, 9)], "product_no string, week int, orders long")
    assert [tuple(r) for r in forecast.order_forecast(weekly).collect()] == [("a", 1.5)]
