"""Forecasts of customer spend and product orders, learned from the days before the forecast starts.

Both ask a question whose answer is already known (the same forecast, made
some weeks earlier), fit a linear model to it and put the model to the present.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_segments.functions.parsing import transaction_day
from retail_segments.operators.common import materialize

#: Days back over which a customer's spend and lines are summed.
SPANS = (30, 91, 182, 365)
#: Weeks back over which a product's orders are averaged.
WEEKS = (1, 4, 12, 26)
#: Weeks ahead for which orders are forecast.
AHEAD = 4


def _fit(known: DataFrame, inputs: list[str], label: str) -> tuple[VectorAssembler, LinearRegressionModel]:
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    return assemble, LinearRegression(labelCol=label, regParam=1e-3).fit(assemble.transform(known))


def spend_history(clean: DataFrame, day: _dt.date) -> DataFrame:
    """Per customer with a clean line before ``day``: logarithms of spend, lines, recency and days since the first line."""
    age = F.date_diff(F.lit(day), F.col("transaction_day"))
    sums = [F.log1p(F.sum(F.when(age <= span, value).otherwise(0)).cast("double")).alias(f"{name}_{span}")
            for name, value in (("spend", F.col("sales")), ("lines", F.lit(1))) for span in SPANS]
    return clean.where(age > 0).groupBy("user_id").agg(
        *sums, F.log1p(F.min(age)).alias("recency"), F.log1p(F.max(age)).alias("tenure"))


def spend_between(clean: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(user_id, spent): exact spend of each customer from ``first`` to ``last``, both included."""
    return (clean.where(F.col("transaction_day").between(F.lit(first), F.lit(last)))
            .groupBy("user_id").agg(F.sum("sales").cast("decimal(38,2)").alias("spent")))


def spend_forecast(clean: DataFrame, day: _dt.date, horizon: int = 91) -> DataFrame:
    """(user_id, forecast): expected spend of each earlier customer in the ``horizon`` days from ``day``.

    The model is fitted to logarithms, so that a few large buyers do not rule
    it, and its forecasts are scaled to the total that it should have given
    ``horizon`` days earlier.  No line from ``day`` on is read.  Without
    customers or spend to learn from, every forecast is 0.
    """
    past = day - _dt.timedelta(days=horizon)
    answer = spend_between(clean, past, day - _dt.timedelta(days=1))
    known = materialize(
        spend_history(clean, past).join(answer, "user_id", "left")
        .withColumn("spent", F.coalesce(F.col("spent").cast("double"), F.lit(0.0))).withColumn("target", F.log1p("spent")),
        "spend-training")
    current = spend_history(clean, day)
    inputs = [c for c in known.columns if c not in ("user_id", "spent", "target")]
    if not known.where("spent > 0").take(1):
        return current.select("user_id", F.lit(0.0).alias("forecast"))
    assemble, model = _fit(known, inputs, "target")
    # No forecast exceeds the largest answer seen, which keeps exponents of unusual customers in bounds.
    highest = known.agg(F.max("target")).first()[0]
    amount: Column = F.expm1(F.greatest(F.lit(0.0), F.least(F.col("prediction"), F.lit(highest))))
    spent, given = model.transform(assemble.transform(known)).agg(F.sum("spent"), F.sum(amount)).first()
    scale = spent / given if given else 0.0
    return model.transform(assemble.transform(current)).select("user_id", (amount * scale).alias("forecast"))


def weekly_orders(lines: DataFrame, start: _dt.date) -> DataFrame:
    """(product_no, week, orders): distinct transactions per product and week of seven days.

    Week 0 starts on ``start``; earlier weeks are negative.
    """
    week = F.floor(F.date_diff(transaction_day("transaction_date"), F.lit(start)) / 7).cast("int")
    return (lines.select("product_no", week.alias("week"), "transaction_no").distinct()
            .groupBy("product_no", "week").agg(F.count(F.lit(1)).alias("orders")))


def order_forecast(weekly: DataFrame) -> DataFrame:
    """(product_no, forecast): expected orders in each of the AHEAD weeks from week 0, per product ordered before.

    Only weeks before 0 are read.  The model weighs each product's mean
    orders over several spans; it is fitted to forecasts made AHEAD, twice and
    three times AHEAD weeks earlier.  Without any of these the mean of the last
    AHEAD weeks is the forecast.
    """
    starts = F.explode(F.array(*[F.lit(-AHEAD * k) for k in range(4)])).alias("start")
    back = F.col("start") - F.col("week")
    means = [(F.sum(F.when(back.between(1, span), F.col("orders")).otherwise(0)) / span).alias(f"mean_{span}") for span in WEEKS]
    after = F.sum(F.when(back.between(1 - AHEAD, 0), F.col("orders")).otherwise(0)) / AHEAD
    levels = materialize(
        weekly.where("week < 0").select("*", starts).groupBy("product_no", "start")
        .agg(*means, after.alias("after"), F.min("week").alias("first")).where("first < start"), "order-levels")
    known, current = levels.where("start < 0"), levels.where("start = 0")
    if not known.take(1):
        return current.select("product_no", F.col(f"mean_{AHEAD}").alias("forecast"))
    assemble, model = _fit(known, [f"mean_{span}" for span in WEEKS], "after")
    return model.transform(assemble.transform(current)).select(
        "product_no", F.greatest(F.lit(0.0), F.col("prediction")).alias("forecast"))
