"""Who will buy in the coming days: a model trained on the days before the last known one."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_segments.operators.actions import BUY, CART, CLICK, FAVORITE
from retail_segments.operators.common import materialize

#: Days back over which actions are counted.
SPANS = (1, 3, 7, 28)


def shopper_features(usable: DataFrame, day: _dt.date) -> DataFrame:
    """Per user with an action before ``day``: logarithms of action counts by code and age, of active days, and recency.

    Only earlier rows are read.  Days are counted per (user, day) first, so a
    very active account is one row a day.
    """
    earlier = usable.where(F.col("day") < F.lit(day))
    kinds = {"click": CLICK, "favorite": FAVORITE, "cart": CART, "buy": BUY}
    daily = earlier.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("any"), *[F.count_if(F.col("behavior_type") == code).alias(k) for k, code in kinds.items()])
    age = F.date_diff(F.lit(day), F.col("day"))
    counts = [F.log1p(F.sum(F.when(age <= span, F.col(k)).otherwise(0))).alias(f"{k}_{span}") for k in ("any", *kinds) for span in SPANS]
    return daily.groupBy("user_id").agg(*counts, F.log1p(F.count(F.lit(1))).alias("days"), F.log1p(F.min(age)).alias("recency"))


def buyers_between(usable: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(user_id, bought) with ``bought`` 1 for users who bought from ``first`` to ``last``, both included."""
    return (usable.where((F.col("behavior_type") == BUY) & F.col("day").between(F.lit(first), F.lit(last)))
            .select("user_id").distinct().withColumn("bought", F.lit(1)))


def purchase_scores(usable: DataFrame, day: _dt.date, horizon: int = 7) -> DataFrame:
    """(user_id, score): how likely each user with an earlier action buys in the ``horizon`` days from ``day``.

    The model learns from the same question asked ``horizon`` days earlier,
    whose answer was known before ``day``.  Where that has only one answer,
    every user scores its share of buyers, and 0 without any users.
    """
    past = day - _dt.timedelta(days=horizon)
    known = materialize(shopper_features(usable, past).join(buyers_between(usable, past, day - _dt.timedelta(days=1)), "user_id", "left")
                        .fillna(0, ["bought"]), "propensity-training")
    current = shopper_features(usable, day)
    total, bought = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("bought"), F.lit(0))).first()
    if bought in (0, total):
        return current.select("user_id", F.lit(bought / total if total else 0.0).alias("score"))
    columns = [c for c in known.columns if c not in ("user_id", "bought")]
    assemble = VectorAssembler(inputCols=columns, outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=0.01, maxIter=50).fit(assemble.transform(known))
    return model.transform(assemble.transform(current)).select("user_id", vector_to_array("probability")[1].alias("score"))
