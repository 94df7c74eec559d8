"""Clean sales lines and per-customer features.

A line is *clean* when no column is null, quantity and unit price are
positive, and the transaction date is a real year/month/day date.  Returns
(negative quantities) are dropped, not netted.  Money stays decimal until a
feature must become a double, so totals do not depend on summation order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_segments.functions.dates import days_between
from retail_segments.functions.parsing import transaction_day

LINE_COLUMNS = ("transaction_no", "transaction_date", "product_no", "product_name",
                "quan", "item_price", "user_id", "country")


def line_amount(quantity: str = "quan", price: str = "item_price"):
    """Exact quantity x unit price (decimal; NULL when either is NULL)."""
    return F.col(quantity) * F.col(price)


def clean_line_condition(columns=LINE_COLUMNS):
    """Boolean Column: the line passes every cleaning rule."""
    cond = F.col("quan") > 0
    cond = cond & (F.col("item_price") > 0)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond & transaction_day("transaction_date").isNotNull()


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Clean lines with their parsed day and amount; repeated lines stay repeated.

    Columns: transaction_no, user_id, transaction_day, quan, item_price, sales.
    """
    return (lines
            .where(clean_line_condition())
            .select("transaction_no", "user_id",
                    transaction_day("transaction_date").alias("transaction_day"),
                    "quan", "item_price",
                    line_amount().alias("sales")))


def customer_features(clean: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """All per-customer features in one aggregation (one shuffle on user_id).

    recency: days from the latest clean day to ``as_of``; frequency: clean
    lines (not distinct transactions); monetary: exact total; avg_spend:
    total / lines as double.
    """
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    agg = clean.groupBy("user_id").agg(
        F.max("transaction_day").alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("sales").alias("total"),
    )
    return agg.select(
        "user_id",
        days_between("last_day", as_of).alias("recency"),
        "frequency",
        F.col("total").cast("decimal(38,2)").alias("monetary"),
        (F.col("total").cast("double") / F.col("frequency")).alias("avg_spend"),
    )


def rfm_features(features: DataFrame) -> DataFrame:
    """Recency, frequency and total spend per customer."""
    return features.select("user_id", "recency", "frequency", "monetary")


def cluster_features(features: DataFrame) -> DataFrame:
    """Recency, line count and average spend per line per customer."""
    return features.select("user_id", "recency", "frequency", "avg_spend")


def unmatched_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line counts and date span of product codes absent from the catalogue.

    Lines are aggregated per code *before* the anti-join, so a few best
    sellers that carry a large share of all lines never reach the join as
    hot keys; the join sees one row per distinct code.
    """
    per_code = (lines
                .select("product_no", transaction_day("transaction_date").alias("d"))
                .groupBy("product_no")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.min("d").alias("first_day"),
                     F.max("d").alias("last_day")))
    catalogue = products.select("product_no").where(F.col("product_no").isNotNull())
    return per_code.join(catalogue, "product_no", "left_anti")


def normalised_country(col: str = "country"):
    """Country text compared without surrounding spaces or letter case."""
    return F.lower(F.trim(F.col(col)))


def customer_countries(lines: DataFrame) -> DataFrame:
    """Each customer's country: the one on most of their clean lines.

    Ties go to the alphabetically first normalised name.  Lines are first
    counted per (customer, country) - a map-side partial aggregation - and
    the pick is a min over a (-lines, country) struct, so no customer's lines
    are ever gathered into one group.
    """
    per_pair = (lines.where(clean_line_condition())
                .groupBy("user_id", normalised_country().alias("country"))
                .agg(F.count(F.lit(1)).alias("lines")))
    best = F.min(F.struct((-F.col("lines")).alias("neg_lines"), F.col("country").alias("country")))
    return per_pair.groupBy("user_id").agg(best["country"].alias("country"))


def product_repurchase_rate(lines: DataFrame) -> DataFrame:
    """Per product: customers who bought it, those who bought it in more than one
    transaction, and the repeat share.

    Clean lines only.  Two aggregations: distinct transactions per
    (product, customer), then per product.  A best seller spreads over its
    many customers in the first and is combined map-side in the second.
    """
    per_buyer = (lines.where(clean_line_condition())
                 .groupBy("product_no", "user_id")
                 .agg(F.count_distinct("transaction_no").alias("transactions")))
    per_product = per_buyer.groupBy("product_no").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("transactions") > 1).alias("repeat_buyers"))
    return per_product.select(
        "product_no", "buyers", "repeat_buyers",
        F.try_divide(F.col("repeat_buyers").cast("double"),
                     F.col("buyers").cast("double")).alias("repurchase_rate"))


def buyer_retention_by_first_week(clean: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of each week's first-time buyers who buy again within ``within_days``.

    A customer's cohort is the Monday-start week of their first clean sales
    day; they are retained when they have a clean line on a later day at most
    ``within_days`` days after that first day (the tables carry days, not
    times, so a second order on the first day does not count).  Cohorts whose
    window runs past the last sales day are reported as they stand.

    Lines are first reduced to distinct (customer, day) pairs with a partial
    aggregate, which splits a very active customer over many tasks before any
    shuffle; the per-customer window then sees at most one row per calendar
    day.  Columns: cohort_week, new_buyers, retained_buyers, retention_rate.
    """
    days = clean.select("user_id", "transaction_day").distinct()
    first_day = F.min("transaction_day").over(Window.partitionBy("user_id"))
    gap = F.date_diff(F.col("transaction_day"), first_day)
    per_buyer = (days
                 .withColumn("returned", ((gap > 0) & (gap <= within_days)).cast("int"))
                 .withColumn("first_day", first_day)
                 .groupBy("user_id")
                 .agg(F.min("first_day").alias("first_day"),
                      F.max("returned").alias("returned")))
    return (per_buyer
            .groupBy(F.trunc("first_day", "week").alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("new_buyers"),
                 F.sum("returned").cast("bigint").alias("retained_buyers"))
            .withColumn("retention_rate",
                        F.col("retained_buyers").cast("double") / F.col("new_buyers")))


def _month_index(col: str):
    return F.year(col) * 12 + F.month(col)


def cohort_monthly_spend(clean: DataFrame) -> DataFrame:
    """Spend retention grid: per first-purchase month, activity in every later month.

    A customer's cohort is the calendar month of their first clean sales day.
    For each (cohort month, months since it) the grid gives the cohort's
    customers with a clean line in that month and their exact total spend;
    month 0 holds the whole cohort, whose size is repeated on every row with
    the active customers' share of it.

    Lines are summed per (customer, month) first with a partial aggregate,
    so the per-customer window sees at most one row per calendar month; the
    cohort window runs over the finished grid (one row per month).
    Columns: cohort_month, months_since, active_buyers, spend, cohort_buyers,
    active_share.
    """
    monthly = (clean
               .groupBy("user_id", F.trunc("transaction_day", "month").alias("month"))
               .agg(F.sum("sales").alias("spend")))
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    return (monthly
            .withColumn("cohort_month", cohort)
            .groupBy("cohort_month",
                     (_month_index("month") - _month_index("cohort_month")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_buyers"),
                 F.sum("spend").cast("decimal(38,2)").alias("spend"))
            .withColumn("cohort_buyers",
                        F.max(F.when(F.col("months_since") == 0, F.col("active_buyers")))
                        .over(Window.partitionBy("cohort_month")))
            .withColumn("active_share",
                        F.col("active_buyers").cast("double") / F.col("cohort_buyers")))


def category_sales_by_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Customers, spend, share of the month and change on the month before, per month and category.

    Lines of products without a catalogue entry or category form the null
    category.  Lines are summed per (month, product, customer) before they
    meet the catalogue, and again per category before customers are counted.
    """
    spent = (lines.where(clean_line_condition())
             .groupBy(F.trunc(transaction_day("transaction_date"), "month").alias("month"), "product_no", "user_id")
             .agg(F.sum(line_amount()).alias("spend")))
    by_customer = (spent.join(products.select("product_no", "category"), "product_no", "left")
                   .groupBy("month", "category", "user_id").agg(F.sum("spend").alias("spend")))
    total = by_customer.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spend").cast("decimal(38,2)").alias("spend"))
    before = Window.partitionBy("category").orderBy("month")
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("spend").over(before))
    return total.select(
        "month", "category", "customers", "spend",
        F.try_divide(F.col("spend").cast("double"), F.sum("spend").over(Window.partitionBy("month")).cast("double")).alias("share"),
        (F.try_divide(F.col("spend").cast("double"), last.cast("double")) - 1).alias("change"))


def return_rate_by_product(lines: DataFrame) -> DataFrame:
    """Units sold and cancelled per product code, and their ratio; only lines with a positive price count."""
    quan = F.col("quan")
    units = lines.where((F.col("item_price") > 0) & (quan != 0)).groupBy("product_no").agg(
        F.sum(F.greatest(quan, F.lit(0))).alias("units_sold"), F.sum(F.greatest(-quan, F.lit(0))).alias("units_returned"))
    return units.withColumn("return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold").cast("double")))


def kept_sales(lines: DataFrame) -> DataFrame:
    """Clean sales lines with the units that later returns cancelled, and the amount that was kept.

    A return cancels the customer's earliest-bought units of the product that
    are still kept and were bought on its day or before; what finds none is
    ignored.  Seen as a running balance over days (units bought minus units
    returned), ignored returns are the depth to which it would fall below
    zero, so two running sums place every return without a loop.
    """
    day = transaction_day("transaction_date")
    either = lines.withColumn("sold", F.col("quan")).withColumn("quan", F.abs("quan")).where(clean_line_condition())
    usable = either.withColumn("quan", F.col("sold")).withColumn("transaction_day", day)
    item = ["user_id", "product_no"]
    daily = usable.groupBy(*item, "transaction_day").agg(F.sum("quan").alias("change"), F.sum(F.greatest(-F.col("quan"), F.lit(0))).alias("back"))
    through = Window.partitionBy(*item).orderBy("transaction_day").rowsBetween(Window.unboundedPreceding, 0)
    balance = daily.withColumn("level", F.sum("change").over(through))
    matched = (balance.withColumn("ignored", F.greatest(F.lit(0), -F.min("level").over(through)))
               .groupBy(*item).agg(F.sum("back").alias("back"), F.max("ignored").alias("ignored"))
               .select(*item, (F.col("back") - F.col("ignored")).alias("cancelled")))
    sold = usable.where(F.col("quan") > 0)
    order = Window.partitionBy(*item).orderBy("transaction_day", "transaction_no", "item_price", "quan").rowsBetween(Window.unboundedPreceding, 0)
    placed = sold.withColumn("through", F.sum("quan").over(order)).join(matched, item)
    returned = F.greatest(F.lit(0), F.least(F.col("quan"), F.col("cancelled") - (F.col("through") - F.col("quan"))))
    return placed.select("transaction_no", "user_id", "transaction_day", "product_no", "quan", "item_price", returned.alias("returned"),
                         ((F.col("quan") - returned) * F.col("item_price")).cast("decimal(31,2)").alias("net_sales"))


def customer_baskets(lines: DataFrame) -> DataFrame:
    """(user_id, transactions, last_day): distinct clean transactions of each customer and the day of the latest."""
    baskets = lines.where(clean_line_condition()).groupBy("user_id", "transaction_no").agg(F.max(transaction_day("transaction_date")).alias("day"))
    return baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"), F.max("day").alias("last_day"))


def top_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, top_category): where each customer spent most; equal spend goes to the name that sorts first.

    Customers without a line in a named category are absent.
    """
    spent = lines.where(clean_line_condition()).groupBy("user_id", "product_no").agg(F.sum(line_amount()).alias("spend"))
    named = products.where(F.col("category").isNotNull()).select("product_no", "category")
    by_category = spent.join(named, "product_no").groupBy("user_id", "category").agg(F.sum("spend").alias("spend"))
    first = F.min(F.struct((-F.col("spend")).alias("spend"), "category"))
    return by_category.groupBy("user_id").agg(first.alias("best")).select("user_id", F.col("best.category").alias("top_category"))
