import pytest

from retail_segments.plans import customers, customers_sql
from tests.helpers import assert_same_rows

CASES = [
    ("clean_sales_lines", customers_sql.CLEAN_SALES_LINES_SQL),
    ("customer_recency", customers_sql.CUSTOMER_RECENCY_SQL),
    ("customer_frequency", customers_sql.CUSTOMER_FREQUENCY_SQL),
    ("customer_total_spend", customers_sql.CUSTOMER_TOTAL_SPEND_SQL),
    ("customer_average_spend", customers_sql.CUSTOMER_AVERAGE_SPEND_SQL),
    ("rfm_features", customers_sql.RFM_FEATURES_SQL),
    ("rfm_quintile_edges", customers_sql.RFM_QUINTILE_EDGES_SQL),
    ("rfm_scores", customers_sql.RFM_SCORES_SQL),
    ("rfm_level_edges", customers_sql.RFM_LEVEL_EDGES_SQL),
    ("rfm_tiers", customers_sql.RFM_TIERS_SQL),
    ("tier_counts", customers_sql.TIER_COUNTS_SQL),
    ("top_customers_by_level", customers_sql.TOP_CUSTOMERS_BY_LEVEL_SQL),
    ("unmatched_product_lines", customers_sql.UNMATCHED_PRODUCT_LINES_SQL),
    ("lapsed_customers", customers_sql.LAPSED_CUSTOMERS_SQL),
    ("country_tier_counts", customers_sql.COUNTRY_TIER_COUNTS_SQL),
    ("product_repurchase_rate", customers_sql.PRODUCT_REPURCHASE_RATE_SQL),
    ("buyer_retention_by_first_week", customers_sql.BUYER_RETENTION_BY_FIRST_WEEK_SQL),
    ("cohort_monthly_spend", customers_sql.COHORT_MONTHLY_SPEND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, folder):
    from tests.helpers import data_dir
    assert_same_rows(getattr(customers, name)(spark, data_dir(folder)), sql, data_dir(folder))


def _tiers_sql(as_of: str) -> str:
    """The tiering SQL for another scoring day: only lines before it, recency counted to it."""
    sql = customers_sql.RFM_TIERS_SQL.replace("DATE '2020-12-10'", f"DATE '{as_of}'")
    cut = "AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL\n)"
    assert cut in sql
    return sql.replace(cut, "AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL\n"
                            f"    AND CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) < DATE '{as_of}'\n)")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tier_migration_matches_two_tierings(spark, folder):
    from collections import Counter

    from tests.helpers import data_dir, duck_rows
    cols, before = duck_rows(_tiers_sql("2020-06-10"), data_dir(folder))
    _, after = duck_rows(_tiers_sql("2020-12-10"), data_dir(folder))
    uid, lvl, tier = cols.index("user_id"), cols.index("level"), cols.index("tier")
    earlier = {r[uid]: (r[lvl], r[tier]) for r in before}
    expected = Counter((*earlier.get(r[uid], (None, None)), r[lvl], r[tier]) for r in after)
    got = customers.tier_migration(spark, data_dir(folder)).collect()
    assert {tuple(r[:4]): r["customers"] for r in got} == dict(expected)
    assert sum(r["customers"] for r in got) == len(after)
