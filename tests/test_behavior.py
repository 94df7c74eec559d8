import pytest

from retail_segments.plans import behavior, behavior_sql
from tests.helpers import assert_same_rows, data_dir

NAMES = [
    "daily_page_views", "daily_unique_visitors", "user_behavior_counts", "daily_paying_rate",
    "hourly_traffic", "period_traffic", "daily_click_through_rate", "daily_bounce_rate",
    "daily_kpi_summary", "item_purchase_counts", "repurchase_rate", "repeat_purchase_pairs",
    "repurchase_distribution", "repurchase_rate_by_day", "purchase_days", "purchase_gaps",
    "purchase_gap_distribution", "behavior_totals", "conversion_funnel", "daily_funnel",
    "category_funnel", "buyer_recency", "buyer_frequency", "last_purchase_time", "rf_features",
    "rf_segments", "rf_segment_shares", "behavior_analytics_job", "hour_of_day_traffic",
    "category_repurchase_rate", "view_to_buy_lag",
    "cart_abandonment_by_day",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    sql = getattr(behavior_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(behavior, name)(spark, data_dir(folder)), sql, data_dir(folder))
