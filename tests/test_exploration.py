"""Exploration jobs against DuckDB statements of the same results."""

import pytest

from sellcast.plans import exploration as ex
from tests.oracle import assert_same, duck

CASES = [
    ("period_totals", ex.period_totals, ex.PERIOD_TOTALS_SQL),
    ("yearly_totals", ex.yearly_totals, ex.YEARLY_TOTALS_SQL),
    ("customer_market_share", ex.customer_market_share, ex.CUSTOMER_MARKET_SHARE_SQL),
    ("product_market_share", ex.product_market_share, ex.PRODUCT_MARKET_SHARE_SQL),
    ("customer_cumulative_share", ex.customer_cumulative_share, ex.CUSTOMER_CUMULATIVE_SHARE_SQL),
    ("pareto_top_customers", ex.pareto_top_customers, ex.PARETO_TOP_CUSTOMERS_SQL),
    ("pareto_bottom_customers", ex.pareto_bottom_customers, ex.PARETO_BOTTOM_CUSTOMERS_SQL),
    ("product_pareto", ex.product_pareto, ex.PRODUCT_PARETO_SQL),
    ("customers_per_period", ex.customers_per_period, ex.CUSTOMERS_PER_PERIOD_SQL),
    ("customers_in_range", ex.customers_in_range, ex.CUSTOMERS_IN_RANGE_SQL),
    ("sales_trend", ex.sales_trend, ex.SALES_TREND_SQL),
    ("product_trends", ex.product_trends, ex.PRODUCT_TRENDS_SQL),
    ("customer_monthly_series", ex.customer_monthly_series, ex.CUSTOMER_SERIES_SQL),
    ("category_monthly_series", ex.category_monthly_series, ex.CATEGORY_SERIES_SQL),
    ("basket_series", ex.basket_series, ex.BASKET_SERIES_SQL),
    ("seasonal_profile", ex.seasonal_profile, ex.SEASONAL_PROFILE_SQL),
    ("launch_curve", ex.launch_curve, ex.LAUNCH_CURVE_SQL),
    ("cannibalization", ex.cannibalization, ex.CANNIBALIZATION_SQL),
    ("discontinued_products", ex.discontinued_products, ex.DISCONTINUED_PRODUCTS_SQL),
    ("product_activity_span", ex.product_activity_span, ex.PRODUCT_ACTIVITY_SPAN_SQL),
    ("product_labels", ex.product_labels, ex.PRODUCT_LABELS_SQL),
    ("period_dates", ex.period_dates, ex.PERIOD_DATES_SQL),
    ("regularize_panel", ex.regularize_panel, ex.REGULARIZE_SQL),
    ("join_targets_inner", ex.join_targets_inner, ex.JOIN_TARGETS_SQL),
    ("target_join_counts", ex.target_join_counts, ex.TARGET_JOIN_COUNTS_SQL),
    ("sell_in_quality_report", ex.sell_in_quality_report, ex.SELL_IN_QUALITY_REPORT_SQL),
    ("customer_product_naive_mean", ex.customer_product_naive_mean, ex.CUSTOMER_PRODUCT_NAIVE_MEAN_SQL),
    ("seasonal_naive_multistep", ex.seasonal_naive_multistep, ex.SEASONAL_NAIVE_MULTISTEP_SQL),
    ("random_walk_drift", ex.random_walk_drift, ex.RANDOM_WALK_DRIFT_SQL),
]

# Least-squares intercepts cancel large terms; engines agree to about 1e-9.
LOOSE = {"sales_trend", "product_trends"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    rel = 1e-7 if name in LOOSE else 1e-9
    assert_same(job(spark, data_dir), duck(data_dir), sql, rel=rel, abs_=1e-9)


@pytest.mark.parametrize("job", [ex.customer_market_share, ex.product_market_share])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_sum_to_100(spark, data_root, job, folder):
    total = job(spark, f"{data_root}/{folder}").agg({"share": "sum"}).first()[0]
    assert total == pytest.approx(100.0, rel=1e-9)


def test_lowest_row_has_full_share(spark, data_root):
    rows = ex.customer_cumulative_share(spark, f"{data_root}/sf0.01").orderBy("rank").collect()
    assert rows[-1].cum_share == pytest.approx(100.0, rel=1e-9)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
