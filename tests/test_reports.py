"""Further reports against DuckDB statements of the same results."""

import pytest

from sellcast.plans import reports as rp
from tests.oracle import assert_same, duck

CASES = [
    ("join_targets_sql", rp.join_targets_sql, rp.JOIN_TARGETS_SQL_QUERY_SQL),
    ("forecast_coverage", rp.forecast_coverage, rp.FORECAST_COVERAGE_SQL),
    ("customer_product_seasonal_naive", rp.customer_product_seasonal_naive, rp.CUSTOMER_PRODUCT_SEASONAL_NAIVE_SQL),
    ("category_share_trend", rp.category_share_trend, rp.CATEGORY_SHARE_TREND_SQL),
    ("forecast_bias_by_segment", rp.forecast_bias_by_segment, rp.FORECAST_BIAS_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    rel = 1e-7 if name == "category_share_trend" else 1e-9
    assert_same(job(spark, data_dir), duck(data_dir), sql, rel=rel)
