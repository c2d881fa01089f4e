"""Basic panel operations against DuckDB statements of the same results."""

import pytest

from sellcast.plans import panel_ops as po
from tests.oracle import assert_same, duck

NAMES = ["project_rename", "select_prefix", "filter_equals", "filter_period_range", "filter_nulls",
         "forecast_skeleton", "overlay", "customer_series", "product_series", "head"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(po, name)(spark, data_dir), duck(data_dir), getattr(po, name.upper() + "_SQL"))
