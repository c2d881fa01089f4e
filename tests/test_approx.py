"""Approximate distinct counts and quantiles within their stated errors."""

import math

import pytest

from sellcast.operators.current import CURRENT_TONNES_SQL
from sellcast.plans import exploration as ex
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.periodo: r.n_customers for r in ex.approx_customers_per_period(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        f"SELECT periodo, count(DISTINCT customer_id) FROM ({CURRENT_TONNES_SQL}) GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.product_id: r for r in ex.approx_order_size_quantiles(spark, data_dir).collect()}
    rows = duck(data_dir).execute(
        f"SELECT product_id, list(tn ORDER BY tn) FROM ({CURRENT_TONNES_SQL}) GROUP BY 1").fetchall()
    assert len(rows) == len(got)
    for pid, values in rows:
        n = len(values)
        r = got[pid]
        assert r.n_rows == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of product {pid}"
            assert min(abs(k - target) for k in ranks) <= tol
