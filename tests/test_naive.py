"""Naive forecasts, panels and scores against DuckDB and hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from sellcast.operators import naive
from sellcast.operators.metrics import error_summary
from sellcast.plans import forecasts as fc
from tests.oracle import assert_same, duck

CASES = [
    ("monthly_panel", fc.monthly_panel, fc.MONTHLY_PANEL_QUERY_SQL),
    ("naive_last", fc.naive_last, fc.NAIVE_LAST_SQL),
    ("naive_mean", fc.naive_mean, fc.NAIVE_MEAN_SQL),
    ("naive_seasonal", fc.naive_seasonal, fc.NAIVE_SEASONAL_SQL),
    ("forecast_scores", fc.forecast_scores, fc.FORECAST_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_written_outputs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    assert_same(fc.seasonal_naive_submission(spark, data_dir), con, fc.SEASONAL_NAIVE_SUBMISSION_SQL)
    assert_same(fc.build_target_panel(spark, data_dir), con, fc.BUILD_TARGET_PANEL_SQL)


def _panel(spark, rows):
    return spark.createDataFrame(rows, "product_id bigint, periodo int, tn double")


def test_hand_cases(spark):
    gaps = [(1, 201901, 10.0), (1, 201902, 20.0), (1, 201904, 40.0), (1, 201912, 60.0)]
    new = [(2, 201911, 4.0), (2, 201912, 8.0)]
    gone = [(3, 201906, 5.0)]
    idle = [(4, 201812, 9.0)]
    p = _panel(spark, gaps + new + gone + idle)
    last = dict(naive.naive_last(p, 201912).collect())
    mean = dict(naive.naive_mean(p, 201912).collect())
    seas = dict(naive.naive_seasonal(p, 201912, 2).collect())
    assert last == {1: 60.0, 2: 8.0}
    assert mean == {1: 32.5, 2: 6.0, 3: 5.0}
    assert seas == {1: 20.0, 2: 6.0, 3: 5.0}


def test_missing_forecast_scores(spark):
    act = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "product_id bigint, tn_real double")
    f = spark.createDataFrame([(1, 12.0), (2, 15.0), (9, 1.0)], "product_id bigint, tn double")
    skip = error_summary(f, act, "skip").first()
    zero = error_summary(f, act, "zero").first()
    assert skip.total_error_rate == pytest.approx(7 / 60)
    assert zero.total_error_rate == pytest.approx(37 / 60)
    assert skip.n_missing == 1 and zero.n_missing == 1


def test_shift_period():
    assert naive.shift_period(201912, 2) == 202002
    assert naive.shift_period(201902, -12) == 201802
    assert naive.shift_period(201901, -1) == 201812


def test_no_python_in_panel_plan(spark, data_root):
    df = fc.naive_seasonal(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
