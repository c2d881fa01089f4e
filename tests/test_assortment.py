"""Category reports, the choice of a model per product, and the regression's checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellcast.models import influence, regression
from sellcast.plans import assortment, lag_models
from tests.oracle import assert_same, duck

JOBS = [(assortment.sales_change_drivers, assortment.SALES_CHANGE_DRIVERS_SQL),
        (assortment.customer_pareto_by_category, assortment.CUSTOMER_PARETO_BY_CATEGORY_SQL),
        (assortment.price_plan_effect, assortment.PRICE_PLAN_EFFECT_SQL),
        (lag_models.best_model_submission, lag_models.BEST_MODEL_SUBMISSION_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS)
def test_reports_equal_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(job(spark, data_dir), duck(data_dir), sql, abs_=1e-8) > 0


def table(spark, x, y):
    rows = [(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "product_id long, a double, b double, clase double")


def rmse_without(x, y, test_x, test_y, i=None):
    keep = np.arange(len(x)) != (-1 if i is None else i)
    full = np.c_[np.ones(len(x)), x]
    beta = np.linalg.lstsq(full[keep], y[keep], rcond=None)[0]
    return np.sqrt(np.mean((np.c_[np.ones(len(test_x)), test_x] @ beta - test_y) ** 2))


def test_influence_equals_refitting_without_each_row(spark):
    rng = np.random.default_rng(1)
    x, test_x = rng.lognormal(3, 1, (60, 2)), rng.lognormal(3, 1, (30, 2))
    x[7] *= 1e6  # one product outweighs all others
    y, test_y = x @ [0.5, 0.3] + rng.normal(size=60), test_x @ [0.5, 0.3] + rng.normal(size=30)
    train, later = table(spark, x, y), table(spark, test_x, test_y)
    for parts in (1, 7):
        got = {r.product_id: r for r in influence.row_influence(train, later, ["a", "b"], "clase", parts=parts).collect()}
        assert len(got) == 60
        for i, r in got.items():
            assert r.rmse_without == pytest.approx(rmse_without(x, y, test_x, test_y, i), rel=1e-7)
            assert r.rmse_all == pytest.approx(rmse_without(x, y, test_x, test_y), rel=1e-7)
    few = influence.row_influence(train.limit(3), later, ["a", "b"], "clase").collect()
    assert len(few) == 3 and all(r.rmse_without is None and r.rmse_all is not None for r in few)
    alike = influence.row_influence(train.withColumn("b", F.col("a") * 2), later, ["a", "b"], "clase").first()
    assert alike.rmse_without is None and alike.rmse_all is None
    assert influence.row_influence(train, later.limit(0), ["a", "b"], "clase").first().rmse_all is None
    assert influence.row_influence(train.limit(0), later, ["a", "b"], "clase").isEmpty()


def test_summary_equals_its_formulas(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 2))
    y = 1 + x @ [0.4, -0.2] + rng.normal(size=50)
    full = np.c_[np.ones(50), x]
    beta = np.linalg.lstsq(full, y, rcond=None)[0]
    e = y - full @ beta
    s = e @ e
    rows = {r.term: r for r in regression.ols_summary(table(spark, x, y).repartition(6), ["a", "b"]).collect()}
    r, se = rows["b"], np.sqrt(np.linalg.inv(full.T @ full)[2, 2] * s / 47)
    likelihood = -25 * (np.log(2 * np.pi * s / 50) + 1)
    want = [beta[2] - 2.0117405 * se, beta[2] + 2.0117405 * se, ((((y - y.mean()) ** 2).sum() - s) / 2) / (s / 47), None, likelihood,
            6 - 2 * likelihood, 3 * np.log(50) - 2 * likelihood, (np.diff(e) ** 2).sum() / s,
            (e ** 3).mean() / (s / 50) ** 1.5, (e ** 4).mean() / (s / 50) ** 2]
    for name, value in zip(regression.SUMMARY, want):
        assert value is None or r[name] == pytest.approx(value, rel=1e-6), name
    # With two slopes the tail of F has a closed form.
    assert r.f_p_value == pytest.approx((1 + 2 * r.f_statistic / 47) ** (-47 / 2), rel=1e-9)
    short = regression.ols_summary(table(spark, x[:3], y[:3]), ["a", "b"]).collect()
    assert all(r.coef is not None and r.aic is None and r.ci_low is None for r in short)


def test_regression_reports_cover_the_training_rows(spark, sf001):
    n = lag_models.training_set(spark, sf001).count()
    got = lag_models.training_product_influence(spark, sf001)
    assert got.count() == n and got.where("rmse_without is null").isEmpty() and got.select("rmse_all").distinct().count() == 1
    assert lag_models.regression_summary(spark, sf001).where("ci_low < coef and coef < ci_high and f_p_value >= 0").count() == 13
