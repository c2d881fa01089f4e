"""The cohort search: no single move improves the result, checked by refitting."""

import numpy as np
import pytest

from sellcast.models.cohort import best_cohort
from sellcast.plans import lag_models


def error(x, y, test_x, test_y):
    x, test_x = np.c_[np.ones(len(x)), x], np.c_[np.ones(len(test_x)), test_x]
    if len(x) < x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
        return np.inf
    return np.sqrt(np.mean((test_x @ np.linalg.lstsq(x, y, rcond=None)[0] - test_y) ** 2))


def check(found, x, y, test_x, test_y):
    """``found``: chosen or not, in the order of ``x``."""
    chosen = np.array([r.chosen for r in found])
    best, whole = found[0].cohort_rmse, found[0].all_rmse
    assert whole == pytest.approx(error(x, y, test_x, test_y), rel=1e-6)
    assert best == pytest.approx(error(x[chosen], y[chosen], test_x, test_y), rel=1e-6) and best <= whole
    for i in range(len(x)):
        moved = chosen.copy()
        moved[i] = not moved[i]
        assert error(x[moved], y[moved], test_x, test_y) >= best * 0.999, i
    return best / whole


def test_no_single_move_improves_the_cohort(spark):
    rng = np.random.default_rng(1)
    x, test_x = rng.lognormal(3, 1, (120, 2)), rng.lognormal(3, 1, (60, 2))
    y, test_y = x @ [0.5, 0.3] + rng.normal(size=120), test_x @ [0.5, 0.3] + rng.normal(size=60)
    y[:15] *= 3  # products that mislead
    x[40] *= 1e4
    schema = "product_id long, a double, b double, clase double"
    train, test = (spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(*t))], schema)
                   for t in ((x, y), (test_x, test_y)))
    found = sorted(best_cohort(train, test, ["a", "b"], "clase", together=20).collect())
    assert check(found, x, y, test_x, test_y) < 0.9
    for few, later in ((train.limit(2), test), (train, test.limit(0))):
        assert {tuple(r)[1:] for r in best_cohort(few, later, ["a", "b"], "clase").collect()} == {(True, None, None)}
    assert best_cohort(train.limit(0), test, ["a", "b"], "clase").isEmpty()


def test_search_on_sales(spark, sf001):
    train, later = (t.toPandas().sort_values("product_id") for t in lag_models._training_and_holdout(spark, sf001, None, 201910))
    found = sorted(lag_models.training_cohort_search(spark, sf001).collect())
    check(found, train[lag_models.FEATURES].to_numpy(), train.clase.to_numpy(), later[lag_models.FEATURES].to_numpy(), later.clase.to_numpy())
