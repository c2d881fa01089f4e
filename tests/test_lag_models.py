"""Lag features, pooled OLS, backtests and ensembles."""

import math

import numpy as np
import pandas as pd
import pytest

from sellcast.models import regression
from sellcast.operators import features, selection
from sellcast.plans import lag_models as lm
from tests.oracle import assert_same, duck

CASES = [
    ("lag_features", lm.lag_features, lm.LAG_FEATURES_SQL),
    ("calendar_lag_features", lm.calendar_lag_features, lm.CALENDAR_LAG_FEATURES_SQL),
    ("training_set", lm.training_set, lm.TRAINING_SET_SQL),
    ("backtest_naive", lm.backtest_naive, lm.BACKTEST_NAIVE_SQL),
    ("select_model", lm.select_model, lm.SELECT_MODEL_SQL),
    ("ideal_world_naive_scores", lm.ideal_world_naive_scores, lm.IDEAL_WORLD_NAIVE_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_lag_hand_case(spark):
    p = spark.createDataFrame([(1, 201902, 2.0), (1, 201904, 4.0)], "product_id bigint, periodo int, tn double")
    pos = {r["periodo"]: r for r in features.lag_features(p).collect()}
    cal = {r["periodo"]: r for r in features.calendar_lag_features(p).collect()}
    assert pos[201904]["tn_1"] == 2.0
    assert cal[201904]["tn_1"] is None and cal[201904]["tn_2"] == 2.0
    assert cal[201902]["clase"] == 4.0 and pos[201902]["clase"] is None


def _numpy_ols(train: pd.DataFrame):
    X = np.column_stack([np.ones(len(train))] + [train[f].to_numpy() for f in lm.FEATURES])
    y = train["clase"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = len(y) - X.shape[1]
    s2 = resid @ resid / dof
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    return beta, se, r2


def test_ols_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    train = lm.training_set(spark, data_dir).toPandas()
    assert len(train) > 13
    fit = lm.ols_fit(spark, data_dir).toPandas().set_index("term")
    beta, se, r2 = _numpy_ols(train)
    terms = ["intercept"] + lm.FEATURES
    assert np.allclose(fit.loc[terms, "coef"].to_numpy(), beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(fit.loc[terms, "std_error"].to_numpy(), se, rtol=1e-6)
    assert fit["r2"].iloc[0] == pytest.approx(r2, rel=1e-9)
    assert ((fit["p_value"] >= 0) & (fit["p_value"] <= 1)).all()
    # Predictions keep the key and equal the linear value.
    pred = lm.ols_predict(spark, data_dir).toPandas().set_index("product_id")
    lags = lm.lag_features(spark, data_dir).toPandas()
    rows = lags[(lags.periodo == 201912) & lags.tn_11.notna()].set_index("product_id")
    want = beta[0] + rows[lm.FEATURES].to_numpy() @ beta[1:]
    assert np.allclose(pred.loc[rows.index, "tn"].to_numpy(), want, rtol=1e-6, atol=1e-8)


def test_t_distribution_p_values():
    # Student t with 1 dof is Cauchy: P(|T| > 1) = 0.5.
    assert regression.t_two_sided_p(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    # Large dof approaches the normal: P(|Z| > 1.96) ~ 0.05.
    assert regression.t_two_sided_p(1.959963984540054, 1e7) == pytest.approx(0.05, abs=1e-5)
    assert regression.t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_degenerate_fits(spark):
    few = spark.createDataFrame([(float(i), i + 1 + 0.5 * (i % 2)) for i in range(5)], "tn_0 double, clase double")
    fit = regression.ols_fit(few, ["tn_0"]).collect()
    assert all(r["std_error"] is not None for r in fit)
    dup = spark.createDataFrame([(float(i), float(i), float(2 * i + 1)) for i in range(5)], "a double, b double, clase double")
    fit = regression.ols_fit(dup, ["a", "b"]).collect()
    assert all(r["coef"] is None and r["n_obs"] == 5 for r in fit)
    exact = spark.createDataFrame([(1.0, 2.0), (2.0, 3.5)], "a double, clase double")
    fit = regression.ols_fit(exact, ["a"]).collect()
    assert all(r["coef"] is not None and r["r2"] is not None and r["std_error"] is None for r in fit)


def test_regression_submission(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = lm.regression_submission(spark, data_dir).toPandas().set_index("product_id")
    pred = lm.ols_predict(spark, data_dir).toPandas().set_index("product_id")["tn"]
    mean = lm.naive.naive_mean(lm._target_panel(spark, data_dir)).toPandas().set_index("product_id")["tn"]
    assert set(out.index) == set(mean.index)
    for pid, row in out.iterrows():
        if pid in pred.index:
            assert row.source == "ols" and row.tn == pytest.approx(pred[pid])
        else:
            assert row.source == "mean" and row.tn == pytest.approx(mean[pid])


def _brute_weights(bt: pd.DataFrame, rounds: int):
    wide = bt.pivot_table(index=["cutoff", "product_id", "step"], columns="model", values="forecast", aggfunc="first")
    act = bt.groupby(["cutoff", "product_id", "step"])["actual"].first()
    wide = wide.dropna()
    y = act.loc[wide.index].to_numpy()
    models = sorted(selection.NAIVE_MODELS)
    chosen = []
    for _ in range(rounds):
        best = None
        for m in models:
            f = wide[chosen + [m]].mean(axis=1).to_numpy()
            r = math.sqrt(np.mean((f - y) ** 2))
            if best is None or r < best[0] - 1e-12:
                best = (r, m)
        chosen.append(best[1])
    return {m: chosen.count(m) / rounds for m in models}


def test_ensemble_weights_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    bt = lm.backtest_naive(spark, data_dir).toPandas()
    got = {r["model"]: r["weight"] for r in lm.ensemble_weights(spark, data_dir, rounds=30).collect()}
    assert got == pytest.approx(_brute_weights(bt, 30))
    assert sum(got.values()) == pytest.approx(1.0)


def test_ensemble_forecast_blends(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    w = {r["model"]: r["weight"] for r in lm.ensemble_weights(spark, data_dir).collect()}
    out = lm.ensemble_forecast(spark, data_dir).toPandas().set_index("product_id")["tn"]
    fc = lm.naive.naive_forecasts(lm._target_panel(spark, data_dir)).toPandas()
    for pid, grp in fc.groupby("product_id"):
        num = sum(w[m] * t for m, t in zip(grp.model, grp.tn) if w[m] > 0)
        den = sum(w[m] for m in grp.model if w[m] > 0)
        want = num / den if den > 0 else None
        if want is None:
            assert pd.isna(out[pid])
        else:
            assert out[pid] == pytest.approx(want)


def test_lognormal_noise(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    base = lm.monthly_panel(lm.tables.sell_in(spark, data_dir)).toPandas().set_index(["product_id", "periodo"])
    noisy = lm.lognormal_noise(spark, data_dir, sigma=0.3).toPandas().set_index(["product_id", "periodo"])
    again = lm.lognormal_noise(spark, data_dir, sigma=0.3).toPandas().set_index(["product_id", "periodo"])
    joined = base.join(noisy, rsuffix="_n")
    nz = joined[joined.tn != 0]
    logs = np.log(nz.tn_n / nz.tn)
    n = len(logs)
    assert abs(logs.mean()) <= 4 * 0.3 / math.sqrt(n)
    assert abs(logs.std(ddof=0) - 0.3) <= 0.05 * 0.3
    assert (joined[joined.tn == 0].tn_n == 0).all()
    assert (np.sign(joined.tn) == np.sign(joined.tn_n)).all()
    assert noisy.sort_index().equals(again.sort_index())
    zero = lm.lognormal_noise(spark, data_dir, sigma=0.0).toPandas().set_index(["product_id", "periodo"])
    assert zero.sort_index().equals(base.sort_index())


def test_ols_large_scale_correlated_columns(spark):
    # Made-up lags in the hundreds of thousands, strongly correlated: valid
    # but poorly scaled data must still be fitted.
    rng = np.random.default_rng(21)
    base = rng.normal(2e5, 5e4, 400)
    a = base + rng.normal(0, 50, 400)
    b = base + rng.normal(0, 50, 400)
    y = 3.0 + 0.4 * a + 0.5 * b + rng.normal(0, 10, 400)
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "clase": y}))
    fit = regression.ols_fit(df, ["a", "b"]).toPandas().set_index("term")
    X = np.column_stack([np.ones(400), a, b])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(fit.loc[["intercept", "a", "b"], "coef"].to_numpy(), beta, rtol=1e-6, atol=1e-6)
    assert fit["std_error"].notna().all()
