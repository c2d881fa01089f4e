"""Lag-regression, backtest, model-selection and ensemble jobs.

Each job takes ``(spark, data_dir)``; the target panel is built from the
current sell-in of the target products.  The pooled regression is trained
on the December 2018 lag rows of a cohort (all targets by default) and
scores December 2019 rows with twelve observed lags; other targets fall
back to their 2019 mean.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.functions.noise import lognormal_noise as _noise
from sellcast.models import influence, regression
from sellcast.models.cohort import best_cohort
from sellcast.operators import explore, features, metrics, naive, selection
from sellcast.operators.features import calendar_lag_features_sql, lag_features_sql, training_set_sql
from sellcast.operators.panel import TARGET_PANEL_SQL, monthly_panel, target_panel
from sellcast.session import materialize, work_folder
from sellcast.sources import tables
from sellcast.sources.sinks import write_forecast_csv

ORIGIN = 201912
TRAIN_PERIOD = 201812
CUTOFFS = (201908, 201910)
FEATURES = features.lag_names()


def _target_panel(spark, data_dir):
    return target_panel(tables.sell_in(spark, data_dir), tables.targets(spark, data_dir))


def _cohort(spark, data_dir, cohort=None) -> DataFrame:
    if cohort is None:
        return tables.targets(spark, data_dir).select("product_id").distinct()
    return spark.createDataFrame([(int(i),) for i in set(cohort)], "product_id bigint")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve positional lags and the label two rows ahead, per target row."""
    return features.lag_features(_target_panel(spark, data_dir))


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve calendar-month lags and the label two months ahead."""
    return features.calendar_lag_features(_target_panel(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str, cohort=None, period: int = TRAIN_PERIOD) -> DataFrame:
    """Complete December 2018 lag rows of the cohort products."""
    lags = features.lag_features(_target_panel(spark, data_dir))
    return features.training_rows(lags, _cohort(spark, data_dir, cohort), period)


def ols_fit(spark: SparkSession, data_dir: str, cohort=None) -> DataFrame:
    """Pooled least squares of the label on an intercept and twelve lags."""
    return regression.ols_fit(training_set(spark, data_dir, cohort), FEATURES)


def regression_summary(spark: SparkSession, data_dir: str, cohort=None) -> DataFrame:
    """Confidence intervals, F test, information criteria and residual checks of the pooled regression."""
    return regression.ols_summary(training_set(spark, data_dir, cohort), FEATURES)


def _training_and_holdout(spark: SparkSession, data_dir: str, cohort, holdout: int) -> tuple[DataFrame, DataFrame]:
    lags = materialize(features.lag_features(_target_panel(spark, data_dir)))
    train = features.training_rows(lags, _cohort(spark, data_dir, cohort), TRAIN_PERIOD)
    return train, lags.where((F.col("periodo") == holdout) & F.col("tn_11").isNotNull() & F.col("clase").isNotNull())


def training_product_influence(spark: SparkSession, data_dir: str, cohort=None, holdout: int = 201910) -> DataFrame:
    """Per training product, the error on a later month of the regression fitted without it."""
    return influence.row_influence(*_training_and_holdout(spark, data_dir, cohort, holdout), FEATURES, "clase")


def training_cohort_search(spark: SparkSession, data_dir: str, cohort=None, holdout: int = 201910) -> DataFrame:
    """The training products with which the regression forecasts a later month best."""
    return best_cohort(*_training_and_holdout(spark, data_dir, cohort, holdout), FEATURES, "clase")


def ols_predict(spark: SparkSession, data_dir: str, cohort=None) -> DataFrame:
    """Fitted value for every December 2019 row with twelve observed lags."""
    lags = features.lag_features(materialize(_target_panel(spark, data_dir)))
    train = features.training_rows(lags, _cohort(spark, data_dir, cohort), TRAIN_PERIOD)
    coefs = regression.coefficients(regression.ols_fit(train, FEATURES))
    scored = lags.where((F.col("periodo") == ORIGIN) & F.col("tn_11").isNotNull())
    return regression.ols_predict(scored, coefs, FEATURES)


def regression_forecast(spark: SparkSession, data_dir: str, cohort=None) -> DataFrame:
    """OLS prediction where twelve lags exist, else the 2019 mean, with source."""
    return forecast_by_regression(materialize(_target_panel(spark, data_dir)), _cohort(spark, data_dir, cohort))


def forecast_by_regression(panel: DataFrame, cohort: DataFrame) -> DataFrame:
    """The regression forecast of a target panel, trained on the products of ``cohort``."""
    lags = features.lag_features(panel)
    train = features.training_rows(lags, cohort, TRAIN_PERIOD)
    coefs = regression.coefficients(regression.ols_fit(train, FEATURES))
    scored = lags.where((F.col("periodo") == ORIGIN) & F.col("tn_11").isNotNull())
    pred = regression.ols_predict(scored, coefs, FEATURES).withColumnRenamed("tn", "_ols")
    mean = naive.naive_mean(panel, ORIGIN)
    out = mean.join(pred, "product_id", "left")
    return out.select("product_id", F.coalesce("_ols", "tn").alias("tn"),
                      F.when(F.col("_ols").isNotNull(), "ols").otherwise("mean").alias("source"))


def regression_submission(spark: SparkSession, data_dir: str, cohort=None, out: str | None = None) -> DataFrame:
    """The regression forecast, also written as the CSV ``product_id,tn``."""
    fc = regression_forecast(spark, data_dir, cohort).cache()
    path = out or os.path.join(work_folder(spark, "regression_submission"), "submission.csv")
    write_forecast_csv(fc, path)
    return fc


def backtest_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive models at cutoffs 201908 and 201910, two steps, with actuals."""
    return selection.backtest_naive(_target_panel(spark, data_dir), CUTOFFS)


def best_model_submission(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """February 2020 by the naive model that did best on each product in the
    backtest, also written as the CSV ``product_id,tn``."""
    panel = materialize(_target_panel(spark, data_dir))
    chosen = materialize(selection.best_per_product(selection.backtest_naive(panel, CUTOFFS), naive.naive_forecasts(panel, ORIGIN, 2)))
    write_forecast_csv(chosen, out or os.path.join(work_folder(spark, "best_model_submission"), "submission.csv"))
    return chosen


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtested naive models ranked by RMSE."""
    return selection.select_model(backtest_naive(spark, data_dir))


def ensemble_weights(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Greedy-selection ensemble weights of the backtested naive models."""
    return selection.ensemble_weights(materialize(backtest_naive(spark, data_dir)), selection.NAIVE_MODELS, rounds)


def ensemble_forecast(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """February 2020 blend of the three naive forecasts with the ensemble weights."""
    panel = materialize(_target_panel(spark, data_dir))
    bt = materialize(selection.backtest_naive(panel, CUTOFFS))
    w = {r["model"]: r["weight"] for r in selection.ensemble_weights(bt, selection.NAIVE_MODELS, rounds).collect()}
    wide = naive.naive_forecasts(panel, ORIGIN, 2).groupBy("product_id").agg(
        *[F.max(F.when(F.col("model") == m, F.col("tn"))).alias(m) for m in selection.NAIVE_MODELS])
    return selection.blend_forecasts(wide, w)


def ideal_world_naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and drift forecasts of the known-answer series, scored at 202002."""
    panel = materialize(tables.ideal_panel(spark, data_dir).distinct())
    fc = naive.naive_forecasts(panel, ORIGIN, 2)
    drift = explore.random_walk_drift(panel, 2).where(F.col("step") == 2).select(
        F.lit("random_walk_drift").alias("model"), "product_id", "tn")
    models = list(selection.NAIVE_MODELS) + ["random_walk_drift"]
    scores = metrics.model_scores(fc.unionByName(drift), tables.ideal_actuals(spark, data_dir), models, ("skip",))
    return scores.select("model", "total_error_rate", "rmse", "n_missing")


def lognormal_noise(spark: SparkSession, data_dir: str, sigma: float = 0.3, seed: int = 102191) -> DataFrame:
    """The monthly panel with reproducible lognormal noise on ``tn``."""
    return _noise(monthly_panel(tables.sell_in(spark, data_dir)), sigma, seed)


def noise_robustness(spark: SparkSession, data_dir: str, sigmas=(0.0, 0.2, 0.25, 0.3), seed: int = 102191) -> DataFrame:
    """Scores of the naive and regression forecasts made from panels with
    lognormal noise of several strengths."""
    panel, cohort = materialize(_target_panel(spark, data_dir)), _cohort(spark, data_dir)
    actuals, out = tables.actuals(spark, data_dir), None
    for sigma in sigmas:
        noised = materialize(_noise(panel, sigma, seed))
        models = {"naive_last": naive.naive_last(noised), "naive_mean": naive.naive_mean(noised),
                  "naive_seasonal": naive.naive_seasonal(noised), "regression": forecast_by_regression(noised, cohort)}
        long = reduce(DataFrame.unionByName, [fc.select(F.lit(m).alias("model"), "product_id", "tn") for m, fc in models.items()])
        part = metrics.model_scores(long, actuals, models).select(F.lit(float(sigma)).alias("sigma"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- DuckDB statements

def _idx(c):
    return f"({c} // 100 * 12 + {c} % 100 - 1)"


def _per(i):
    return f"CAST(({i}) // 12 * 100 + ({i}) % 12 + 1 AS INTEGER)"


LAG_FEATURES_SQL = lag_features_sql(TARGET_PANEL_SQL)
CALENDAR_LAG_FEATURES_SQL = calendar_lag_features_sql(TARGET_PANEL_SQL)
TRAINING_SET_SQL = training_set_sql(TARGET_PANEL_SQL)

BACKTEST_NAIVE_SQL = f"""
WITH p AS ({TARGET_PANEL_SQL}),
cut AS (SELECT CAST(unnest([{', '.join(str(c) for c in CUTOFFS)}]) AS INTEGER) AS cutoff),
b AS (SELECT DISTINCT p.product_id, cut.cutoff FROM p, cut WHERE p.periodo <= cut.cutoff),
bs AS (SELECT b.product_id, b.cutoff, CAST(s AS INTEGER) AS step, {_idx('b.cutoff')} + s AS m
       FROM b, range(1, 3) r(s)),
f AS (SELECT bs.*, {_per('bs.m')} AS periodo,
  (SELECT tn FROM p WHERE p.product_id = bs.product_id AND p.periodo = bs.cutoff) AS f_last,
  (SELECT avg(tn) FROM p WHERE p.product_id = bs.product_id AND p.periodo <= bs.cutoff
     AND {_idx('p.periodo')} >= {_idx('bs.cutoff')} - 11) AS f_mean,
  (SELECT tn FROM p WHERE p.product_id = bs.product_id AND p.periodo = {_per('bs.m - 12')}) AS f_season,
  coalesce((SELECT tn FROM p WHERE p.product_id = bs.product_id AND p.periodo = {_per('bs.m')}), 0.0) AS actual
  FROM bs)
SELECT 'naive_last' AS model, cutoff, product_id, step, periodo, f_last AS forecast, actual FROM f
UNION ALL SELECT 'naive_mean', cutoff, product_id, step, periodo, f_mean, actual FROM f
UNION ALL SELECT 'naive_seasonal', cutoff, product_id, step, periodo, coalesce(f_season, f_mean), actual FROM f
"""

BEST_MODEL_SUBMISSION_SQL = f"""
WITH b AS (SELECT product_id, model, sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse
           FROM ({BACKTEST_NAIVE_SQL}) WHERE forecast IS NOT NULL GROUP BY product_id, model),
f AS (SELECT 'naive_last' AS model, * FROM ({naive.naive_last_sql(TARGET_PANEL_SQL)})
      UNION ALL SELECT 'naive_mean', * FROM ({naive.naive_mean_sql(TARGET_PANEL_SQL)})
      UNION ALL SELECT 'naive_seasonal', * FROM ({naive.naive_seasonal_sql(TARGET_PANEL_SQL)})),
c AS (SELECT f.*, b.rmse, min(b.rmse) OVER (PARTITION BY f.product_id) AS least
      FROM f LEFT JOIN b ON b.product_id = f.product_id AND b.model = f.model)
SELECT product_id, tn, model, rmse FROM c
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY CASE WHEN rmse - least <= 1e-9 * greatest(1, least) THEN 0
                           WHEN least IS NULL AND model = 'naive_seasonal' THEN 1 ELSE 2 END, model) = 1
"""

SELECT_MODEL_SQL = f"""
WITH b AS ({BACKTEST_NAIVE_SQL}),
s AS (SELECT model,
        sqrt(avg((forecast - actual) * (forecast - actual)) FILTER (WHERE forecast IS NOT NULL)) AS rmse,
        CASE WHEN sum(actual) FILTER (WHERE forecast IS NOT NULL) = 0 THEN NULL
             ELSE sum(abs(forecast - actual)) FILTER (WHERE forecast IS NOT NULL)
                  / sum(actual) FILTER (WHERE forecast IS NOT NULL) END AS wape,
        count(*) FILTER (WHERE forecast IS NOT NULL) AS n_scored,
        count(*) FILTER (WHERE forecast IS NULL) AS n_missing
      FROM b GROUP BY model)
SELECT *, CAST(row_number() OVER (ORDER BY rmse NULLS LAST, model) AS INTEGER) AS rank FROM s
"""

_IDEAL_PANEL = "SELECT DISTINCT product_id, periodo, tn FROM ideal_panel"


def _ideal_scores_sql() -> str:
    parts = []
    fcs = {
        "naive_last": naive.naive_last_sql(_IDEAL_PANEL),
        "naive_mean": naive.naive_mean_sql(_IDEAL_PANEL),
        "naive_seasonal": naive.naive_seasonal_sql(_IDEAL_PANEL),
        "random_walk_drift": f"""
SELECT product_id, CASE WHEN raw >= 0 THEN raw ELSE 0 END AS tn FROM (
  SELECT product_id, arg_max(tn, periodo) + 2 * (CASE WHEN count(*) > 1
         THEN (arg_max(tn, periodo) - arg_min(tn, periodo)) / (count(*) - 1) ELSE 0 END) AS raw
  FROM ({_IDEAL_PANEL}) GROUP BY product_id)""",
    }
    for name, sql in fcs.items():
        parts.append(f"SELECT '{name}' AS model, * FROM ({metrics.error_summary_sql(sql, 'SELECT * FROM ideal_actuals')})")
    return " UNION ALL ".join(parts)


IDEAL_WORLD_NAIVE_SCORES_SQL = _ideal_scores_sql()
