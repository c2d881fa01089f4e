"""Smoothing, Theta and tree models: known answers, units, gaps, leakage and quantiles."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sellcast.operators import metrics, naive, selection
from sellcast.sources import tables

PANEL = "product_id bigint, periodo int, tn double"


def panel_of(spark, series):
    """One product per series, from January 2017; None is a missing month."""
    return spark.createDataFrame([(k, (2017 + i // 12) * 100 + i % 12 + 1, float(v)) for k, values in series.items()
                                  for i, v in enumerate(values) if v is not None], PANEL)


LINE = [10 + 2 * t for t in range(36)]
YEARLY = [100 + 10 * (t % 12) for t in range(36)]
WAVE = [50 + 20 * np.sin(0.9 * t) + t for t in range(36)]


def test_no_forecast_at_all_is_no_error(spark):
    actuals = spark.createDataFrame([(1, 2.0)], "product_id bigint, tn_real double")
    none = spark.createDataFrame([], "model string, product_id bigint, tn double")
    rates = {r.missing: r.total_error_rate for r in metrics.model_scores(none, actuals, ["m"]).collect()}
    assert rates == {"skip": 0.0, "zero": 1.0}


def test_scores_name_every_model_without_actuals(spark):
    none = spark.createDataFrame([], "product_id bigint, tn_real double")
    fc = spark.createDataFrame([("a", 1, 2.0)], "model string, product_id bigint, tn double")
    got = sorted(map(tuple, metrics.model_scores(fc, none, ["a", "b"]).collect()))
    assert got == [(m, k, None, None, 0) for m in "ab" for k in ("skip", "zero")]


def test_weights_count_series_that_some_models_skip(spark):
    """Without gaps the weights are those of the complete cases; with gaps the skipped series still tell models apart."""
    rng = np.random.default_rng(8)
    rows = [(m, 201908, p, 1, 201909, float(y + e), float(y)) for p, y in enumerate(rng.uniform(10, 90, 300))
            for m, e in zip("abc", rng.normal(size=3) * [3, 4, 9])]
    schema = "model string, cutoff int, product_id long, step int, periodo int, forecast double, actual double"
    full = spark.createDataFrame(rows, schema)
    same = [{r.model: r.weight for r in f(full, list("abc")).collect()}
            for f in (selection.ensemble_weights, selection.shared_ensemble_weights)]
    assert same[0] == same[1]
    # Model c forecasts only the 100 easy series, where all models are good; elsewhere a is far off.
    hard = full.withColumn("forecast", F.when(F.col("product_id") < 100, F.col("actual") + (F.col("forecast") - F.col("actual")) / 50)
                           .when(F.col("model") == "a", F.col("forecast") + 40).when(F.col("model") == "b", F.col("forecast")))
    weights = {r.model: r.weight for r in selection.shared_ensemble_weights(hard, list("abc")).collect()}
    assert weights["b"] > weights["a"]
    ranking = {r.model: r for r in selection.select_model(hard, 3).collect()}
    assert {r.n_scored for r in ranking.values()} == {100} and ranking["c"].n_missing == 200
