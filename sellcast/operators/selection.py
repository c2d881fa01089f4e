"""Rolling-origin backtests, model ranking and ensembles.

A backtest row is ``(model, cutoff, product_id, step, periodo, forecast,
actual)``.  For a cutoff ``c`` only history up to ``c`` feeds the forecast.

* :func:`backtest_naive` expands each panel row to the (few) cutoffs and
  computes every naive forecast and actual of a ``(product, cutoff)`` in one
  grouped aggregate, guarded by ``periodo <= c`` in every forecast term.
* :func:`select_model` scores each model over all windows, steps and products.
* :func:`ensemble_weights` runs greedy forward selection with replacement.
  The RMSE of any convex blend ``sum_m a_m f_m`` is
  ``sqrt(a' E a / n)`` with ``E_mn = sum (f_m - y)(f_n - y)``, so one
  distributed aggregate yields the ``M x M`` error Gram matrix and all
  rounds run on that small matrix.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from sellcast.functions.periods import add_months, period_index
from sellcast.operators.naive import shift_period
from sellcast.session import materialize

NAIVE_MODELS = ("naive_last", "naive_mean", "naive_seasonal")


def backtest_naive(panel: DataFrame, cutoffs=(201908, 201910), h: int = 2, season: int = 12) -> DataFrame:
    """The three naive models at every cutoff and step, with actuals."""
    cutoffs = list(cutoffs)
    # Every row up to the last actual is kept: a product whose only sales
    # are old still gets (NULL) forecasts at each cutoff.
    hi_keep = max(shift_period(c, h) for c in cutoffs)
    rows = panel.where(F.col("periodo") <= hi_keep)
    rows = rows.select("product_id", "periodo", "tn", F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff"))
    p, c = F.col("periodo"), F.col("cutoff")
    seen = p <= c
    in_year = seen & (period_index(p) >= period_index(c) - 11)
    aggs = [
        F.count_if(seen).alias("_seen"),
        F.max(F.when(p == c, F.col("tn"))).alias("_last"),
        F.avg(F.when(in_year, F.col("tn"))).alias("_mean"),
    ]
    for s in range(1, h + 1):
        target = add_months(c, s)
        aggs.append(F.max(F.when(seen & (p == add_months(c, s - season)), F.col("tn"))).alias(f"_season_{s}"))
        aggs.append(F.max(F.when(p == target, F.col("tn"))).alias(f"_actual_{s}"))
    per = rows.groupBy("product_id", "cutoff").agg(*aggs).where(F.col("_seen") > 0)

    entries = []
    for s in range(1, h + 1):
        actual = F.coalesce(F.col(f"_actual_{s}"), F.lit(0.0))
        fc = {"naive_last": F.col("_last"), "naive_mean": F.col("_mean"),
              "naive_seasonal": F.coalesce(F.col(f"_season_{s}"), F.col("_mean"))}
        for m in NAIVE_MODELS:
            entries.append(F.struct(F.lit(m).alias("model"), F.lit(s).alias("step"),
                                    fc[m].alias("forecast"), actual.alias("actual")))
    long = per.select("product_id", "cutoff", F.explode(F.array(*entries)).alias("_e"))
    return long.select(
        F.col("_e.model").alias("model"), F.col("cutoff").cast("int").alias("cutoff"), "product_id",
        F.col("_e.step").cast("int").alias("step"), add_months("cutoff", F.col("_e.step")).alias("periodo"),
        F.col("_e.forecast").alias("forecast"), F.col("_e.actual").alias("actual"))


def select_model(backtest: DataFrame, shared: int | None = None) -> DataFrame:
    """RMSE, WAPE and counts per model, ranked by RMSE then name.

    With ``shared``, the number of models, only rows count that all of them
    forecast, so that none looks better for leaving out hard series."""
    scored = F.col("forecast").isNotNull()
    if shared is not None:
        row = Window.partitionBy("cutoff", "product_id", "step")  # a row per model
        backtest = backtest.withColumn("_models", F.count("forecast").over(row))
        missing, scored = ~scored, scored & (F.col("_models") == shared)
    else:
        missing = ~scored
    err = F.col("forecast") - F.col("actual")
    agg = backtest.groupBy("model").agg(
        F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse"),
        F.try_divide(F.sum(F.when(scored, F.abs(err))), F.sum(F.when(scored, F.col("actual")))).alias("wape"),
        F.count_if(scored).cast("bigint").alias("n_scored"),
        F.count_if(missing).cast("bigint").alias("n_missing"),
    )
    w = Window.orderBy(F.asc_nulls_last("rmse"), F.asc("model"))  # one row per model
    return agg.withColumn("rank", F.row_number().over(w))


def best_per_product(backtest: DataFrame, forecasts: DataFrame, otherwise: str = "naive_seasonal") -> DataFrame:
    """(product_id, tn, model, rmse): per product, the forecast of the model
    with the smallest RMSE in its own backtest rows.  Errors that differ by
    rounding tie, and the first name wins.  A product without a backtest gets
    the forecast of ``otherwise``."""
    err = F.col("forecast") - F.col("actual")
    scores = backtest.where("forecast is not null").groupBy("product_id", "model").agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    row = F.struct("model", "rmse", "tn")
    per = forecasts.join(scores, ["product_id", "model"], "left").groupBy("product_id").agg(  # a row per model
        F.collect_list(F.when(F.col("rmse").isNotNull(), row)).alias("tried"), F.min("rmse").alias("least"),
        F.max(F.when(F.col("model") == otherwise, row)).alias("other"))
    near = 1e-9 * F.greatest(F.lit(1.0), "least")
    best = F.coalesce(F.array_min(F.filter("tried", lambda x: x["rmse"] - F.col("least") <= near)), "other")
    return per.select("product_id", best.alias("b")).select("product_id", "b.tn", "b.model", "b.rmse")


def side_by_side(backtest: DataFrame, models) -> DataFrame:
    """Wide ``(cutoff, product_id, step, actual, <model>...)`` rows."""
    return backtest.groupBy("cutoff", "product_id", "step").agg(
        F.max("actual").alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("forecast"))).alias(m) for m in models])


def complete_cases(backtest: DataFrame, models) -> DataFrame:
    """The rows of :func:`side_by_side` where every model has a forecast."""
    models = list(models)
    wide = side_by_side(backtest, models)
    cond = F.lit(True)
    for m in models:
        cond = cond & F.col(m).isNotNull()
    return wide.where(cond)


def error_gram(wide: DataFrame, models) -> tuple[np.ndarray, int]:
    """``E_mn = sum (f_m - y)(f_n - y)`` and the row count, in one aggregate."""
    models = list(models)
    exprs = [F.count("*").alias("n")]
    for i, a in enumerate(models):
        for j in range(i, len(models)):
            b = models[j]
            exprs.append(F.sum((F.col(a) - F.col("actual")) * (F.col(b) - F.col("actual"))).alias(f"e_{i}_{j}"))
    row = wide.agg(*exprs).first()
    m = len(models)
    e = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            e[i, j] = e[j, i] = row[f"e_{i}_{j}"] or 0.0
    return e, int(row["n"])


def shared_error_gram(wide: DataFrame, models) -> np.ndarray:
    """Mean error products of each two models over the rows that both forecast.

    Such rows may be easier than others.  So each mean is set against the squared
    error that one yardstick model, the one with most forecasts, has on the same rows, and
    scaled by what it has on all its rows.  Without missing forecasts this is
    :func:`error_gram` divided by the number of rows."""
    models = list(models)
    n = wide.agg(*[F.count(m).alias(m) for m in models]).first()
    yardstick = F.pow(F.col(min(models, key=lambda m: (-n[m], m))) - F.col("actual"), 2)
    pairs = [(i, j) for i in range(len(models)) for j in range(i, len(models))]
    sums = [F.sum(yardstick).alias("all"), F.count(yardstick).alias("n")]
    for i, j in pairs:
        errors = (F.col(models[i]) - F.col("actual")) * (F.col(models[j]) - F.col("actual"))
        both = errors.isNotNull() & yardstick.isNotNull()
        sums += [F.sum(F.when(both, errors)).alias(f"e_{i}_{j}"), F.sum(F.when(both, yardstick)).alias(f"y_{i}_{j}"),
                 F.count_if(both).alias(f"n_{i}_{j}")]
    row = wide.agg(*sums).first()
    gram = np.full((len(models), len(models)), np.inf)  # models that share no row do not blend
    for i, j in pairs:
        e, y, shared = (row[f"{name}_{i}_{j}"] for name in "eyn")
        if shared:
            gram[i, j] = gram[j, i] = e / y * row["all"] / row["n"] if y else e / shared
    return gram


def greedy_selection(e: np.ndarray, n: int, models, rounds: int = 100) -> tuple[list[int], float | None]:
    """Forward selection with replacement on the error Gram matrix: each round
    adds the model whose inclusion gives the smallest RMSE of the mean
    forecast (ties by model name).  Returns counts per model and the final RMSE."""
    models = list(models)
    order = sorted(range(len(models)), key=lambda i: models[i])
    counts = np.zeros(len(models))
    if n == 0:
        return [0] * len(models), None
    for _ in range(rounds):
        best, best_val = None, math.inf
        for i in order:
            trial = counts.copy()
            trial[i] += 1
            a = trial / trial.sum()
            used = a > 0
            val = float(a[used] @ e[np.ix_(used, used)] @ a[used])
            if val < best_val:
                best, best_val = i, val
        if best is None:
            return [0] * len(models), None
        counts[best] += 1
    e, a = np.where(np.isfinite(e), e, 0.0), counts / counts.sum()
    return [int(c) for c in counts], math.sqrt(max(float(a @ e @ a), 0.0) / n)


WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("ensemble_rmse", T.DoubleType()),
])


def weighted_mean(weights: dict[str, float]):
    """Weighted mean of the model columns that have a forecast and a positive weight; NULL when none has."""
    used = {m: w for m, w in weights.items() if w > 0}
    total = sum((F.coalesce(F.col(m) * w, F.lit(0.0)) for m, w in used.items()), F.lit(0.0))
    share = sum((F.when(F.col(m).isNotNull(), w).otherwise(0.0) for m, w in used.items()), F.lit(0.0))
    return F.when(share > 0, total / share)


def shared_ensemble_weights(backtest: DataFrame, models, rounds: int = 100) -> DataFrame:
    """Like :func:`ensemble_weights`, but rows count although some models have
    no forecast there, as for young and intermittent series."""
    models = list(models)
    wide = materialize(side_by_side(backtest, models))
    counts, _ = greedy_selection(shared_error_gram(wide, models), 1, models, rounds)
    weights = {m: c / rounds for m, c in zip(models, counts)}
    final = wide.select(F.sqrt(F.avg(F.pow(weighted_mean(weights) - F.col("actual"), 2)))).first()[0]
    return backtest.sparkSession.createDataFrame([(m, weights[m], final) for m in models], WEIGHTS_SCHEMA)


def ensemble_weights(backtest: DataFrame, models=NAIVE_MODELS, rounds: int = 100) -> DataFrame:
    """Selection weights per model (counts / rounds) and the ensemble RMSE.

    The final RMSE is recomputed directly over the complete cases."""
    models = list(models)
    wide = materialize(complete_cases(backtest, models))
    e, n = error_gram(wide, models)
    counts, _ = greedy_selection(e, n, models, rounds)
    weights = {m: c / rounds for m, c in zip(models, counts)}
    blend = sum((F.lit(w) * F.col(m) for m, w in weights.items()), F.lit(0.0))
    final = wide.select(F.sqrt(F.avg(F.pow(blend - F.col("actual"), 2)))).first()[0] if n else None
    rows = [(m, weights[m], final) for m in models]
    return backtest.sparkSession.createDataFrame(rows, WEIGHTS_SCHEMA)


def blend_forecasts(wide_forecasts: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted mean of the model columns that have a forecast and a positive
    weight; NULL when none has."""
    return wide_forecasts.select("product_id", weighted_mean(weights).alias("tn"))


BASELINE_MODELS = ("naive_last", "naive_mean", "naive_seasonal", "seasonal_naive", "random_walk_drift")


def baseline_forecasts(panel: DataFrame, origins, h: int = 2, season: int = 12) -> DataFrame:
    """Naive, seasonal-naive (no fallback) and drift forecasts at several
    origins, in the per-series model shape ``(product_id, origin, step,
    periodo, model, tn, spec, status)``; one grouped aggregate per
    ``(product, origin)`` after expanding rows to the origins."""
    origins = list(origins)
    rows = panel.where(F.col("periodo") <= max(origins)).select(
        "product_id", "periodo", "tn", F.explode(F.array(*[F.lit(int(o)) for o in origins])).alias("origin"))
    p, c = F.col("periodo"), F.col("origin")
    seen = p <= c
    in_year = seen & (period_index(p) >= period_index(c) - 11)
    aggs = [
        F.count_if(seen).alias("_n"),
        F.max(F.when(p == c, F.col("tn"))).alias("_last"),
        F.avg(F.when(in_year, F.col("tn"))).alias("_mean"),
        F.min_by("tn", F.when(seen, p)).alias("_y1"),
        F.max_by("tn", F.when(seen, p)).alias("_yn"),
    ]
    for s in range(1, h + 1):
        aggs.append(F.max(F.when(seen & (p == add_months(c, s - season)), F.col("tn"))).alias(f"_season_{s}"))
    per = rows.groupBy("product_id", "origin").agg(*aggs).where(F.col("_n") > 0)
    drift = F.when(F.col("_n") > 1, (F.col("_yn") - F.col("_y1")) / (F.col("_n") - 1)).otherwise(0.0)
    entries = []
    for s in range(1, h + 1):
        raw = F.col("_yn") + s * drift
        fc = {
            "naive_last": F.col("_last"),
            "naive_mean": F.col("_mean"),
            "naive_seasonal": F.coalesce(F.col(f"_season_{s}"), F.col("_mean")),
            "seasonal_naive": F.col(f"_season_{s}"),
            "random_walk_drift": F.when(raw >= 0, raw).otherwise(0.0),
        }
        for m in BASELINE_MODELS:
            entries.append(F.struct(F.lit(m).alias("model"), F.lit(s).alias("step"), fc[m].alias("tn")))
    long = per.select("product_id", "origin", F.explode(F.array(*entries)).alias("_e"))
    return long.select(
        "product_id", F.col("origin").cast("int").alias("origin"), F.col("_e.step").cast("int").alias("step"),
        add_months("origin", F.col("_e.step")).alias("periodo"), F.col("_e.model").alias("model"),
        F.col("_e.tn").alias("tn"), F.lit(None).cast("string").alias("spec"),
        F.when(F.col("_e.tn").isNull(), "no_forecast").otherwise("ok").alias("status"))


def with_actuals(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Backtest rows: forecasts paired with the panel value of their month (0 without a row)."""
    act = panel.select("product_id", "periodo", F.col("tn").alias("actual"))
    out = forecasts.join(act, ["product_id", "periodo"], "left")
    return out.select(
        "model", F.col("origin").alias("cutoff"), "product_id", "step", "periodo",
        F.col("tn").alias("forecast"), F.coalesce("actual", F.lit(0.0)).alias("actual"))
