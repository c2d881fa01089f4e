"""Forecast error metrics.

The total error rate is ``sum(|tn_real - tn|) / sum(tn_real)`` over the
actuals (also called WAPE).  With ``missing='skip'`` a product without a
forecast adds nothing to the numerator while its actual stays in the
denominator; with ``missing='zero'`` its forecast counts as 0.  Both
denominators use ``try_divide`` so an all-zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scored(forecast: DataFrame, actuals: DataFrame, missing: str) -> DataFrame:
    if missing not in ("skip", "zero"):
        raise ValueError("missing must be 'skip' or 'zero'")
    joined = actuals.select("product_id", "tn_real").join(
        forecast.select("product_id", F.col("tn").alias("_fc")), "product_id", "left")
    tn = F.col("_fc") if missing == "skip" else F.coalesce(F.col("_fc"), F.lit(0.0))
    return joined.select("tn_real", tn.alias("tn"), F.col("_fc").isNull().alias("_missing"))


def error_summary(forecast: DataFrame, actuals: DataFrame, missing: str = "skip") -> DataFrame:
    """One row: ``total_error_rate``, ``rmse`` and ``n_missing``."""
    s = _scored(forecast, actuals, missing)
    err = F.col("tn_real") - F.col("tn")
    return s.agg(
        F.try_divide(F.coalesce(F.sum(F.abs(err)), F.lit(0.0)), F.sum("tn_real")).alias("total_error_rate"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count_if(F.col("_missing")).cast("bigint").alias("n_missing"),
    )


def model_scores(forecasts: DataFrame, actuals: DataFrame, models, missings=("skip", "zero")) -> DataFrame:
    """Scores of several models at once.

    ``forecasts`` is long, ``(model, product_id, tn)``; ``models`` names the
    models to score.  Each actual is repeated once per model with
    ``explode`` (no join with a model table), left-joined with the
    forecasts on ``(model, product_id)``, and one grouped aggregate scores every
    model.  Each model has a row for each way of counting missing forecasts, also
    if there are no actuals; its scores are then null."""
    models = list(models)
    grid = actuals.select(
        "product_id", "tn_real", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    joined = grid.join(forecasts.select("model", "product_id", F.col("tn").alias("_fc")),
                       ["model", "product_id"], "left")
    kinds = F.array(*[F.lit(m) for m in missings])
    tn = F.when(F.col("missing") == "skip", F.col("_fc")).otherwise(F.coalesce("_fc", F.lit(0.0)))
    err = F.col("tn_real") - tn
    scores = joined.withColumn("missing", F.explode(kinds)).groupBy("model", "missing").agg(
        F.try_divide(F.coalesce(F.sum(F.abs(err)), F.lit(0.0)), F.sum("tn_real")).alias("total_error_rate"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count_if(F.col("_fc").isNull()).alias("n_missing"))
    wanted = actuals.sparkSession.createDataFrame([(m, k) for m in models for k in missings], "model string, missing string")
    return wanted.join(scores, ["model", "missing"], "left").select(
        "model", "missing", "total_error_rate", "rmse", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"))


def error_summary_sql(forecast_sql: str, actuals_sql: str = "SELECT * FROM actuals", missing: str = "skip") -> str:
    tn = "f.tn" if missing == "skip" else "coalesce(f.tn, 0.0)"
    return f"""
SELECT CASE WHEN sum(a.tn_real) = 0 THEN NULL ELSE coalesce(sum(abs(a.tn_real - {tn})), 0) / sum(a.tn_real) END AS total_error_rate,
       sqrt(avg((a.tn_real - {tn}) * (a.tn_real - {tn}))) AS rmse,
       CAST(count(*) FILTER (WHERE f.tn IS NULL) AS BIGINT) AS n_missing
FROM ({actuals_sql}) a LEFT JOIN ({forecast_sql}) f ON a.product_id = f.product_id
"""
