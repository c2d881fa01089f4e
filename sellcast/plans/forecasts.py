"""Forecasting jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the
folder and returns a DataFrame.  Jobs that deliver files write them to a new
folder under the session's shared checkpoint folder (or to ``out`` when
given) and return the rows read back from what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.operators import metrics, naive
from sellcast.operators.naive import naive_last_sql, naive_mean_sql, naive_seasonal_sql
from sellcast.operators.panel import (
    MONTHLY_PANEL_SQL, TARGET_PANEL_SQL, monthly_panel as _monthly_panel, target_panel,
)
from sellcast.session import work_folder
from sellcast.sources import tables
from sellcast.sources.sinks import write_forecast_csv, write_sorted_table

ORIGIN = 201912
HORIZON = 2
NAIVE_MODELS = ("naive_last", "naive_mean", "naive_seasonal")


def load_target_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_panel(tables.sell_in(spark, data_dir), tables.targets(spark, data_dir))


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes per product and month over all customers, current rows only."""
    return _monthly_panel(tables.sell_in(spark, data_dir))


def build_target_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the target panel as a Parquet table sorted by product and month."""
    path = out or os.path.join(work_folder(spark, "target_panel"), "panel")
    return write_sorted_table(load_target_panel(spark, data_dir), path, ["product_id", "periodo"])


def naive_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two months ahead = the origin month's value (none without a row there)."""
    return naive.naive_last(load_target_panel(spark, data_dir), ORIGIN)


def naive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two months ahead = mean of the twelve months ending at the origin."""
    return naive.naive_mean(load_target_panel(spark, data_dir), ORIGIN)


def naive_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target month one year earlier, else the twelve-month mean."""
    return naive.naive_seasonal(load_target_panel(spark, data_dir), ORIGIN, HORIZON)


def seasonal_naive_submission(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forecast February 2020 per target as its February 2019 tonnes, else its
    2019 monthly mean, and write the submission CSV ``product_id,tn``."""
    path = out or os.path.join(work_folder(spark, "seasonal_naive_submission"), "submission.csv")
    fc = naive.naive_seasonal(load_target_panel(spark, data_dir), ORIGIN, HORIZON)
    return write_forecast_csv(fc, path)


def naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive.naive_forecasts(load_target_panel(spark, data_dir), ORIGIN, HORIZON)


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total error rate, RMSE and missing count of the three naive forecasts
    against the February 2020 actuals, skipping or zeroing missing ones."""
    fc = naive_forecasts(spark, data_dir)
    return metrics.model_scores(fc, tables.actuals(spark, data_dir), NAIVE_MODELS)


# DuckDB statements of the same results, used by the tests.
NAIVE_LAST_SQL = naive_last_sql(TARGET_PANEL_SQL)
NAIVE_MEAN_SQL = naive_mean_sql(TARGET_PANEL_SQL)
NAIVE_SEASONAL_SQL = naive_seasonal_sql(TARGET_PANEL_SQL)
SEASONAL_NAIVE_SUBMISSION_SQL = NAIVE_SEASONAL_SQL
BUILD_TARGET_PANEL_SQL = TARGET_PANEL_SQL
MONTHLY_PANEL_QUERY_SQL = MONTHLY_PANEL_SQL
FORECAST_SCORES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS model, '{missing}' AS missing, * FROM ({metrics.error_summary_sql(sql, missing=missing)})"
    for name, sql in (("naive_last", NAIVE_LAST_SQL), ("naive_mean", NAIVE_MEAN_SQL),
                      ("naive_seasonal", NAIVE_SEASONAL_SQL))
    for missing in ("skip", "zero")
)

