"""Forecasts and tests of each target series: exponential smoothing, Theta, ARIMA and calibrated quantiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.models import clusters
from sellcast.models.arima import arima_forecasts
from sellcast.models.smoothing import smoothing_forecasts
from sellcast.operators import calibration, metrics, series_tests as tests
from sellcast.operators.panel import monthly_panel, restrict_to_targets
from sellcast.session import materialize, work_folder
from sellcast.sources import tables
from sellcast.sources.sinks import write_forecast_csv


def _panel(spark, data_dir) -> DataFrame:
    return restrict_to_targets(monthly_panel(tables.sell_in(spark, data_dir)), tables.targets(spark, data_dir))


def _forecast(spark, data_dir, model) -> DataFrame:
    return smoothing_forecasts(_panel(spark, data_dir), [model]).select("product_id", "step", "periodo", "tn", "spec", "status")


def auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential smoothing, its form chosen by corrected AIC, for each step after December 2019."""
    return _forecast(spark, data_dir, "auto_ets")


def theta_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic optimised Theta for each step after December 2019."""
    return _forecast(spark, data_dir, "theta")


def auto_arima_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA two months after each target's last sales, null for young products."""
    return arima_forecasts(_panel(spark, data_dir), ["seasonal"]).drop("model")


def auto_arima_nonseasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA without seasonal terms two months after each target's last sales."""
    return arima_forecasts(_panel(spark, data_dir), ["nonseasonal"]).drop("model")


def arima_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target's seasonal ARIMA forecast, else the one without seasonal
    terms; ``model`` says which, null if the target has no sales.  Under seven months
    repeat their last value."""
    targets = tables.targets(spark, data_dir).select("product_id").distinct()
    return targets.join(arima_forecasts(_panel(spark, data_dir), any_length=True), "product_id", "left")


def arima_submission(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ARIMA forecasts that exist, also written as the CSV ``product_id,tn``."""
    found = materialize(arima_cascade(spark, data_dir).where("tn is not null").select("product_id", "tn"))
    write_forecast_csv(found, out or os.path.join(work_folder(spark, "arima_submission"), "submission.csv"))
    return found


def ideal_world_arima_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of seasonal ARIMA on the known-answer series, short series
    skipped or counted as zero."""
    found = arima_forecasts(tables.ideal_panel(spark, data_dir).distinct(), ["seasonal"])
    return metrics.model_scores(found.withColumn("model", F.lit("auto_arima_seasonal")), tables.ideal_actuals(spark, data_dir),
                                ["auto_arima_seasonal"])


def series_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each target's series has a yearly season, and how often it must be differenced."""
    return tests.series_tests(_panel(spark, data_dir))


def calibrated_quantile_forecast(spark: SparkSession, data_dir: str, cutoff: int = 201910) -> DataFrame:
    """Quantiles 0.1 to 0.9 of the two months after ``cutoff`` for each target still selling, with what was then sold."""
    panel = materialize(_panel(spark, data_dir))
    return calibration.with_sales(calibration.calibrated_quantiles(panel, cutoff), panel)


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight groups of products whose 2019 sales took a similar course over the year."""
    return clusters.product_clusters(monthly_panel(tables.sell_in(spark, data_dir)))
