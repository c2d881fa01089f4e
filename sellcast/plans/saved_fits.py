"""A long ARIMA run that can stop and go on, and that reuses earlier results.

Every finished target is saved with the series that it was fitted on.  A run
first looks for saved results of exactly its own series, fits the others in
batches and saves each batch when it is done.  A stopped run therefore loses one
batch at most, and later deliveries cost only the targets that they touch.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.models.arima import arima_forecasts
from sellcast.operators.panel import distinct_ids, monthly_panel
from sellcast.session import materialize, work_folder
from sellcast.sources import tables
from sellcast.sources.keyed_table import read_if_exists
from sellcast.sources.sinks import write_forecast_csv

log = logging.getLogger(__name__)

#: A result, the months and tonnes that it came from, and the run that made it.
SAVED_SCHEMA = "product_id long, months array<int>, amounts array<double>, tn double, model string, run string"

#: Tonnes this close are the same.
SAME = 1e-6


def target_series(panel: DataFrame, targets: DataFrame) -> DataFrame:
    """(product_id, months, amounts) for every distinct target, in month order, empty without sales."""
    months = panel.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("periodo", "tn"))).alias("at"))
    at = F.coalesce("at", F.array().cast("array<struct<periodo: int, tn: double>>"))
    return distinct_ids(targets).join(months, "product_id", "left").select(
        "product_id", at["periodo"].alias("months"), at["tn"].alias("amounts"))


def same_series(months, amounts) -> "F.Column":
    """Whether a saved series (``months``, ``amounts``) is the one in columns of these names."""
    near = F.zip_with("amounts", amounts, lambda a, b: F.abs(a - b) <= SAME)
    return (F.col("months") == months) & F.forall(near, lambda x: F.coalesce(x, F.lit(False)))


def fit_saved(series: DataFrame, folder: str, run: str, batches: int = 8, most_batches: int | None = None) -> DataFrame:
    """(product_id, tn, model, n_months, reused) for every series.

    Results in ``folder`` count if they came from the same series; all others are
    fitted and saved there under the name ``run``.  ``reused`` tells results of other
    runs.  To go on after a stop, call again with the same folder and run.
    ``most_batches`` ends the fitting early; the targets left have no forecast yet."""
    spark = series.sparkSession
    series = materialize(series)

    def with_results() -> DataFrame:
        saved = read_if_exists(spark, folder, SAVED_SCHEMA)
        saved = spark.createDataFrame([], SAVED_SCHEMA) if saved is None else saved
        saved = saved.select("product_id", F.struct("months", "amounts", (F.col("run") == run).alias("own"), "tn", "model").alias("s"))
        found = series.join(saved, "product_id", "left").withColumn(
            "s", F.when(same_series(F.col("s.months"), F.col("s.amounts")), F.struct("s.own", "s.tn", "s.model")))
        # A series has one result, or equal ones of several runs.
        return found.groupBy("product_id").agg(F.first("months").alias("months"), F.first("amounts").alias("amounts"), F.min("s").alias("s"))

    left = materialize(with_results().where("s is null and size(months) > 0").select("product_id", "months", "amounts"))
    for batch in range(batches if most_batches is None else min(batches, most_batches)):
        part = left.where(F.pmod(F.xxhash64("product_id"), F.lit(batches)) == batch)
        # Sums of one month may differ in the last digits from run to run; the choice of a model must not.
        panel = part.select("product_id", F.explode(F.arrays_zip("months", "amounts")).alias("at")) \
            .select("product_id", F.col("at.months").alias("periodo"), F.round("at.amounts", 6).alias("tn"))
        fitted = arima_forecasts(panel, any_length=True).select("product_id", "tn", "model")
        part.join(fitted, "product_id").withColumn("run", F.lit(run)).write.mode("append").parquet(folder)
    return with_results().select("product_id", "s.tn", "s.model", F.size("months").cast("long").alias("n_months"),
                                 F.coalesce(~F.col("s.own"), F.lit(False)).alias("reused"))


def resumable_arima_submission(spark: SparkSession, data_dir: str, folder: str | None = None, out: str | None = None,
                               as_of: str = "2020-04-01 00:00:00+00:00", **options) -> DataFrame:
    """February 2020 by ARIMA for every target, first from the deliveries before
    ``as_of`` and then from all of them, reusing the fits of targets without news.

    The results of both runs are kept in ``folder``, and the forecasts are written as
    CSV to ``out``.  Calling it again with the same folder fits only what is missing."""
    sell_in, targets = tables.sell_in(spark, data_dir), tables.targets(spark, data_dir)
    base = work_folder(spark, "resumable_arima")
    folder = folder or os.path.join(base, "fits")
    known = sell_in.where(F.col("loaded_at") < F.to_timestamp(F.lit(as_of)))
    fit_saved(target_series(monthly_panel(known), targets), folder, f"before {as_of}", **options)
    found = materialize(fit_saved(target_series(monthly_panel(sell_in), targets), folder, "all deliveries", **options))
    log.info("%d targets have no forecast", found.where("tn is null").count())
    write_forecast_csv(found.where("tn is not null"), out or os.path.join(base, "submission.csv"))
    return found
