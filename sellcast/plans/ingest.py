"""Loading jobs: validated ingest, the persistent current sell-in and a
restartable forecast run.

Outputs go to a new folder under the session's shared checkpoint folder
unless a path is given.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.functions.periods import is_valid_period
from sellcast.operators import naive
from sellcast.operators.current import ALL_COLUMNS, CURRENT_SELL_IN_SQL
from sellcast.operators.panel import monthly_panel, restrict_to_targets
from sellcast.plans.forecasts import NAIVE_SEASONAL_SQL
from sellcast.session import ensure_checkpoint_dir, work_folder
from sellcast.sources import tables
from sellcast.sources.keyed_table import read_current, read_if_exists, upsert_current
from sellcast.sources.sinks import FORECAST_SCHEMA, write_sorted_table

log = logging.getLogger(__name__)

#: Validation rules of a delivery, in the order they are checked.
INGEST_RULES = ("invalid_periodo", "null_key", "null_tn")


def rejection_reason():
    """Name of the first rule a row fails, or NULL for a good row."""
    null_key = F.col("product_id").isNull() | F.col("customer_id").isNull() | F.col("loaded_at").isNull()
    return (F.when(~is_valid_period("periodo"), "invalid_periodo")
            .when(null_key, "null_key")
            .when(F.col("tn").isNull(), "null_tn"))


def ingest(sell_in: DataFrame, good_path: str, quarantine_path: str) -> DataFrame:
    """Split a delivery into good rows, written sorted by product, month and
    customer, and quarantined rows with their reason.  Returns the good rows."""
    annotated = sell_in.select(*ALL_COLUMNS, rejection_reason().alias("reason"))
    annotated.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    good = annotated.where(F.col("reason").isNull()).drop("reason")
    return write_sorted_table(good, good_path, ["product_id", "periodo", "customer_id"])


def ingest_sell_in(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate the delivered sell-in, quarantine bad rows and write the rest sorted."""
    base = out or work_folder(spark, "ingest_sell_in")
    return ingest(tables.sell_in(spark, data_dir), os.path.join(base, "sell_in"), os.path.join(base, "quarantine"))


def current_sell_in(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the whole delivery into a persistent current table and return it."""
    path = out or os.path.join(work_folder(spark, "current_sell_in"), "current")
    upsert_current(spark, path, tables.sell_in(spark, data_dir))
    return read_current(spark, path)


# ---------------------------------------------------------------- restartable forecast run

SAVED_SCHEMA = T.StructType(list(FORECAST_SCHEMA.fields) + [T.StructField("generation", T.IntegerType())])


def _generations(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_exists(spark, folder, SAVED_SCHEMA)


def _saved(spark: SparkSession, folder: str):
    """``(rows, generation)`` of the latest generation in the folder, or None."""
    gens = _generations(spark, folder)
    latest = None if gens is None else gens.select(F.max("generation")).first()[0]
    if latest is None:
        return None
    return gens.where(F.col("generation") == latest).drop("generation"), int(latest)


def resume_forecast(spark: SparkSession, targets: DataFrame, forecaster, folder: str, fresh: bool = False,
                    batches: int = 4, max_batches: int | None = None) -> DataFrame:
    """Forecast every distinct target, reusing non-NULL results saved in ``folder``.

    ``forecaster(pending)`` returns ``(product_id, tn)`` for a DataFrame of
    pending ids.  Pending ids are split into ``batches`` hash buckets and each
    bucket's results are appended to the folder as soon as they exist, so a
    stop loses at most one bucket of work.  ``fresh`` starts a new generation
    and ignores earlier results.  ``max_batches`` stops the run early (a
    planned stop).  Returns one row per distinct target."""
    ids = targets.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    saved = None if fresh else _saved(spark, folder)
    if saved is None:
        prev = _saved(spark, folder)
        generation = 0 if prev is None else prev[1] + 1
        done = spark.createDataFrame([], FORECAST_SCHEMA)
    else:
        done_rows, generation = saved
        done = done_rows.where(F.col("tn").isNotNull()).groupBy("product_id").agg(F.max("tn").alias("tn"))
    pending = ids.join(done.select("product_id"), "product_id", "left_anti")
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(batches))
    for b in range(batches):
        if max_batches is not None and b >= max_batches:
            break
        part = pending.where(bucket == b)
        fc = part.join(forecaster(part), "product_id", "left").select("product_id", "tn")
        fc.withColumn("generation", F.lit(generation)).write.mode("append").partitionBy("generation").parquet(folder)
    gens = _generations(spark, folder)
    written = (gens.where(F.col("generation") == generation).drop("generation") if gens is not None
               else spark.createDataFrame([], FORECAST_SCHEMA))
    final = written.unionByName(done)
    result = ids.join(final.groupBy("product_id").agg(F.max("tn").alias("tn")), "product_id", "left")
    n_null = result.where(F.col("tn").isNull()).count()
    log.info("resume_forecast: %d targets still without a forecast", n_null)
    return result


def seasonal_naive_forecaster(panel: DataFrame):
    """A forecaster for :func:`resume_forecast`: February 2020 seasonal naive."""
    def run(pending: DataFrame) -> DataFrame:
        return naive.naive_seasonal(restrict_to_targets(panel, pending), 201912, 2)
    return run


def resume_forecast_job(spark: SparkSession, data_dir: str, folder: str | None = None, fresh: bool = False,
                        batches: int = 4, max_batches: int | None = None) -> DataFrame:
    """Restartable seasonal-naive run over the targets; results saved per batch."""
    folder = folder or os.path.join(work_folder(spark, "resume_forecast"), "forecast")
    ensure_checkpoint_dir(spark)
    # Every batch reads the target panel; checkpoint it once in the shared
    # folder instead of recomputing it from the fact table per batch.
    targets = tables.targets(spark, data_dir)
    panel = restrict_to_targets(monthly_panel(tables.sell_in(spark, data_dir)), targets).checkpoint(eager=True)
    return resume_forecast(spark, targets, seasonal_naive_forecaster(panel), folder,
                           fresh, batches, max_batches)


INGEST_SELL_IN_SQL = """
SELECT * FROM sell_in
WHERE coalesce(periodo BETWEEN 201701 AND 201912 AND periodo % 100 BETWEEN 1 AND 12, false)
  AND product_id IS NOT NULL AND customer_id IS NOT NULL AND loaded_at IS NOT NULL AND tn IS NOT NULL
"""

CURRENT_SELL_IN_QUERY_SQL = CURRENT_SELL_IN_SQL

RESUME_FORECAST_SQL = f"""
SELECT t.product_id, f.tn FROM (SELECT DISTINCT product_id FROM targets) t
LEFT JOIN ({NAIVE_SEASONAL_SQL}) f ON t.product_id = f.product_id
"""
