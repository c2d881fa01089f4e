"""Basic panel operations as jobs: projections and renames, column selection
by prefix, filters, the forecast skeleton and its overlay, series of chosen
ids and the first rows of a sorted panel.  Each is written directly with
built-in DataFrame operations over the target panel or the current sell-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.functions.periods import period_to_timestamp
from sellcast.operators import features, naive
from sellcast.operators.current import CURRENT_SELL_IN_SQL, CURRENT_TONNES_SQL, current_sell_in, current_tonnes
from sellcast.operators.features import lag_features_sql
from sellcast.operators.panel import MONTHLY_PANEL_SQL, TARGET_PANEL_SQL, distinct_ids, monthly_panel, target_panel
from sellcast.plans.forecasts import NAIVE_SEASONAL_SQL
from sellcast.session import materialize
from sellcast.sources import tables

ORIGIN = 201912
TOP_K = 20
HEAD_ROWS = 10


def _target_panel(spark, data_dir):
    return target_panel(tables.sell_in(spark, data_dir), tables.targets(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target panel in time-series frame naming: ``item_id``, a month-start
    ``timestamp`` (no time zone) and ``target``."""
    p = _target_panel(spark, data_dir)
    return p.select(F.col("product_id").alias("item_id"), period_to_timestamp("periodo").alias("timestamp"),
                    F.col("tn").alias("target"))


def select_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys and every ``tn_<k>`` lag column of the lag matrix, chosen by
    name pattern (the label is left out)."""
    lags = features.lag_features(_target_panel(spark, data_dir))
    return lags.select("product_id", "periodo", lags.colRegex(r"`tn_\d+`"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target panel rows of the origin month."""
    return _target_panel(spark, data_dir).where(F.col("periodo") == ORIGIN)


def filter_period_range(spark: SparkSession, data_dir: str, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Target panel rows in ``[lo, hi]``, both ends included."""
    return _target_panel(spark, data_dir).where(F.col("periodo").between(lo, hi))


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sell-in rows whose winning version has no tonnes."""
    cur = current_sell_in(tables.sell_in(spark, data_dir))
    return cur.where(F.col("tn").isNull())


def forecast_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct target with a typed NULL forecast, the starting
    table of a restartable forecast run."""
    return distinct_ids(tables.targets(spark, data_dir)).withColumn("tn", F.lit(None).cast("double"))


def overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skeleton with the seasonal-naive forecast laid over it: a non-NULL
    forecast wins, and the skeleton fixes the row set."""
    base = forecast_skeleton(spark, data_dir)
    fc = naive.naive_seasonal(_target_panel(spark, data_dir), ORIGIN, 2).withColumnRenamed("tn", "_new")
    return base.join(fc, "product_id", "left").select("product_id", F.coalesce("_new", "tn").alias("tn"))


def customer_series(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Monthly tonnes of the ``k`` largest 2019 customers, one job for all of
    them.  The top-k table has ``k`` rows, so it is broadcast to the semi join."""
    months = materialize(current_tonnes(tables.sell_in(spark, data_dir)).groupBy("customer_id", "periodo")
                         .agg(F.sum("tn").alias("tn")))
    top = (months.where(F.col("periodo").between(201901, 201912)).groupBy("customer_id").agg(F.sum("tn").alias("t"))
           .orderBy(F.desc("t"), F.asc("customer_id")).limit(k).select("customer_id"))
    return months.join(F.broadcast(top), "customer_id", "left_semi")


def product_series(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Monthly tonnes of the ``k`` largest 2019 products, one job for all.
    The top-k table has ``k`` rows, so it is broadcast to the semi join."""
    panel = materialize(monthly_panel(tables.sell_in(spark, data_dir)))
    top = (panel.where(F.col("periodo").between(201901, 201912)).groupBy("product_id").agg(F.sum("tn").alias("t"))
           .orderBy(F.desc("t"), F.asc("product_id")).limit(k).select("product_id"))
    return panel.join(F.broadcast(top), "product_id", "left_semi")


def head(spark: SparkSession, data_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` rows of the target panel ordered by product and month."""
    return _target_panel(spark, data_dir).orderBy("product_id", "periodo").limit(n)


# ---------------------------------------------------------------- DuckDB statements

PROJECT_RENAME_SQL = f"""
SELECT product_id AS item_id, CAST(make_date(periodo // 100, periodo % 100, 1) AS TIMESTAMP) AS timestamp,
       tn AS target FROM ({TARGET_PANEL_SQL})
"""

SELECT_PREFIX_SQL = f"""
SELECT product_id, periodo, {', '.join(f'tn_{k}' for k in range(12))} FROM ({lag_features_sql(TARGET_PANEL_SQL)})
"""

FILTER_EQUALS_SQL = f"SELECT * FROM ({TARGET_PANEL_SQL}) WHERE periodo = {ORIGIN}"

FILTER_PERIOD_RANGE_SQL = f"SELECT * FROM ({TARGET_PANEL_SQL}) WHERE periodo BETWEEN 201901 AND 201912"

FILTER_NULLS_SQL = f"SELECT * FROM ({CURRENT_SELL_IN_SQL}) WHERE tn IS NULL"

FORECAST_SKELETON_SQL = "SELECT DISTINCT product_id, CAST(NULL AS DOUBLE) AS tn FROM targets"

OVERLAY_SQL = f"""
SELECT t.product_id, f.tn FROM (SELECT DISTINCT product_id FROM targets) t
LEFT JOIN ({NAIVE_SEASONAL_SQL}) f ON t.product_id = f.product_id
"""

CUSTOMER_SERIES_SQL = f"""
WITH c AS ({CURRENT_TONNES_SQL}),
top AS (SELECT customer_id FROM c WHERE periodo BETWEEN 201901 AND 201912 GROUP BY customer_id
        ORDER BY sum(tn) DESC, customer_id LIMIT {TOP_K})
SELECT customer_id, periodo, sum(tn) AS tn FROM c WHERE customer_id IN (SELECT customer_id FROM top)
GROUP BY customer_id, periodo
"""

PRODUCT_SERIES_SQL = f"""
WITH p AS ({MONTHLY_PANEL_SQL}),
top AS (SELECT product_id FROM p WHERE periodo BETWEEN 201901 AND 201912 GROUP BY product_id
        ORDER BY sum(tn) DESC, product_id LIMIT {TOP_K})
SELECT * FROM p WHERE product_id IN (SELECT product_id FROM top)
"""

HEAD_SQL = f"SELECT * FROM ({TARGET_PANEL_SQL}) ORDER BY product_id, periodo LIMIT {HEAD_ROWS}"
