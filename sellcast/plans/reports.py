"""Further reports over the sell-in: the SQL form of the target join,
forecast coverage, customer-level seasonal naive forecasts, category share
trends and forecast bias by product life cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sellcast.functions.periods import epoch_days
from sellcast.operators import explore, naive, selection
from sellcast.operators.current import CURRENT_TONNES_SQL, current_tonnes
from sellcast.operators.panel import (
    CATEGORY_MONTHLY_SERIES_SQL, JOIN_TARGETS_INNER_SQL, TARGET_PANEL_SQL, category_series,
    distinct_ids, monthly_panel, restrict_to_targets,
)
from sellcast.plans.exploration import PRODUCT_ACTIVITY_SPAN_SQL
from sellcast.plans.lag_models import BACKTEST_NAIVE_SQL, CUTOFFS
from sellcast.session import materialize
from sellcast.sources import tables

#: The target join written as SQL with the key in the WHERE clause.
TARGET_JOIN_SQL_TEXT = """
SELECT v.product_id, v.periodo, v.tn
FROM sellcast_monthly_panel v, sellcast_targets t
WHERE v.product_id = t.product_id
"""


def join_targets_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel joined with the target list through Spark SQL (comma join,
    key in WHERE); Catalyst plans it as the same equi-join."""
    monthly_panel(tables.sell_in(spark, data_dir)).createOrReplaceTempView("sellcast_monthly_panel")
    tables.targets(spark, data_dir).createOrReplaceTempView("sellcast_targets")
    return spark.sql(TARGET_JOIN_SQL_TEXT)


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per naive model, how many distinct targets have a February 2020
    forecast and how many are still without one."""
    targets = tables.targets(spark, data_dir)
    panel = restrict_to_targets(monthly_panel(tables.sell_in(spark, data_dir)), targets)
    fc = naive.naive_forecasts(panel, 201912, 2)
    ids = distinct_ids(targets)
    grid = ids.select("product_id", F.explode(F.array(*[F.lit(m) for m in selection.NAIVE_MODELS])).alias("model"))
    joined = grid.join(fc, ["model", "product_id"], "left")
    return joined.groupBy("model").agg(
        F.count("*").alias("n_targets"),
        F.count("tn").alias("n_forecast"),
        F.count_if(F.col("tn").isNull()).cast("bigint").alias("n_missing"))


def customer_product_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2020 forecast per customer-product series: its February 2019
    tonnes, else its 2019 mean over months present."""
    cur = current_tonnes(tables.sell_in(spark, data_dir))
    return naive.naive_seasonal(cur, 201912, 2, keys=("customer_id", "product_id"))


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, its share of each month's tonnes and the least-squares
    slope of that share (points per day), to see which categories gain volume."""
    series = materialize(category_series(monthly_panel(tables.sell_in(spark, data_dir)),
                                         tables.products(spark, data_dir)))
    # One window partition per month, holding one row per category.
    month_total = F.sum("tn").over(Window.partitionBy("periodo"))
    shares = series.select("cat3", "periodo", F.try_divide(F.col("tn") * 100.0, month_total).alias("share"))
    x = epoch_days("periodo")
    slope = shares.groupBy(F.col("cat3").alias("_cat")).agg(F.regr_slope("share", x).alias("share_slope"))
    return shares.join(slope, F.col("cat3").eqNullSafe(F.col("_cat"))).select(
        "cat3", "periodo", "share", "share_slope")


def forecast_bias_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error (forecast minus actual) and mean absolute error of the
    backtested naive models, by the product's life-cycle status."""
    targets = tables.targets(spark, data_dir)
    all_panel = materialize(monthly_panel(tables.sell_in(spark, data_dir)))
    panel = restrict_to_targets(all_panel, targets)
    bt = selection.backtest_naive(panel, CUTOFFS).where(F.col("forecast").isNotNull())
    status = explore.activity_span(all_panel).select("product_id", "status")
    err = F.col("forecast") - F.col("actual")
    return bt.join(status, "product_id").groupBy("model", "status").agg(
        F.count("*").alias("n_scored"), F.avg(err).alias("mean_error"), F.avg(F.abs(err)).alias("mean_abs_error"))


# ---------------------------------------------------------------- DuckDB statements

JOIN_TARGETS_SQL_QUERY_SQL = JOIN_TARGETS_INNER_SQL

FORECAST_COVERAGE_SQL = f"""
WITH p AS ({TARGET_PANEL_SQL}),
f AS (SELECT product_id,
             max(CASE WHEN periodo = 201912 THEN tn END) AS naive_last,
             avg(tn) AS naive_mean,
             coalesce(max(CASE WHEN periodo = 201902 THEN tn END), avg(tn)) AS naive_seasonal
      FROM p WHERE periodo BETWEEN 201901 AND 201912 GROUP BY product_id),
t AS (SELECT DISTINCT product_id FROM targets),
g AS (SELECT t.product_id, f.naive_last, f.naive_mean, f.naive_seasonal FROM t LEFT JOIN f ON t.product_id = f.product_id)
SELECT 'naive_last' AS model, count(*) AS n_targets, count(naive_last) AS n_forecast,
       count(*) - count(naive_last) AS n_missing FROM g
UNION ALL SELECT 'naive_mean', count(*), count(naive_mean), count(*) - count(naive_mean) FROM g
UNION ALL SELECT 'naive_seasonal', count(*), count(naive_seasonal), count(*) - count(naive_seasonal) FROM g
"""

CUSTOMER_PRODUCT_SEASONAL_NAIVE_SQL = f"""
SELECT customer_id, product_id, coalesce(max(CASE WHEN periodo = 201902 THEN tn END), avg(tn)) AS tn
FROM ({CURRENT_TONNES_SQL}) WHERE periodo BETWEEN 201901 AND 201912 GROUP BY 1, 2
"""

CATEGORY_SHARE_TREND_SQL = f"""
WITH cs AS ({CATEGORY_MONTHLY_SERIES_SQL}),
s AS (SELECT cat3, periodo, tn * 100.0 / sum(tn) OVER (PARTITION BY periodo) AS share,
             CAST(date_diff('day', DATE '1970-01-01', make_date(periodo // 100, periodo % 100, 1)) AS DOUBLE) AS x
      FROM cs),
k AS (SELECT cat3, regr_slope(share, x) AS share_slope FROM s GROUP BY cat3)
SELECT s.cat3, s.periodo, s.share, k.share_slope FROM s JOIN k ON s.cat3 IS NOT DISTINCT FROM k.cat3
"""

FORECAST_BIAS_BY_SEGMENT_SQL = f"""
WITH b AS ({BACKTEST_NAIVE_SQL}), s AS ({PRODUCT_ACTIVITY_SPAN_SQL})
SELECT b.model, s.status, count(*) AS n_scored, avg(b.forecast - b.actual) AS mean_error,
       avg(abs(b.forecast - b.actual)) AS mean_abs_error
FROM b JOIN s ON b.product_id = s.product_id WHERE b.forecast IS NOT NULL GROUP BY b.model, s.status
"""
