"""Exploration jobs over a data folder: totals, shares, Pareto tables,
distinct counts, trends, series, seasonality, life cycles and data quality.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The DuckDB
statements at the bottom state the same results and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.operators import explore, ranking
from sellcast.operators.current import CURRENT_TONNES_SQL, current_tonnes
from sellcast.operators.panel import (
    CATEGORY_MONTHLY_SERIES_SQL, CUSTOMER_MONTHLY_SERIES_SQL, JOIN_TARGETS_INNER_SQL, MONTHLY_PANEL_SQL,
    PRODUCT_CATEGORIES_SQL, REGULARIZE_PANEL_SQL, TARGET_PANEL_SQL, basket_series as _basket,
    category_series, customer_series, join_targets_inner as _join_inner, monthly_panel,
    regularize_panel as _regularize, target_panel,
)
from sellcast.session import materialize
from sellcast.sources import tables

PARETO_TOP_K = 20
PARETO_BOTTOM_K = 300


def _current(spark, data_dir):
    return current_tonnes(tables.sell_in(spark, data_dir))


def _panel(spark, data_dir):
    return monthly_panel(tables.sell_in(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tonnes per month."""
    return explore.period_totals(_current(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tonnes per year, exact and rounded."""
    return explore.yearly_totals(_current(spark, data_dir))


def customer_market_share(spark: SparkSession, data_dir: str, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Each customer's percentage of tonnes in ``[lo, hi]``."""
    return explore.shares_by(_current(spark, data_dir), "customer_id", lo, hi)


def product_market_share(spark: SparkSession, data_dir: str, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Each product's percentage of tonnes in ``[lo, hi]``."""
    return explore.shares_by(_current(spark, data_dir), "product_id", lo, hi)


def customer_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers ranked by 2019 tonnes with the running share from the top."""
    shares = customer_market_share(spark, data_dir)
    return ranking.ranked_shares(shares, "customer_id").drop("_share_before")


def pareto_top_customers(spark: SparkSession, data_dir: str, k: int = PARETO_TOP_K) -> DataFrame:
    """The ``k`` largest customers with rank, share and running share."""
    return ranking.top_shares(customer_market_share(spark, data_dir), "customer_id", k)


def pareto_bottom_customers(spark: SparkSession, data_dir: str, k: int = PARETO_BOTTOM_K) -> DataFrame:
    """The ``k`` smallest customers; the running share counts from the top."""
    return ranking.bottom_shares(customer_market_share(spark, data_dir), "customer_id", k)


def product_pareto(spark: SparkSession, data_dir: str, cut: float = 80.0) -> DataFrame:
    """Products ranked by 2019 tonnes, flagging those that make the first 80%."""
    shares = product_market_share(spark, data_dir)
    ranked = ranking.ranked_shares(shares, "product_id")
    return ranked.select("product_id", "tn", "share", "rank", "cum_share",
                         (F.col("_share_before") < cut).alias("in_top80"))


def customers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and products per month."""
    return explore.distinct_counts_per_period(_current(spark, data_dir))


def customers_in_range(spark: SparkSession, data_dir: str, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Exact distinct customers and products buying in ``[lo, hi]``."""
    return explore.distinct_counts_in_range(_current(spark, data_dir), lo, hi)


def approx_customers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++, 1% rsd)."""
    return explore.approx_customers_per_period(_current(spark, data_dir))


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of row tonnes per product."""
    return explore.approx_order_size_quantiles(_current(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of monthly totals against time."""
    totals = explore.period_totals(_current(spark, data_dir)).select("periodo", "tn")
    return explore.sales_trend(totals)


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of monthly tonnes against time, per product."""
    return explore.product_trends(_panel(spark, data_dir))


def customer_monthly_series(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Tonnes per customer and month (all customers unless ``ids`` is given)."""
    return customer_series(tables.sell_in(spark, data_dir), ids)


def category_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes per normalised category and month."""
    return category_series(_panel(spark, data_dir), tables.products(spark, data_dir))


def basket_series(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """One summed monthly series for a set of products; by default the
    products of the target list (repeats count once, unsold ids add nothing)."""
    panel = _panel(spark, data_dir)
    if ids is not None:
        return _basket(panel, ids)
    rows = panel.join(tables.targets(spark, data_dir).select("product_id"), "product_id", "left_semi")
    return rows.groupBy("periodo").agg(F.sum("tn").alias("tn"), F.count("*").alias("n_products"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index of each calendar month per category, with the peak month."""
    return explore.seasonal_profile(category_monthly_series(spark, data_dir))


def launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by months since launch for products launched after the first month."""
    return explore.launch_curve(_panel(spark, data_dir))


def cannibalization(spark: SparkSession, data_dir: str, span: int = 3) -> DataFrame:
    """Older same-category sales before and after each launch."""
    return explore.cannibalization(_panel(spark, data_dir), tables.products(spark, data_dir), span)


def discontinued_products(spark: SparkSession, data_dir: str, band: int = 3) -> DataFrame:
    """Products idle in the last three months, with nearby same-category launches."""
    return explore.discontinued_products(_panel(spark, data_dir), tables.products(spark, data_dir), band=band)


def product_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, gaps, total and life-cycle status per product."""
    return explore.activity_span(_panel(spark, data_dir))


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable text label per product."""
    return explore.product_labels(tables.products(spark, data_dir))


def period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delivered month as a date and a naive timestamp."""
    return explore.period_dates(tables.sell_in(spark, data_dir))


def regularize_panel(spark: SparkSession, data_dir: str, fill=None) -> DataFrame:
    """Each product series on a complete monthly grid, first to last month."""
    return _regularize(_panel(spark, data_dir), fill)


def join_targets_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel inner-joined with the target list (repeated ids repeat rows)."""
    return _join_inner(_panel(spark, data_dir), tables.targets(spark, data_dir))


def target_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts around the restriction of the panel to the targets."""
    return explore.target_join_counts(_panel(spark, data_dir), tables.targets(spark, data_dir))


def sell_in_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data rule of the delivered sell-in."""
    return explore.quality_report(tables.sell_in(spark, data_dir), tables.products(spark, data_dir))


def customer_product_naive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2020 forecast per customer-product series: its 2019 mean."""
    return explore.customer_product_mean(_current(spark, data_dir))


def seasonal_naive_multistep(spark: SparkSession, data_dir: str, h: int = 2) -> DataFrame:
    """Per product and step after its last month, the value one season earlier."""
    return explore.seasonal_naive_multistep(materialize(_panel(spark, data_dir)), h)


def random_walk_drift(spark: SparkSession, data_dir: str, h: int = 2) -> DataFrame:
    """Random walk with drift per target, clamped at zero, for each step."""
    return explore.random_walk_drift(
        target_panel(tables.sell_in(spark, data_dir), tables.targets(spark, data_dir)), h)


# ---------------------------------------------------------------- DuckDB statements

def _idx(c: str) -> str:
    return f"({c} // 100 * 12 + {c} % 100 - 1)"


def _per(i: str) -> str:
    return f"CAST(({i}) // 12 * 100 + ({i}) % 12 + 1 AS INTEGER)"


CUR = CURRENT_TONNES_SQL
PANEL = MONTHLY_PANEL_SQL

PERIOD_TOTALS_SQL = f"""
SELECT periodo, make_date(periodo // 100, periodo % 100, 1) AS month_start, sum(tn) AS tn
FROM ({CUR}) GROUP BY periodo
"""

YEARLY_TOTALS_SQL = f"""
SELECT CAST(periodo // 100 AS INTEGER) AS year, CAST(round(sum(tn)) AS BIGINT) AS tn, sum(tn) AS tn_exact
FROM ({CUR}) GROUP BY 1
"""


def _share_sql(key: str) -> str:
    rng = "periodo BETWEEN 201901 AND 201912"
    return (f"SELECT {key}, sum(tn) AS tn, sum(tn) * 100.0 / (SELECT sum(tn) FROM ({CUR}) WHERE {rng}) AS share "
            f"FROM ({CUR}) WHERE {rng} GROUP BY {key}")


CUSTOMER_MARKET_SHARE_SQL = _share_sql("customer_id")
PRODUCT_MARKET_SHARE_SQL = _share_sql("product_id")

CUSTOMER_CUMULATIVE_SHARE_SQL = f"""
SELECT customer_id, tn, share,
       CAST(row_number() OVER (ORDER BY tn DESC, customer_id) AS INTEGER) AS rank,
       sum(share) OVER (ORDER BY tn DESC) AS cum_share
FROM ({CUSTOMER_MARKET_SHARE_SQL})
"""

PARETO_TOP_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_CUMULATIVE_SHARE_SQL}) WHERE rank <= {PARETO_TOP_K}"

PARETO_BOTTOM_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_CUMULATIVE_SHARE_SQL})
WHERE rank > (SELECT count(*) FROM ({CUSTOMER_MARKET_SHARE_SQL})) - {PARETO_BOTTOM_K}
"""

PRODUCT_PARETO_SQL = f"""
SELECT product_id, tn, share,
       CAST(row_number() OVER (ORDER BY tn DESC, product_id) AS INTEGER) AS rank,
       sum(share) OVER (ORDER BY tn DESC) AS cum_share,
       coalesce(sum(share) OVER (ORDER BY tn DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 80
         AS in_top80
FROM ({PRODUCT_MARKET_SHARE_SQL})
"""

CUSTOMERS_PER_PERIOD_SQL = f"""
SELECT periodo, count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products
FROM ({CUR}) GROUP BY periodo
"""

CUSTOMERS_IN_RANGE_SQL = f"""
SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products
FROM ({CUR}) WHERE periodo BETWEEN 201901 AND 201912
"""

_X = "CAST(date_diff('day', DATE '1970-01-01', make_date(periodo // 100, periodo % 100, 1)) AS DOUBLE)"

SALES_TREND_SQL = f"""
WITH t AS (SELECT periodo, sum(tn) AS tn FROM ({CUR}) GROUP BY periodo),
x AS (SELECT periodo, tn, {_X} AS x FROM t),
f AS (SELECT regr_slope(tn, x) AS slope, regr_intercept(tn, x) AS intercept,
             CASE WHEN var_pop(tn) > 0 THEN power(corr(x, tn), 2) END AS r2 FROM x)
SELECT periodo, tn, intercept + slope * x AS fitted, slope, intercept, r2 FROM x, f
"""

PRODUCT_TRENDS_SQL = f"""
WITH x AS (SELECT product_id, tn, {_X} AS x FROM ({PANEL}))
SELECT product_id, count(*) AS n_months, regr_slope(tn, x) AS slope, regr_intercept(tn, x) AS intercept,
       CASE WHEN var_pop(tn) > 0 THEN power(corr(x, tn), 2) END AS r2
FROM x GROUP BY product_id HAVING count(*) >= 2
"""

CATEGORY_SERIES_SQL = CATEGORY_MONTHLY_SERIES_SQL

BASKET_SERIES_SQL = f"""
SELECT periodo, sum(tn) AS tn, count(*) AS n_products FROM ({PANEL})
WHERE product_id IN (SELECT product_id FROM targets) GROUP BY periodo
"""

SEASONAL_PROFILE_SQL = f"""
WITH cs AS ({CATEGORY_MONTHLY_SERIES_SQL}),
bm AS (SELECT cat3, CAST(periodo % 100 AS INTEGER) AS month, avg(tn) AS month_mean FROM cs GROUP BY 1, 2),
ov AS (SELECT cat3, avg(tn) AS overall_mean FROM cs GROUP BY 1),
pr AS (SELECT bm.cat3, month, month_mean, overall_mean,
              CASE WHEN overall_mean = 0 THEN NULL ELSE month_mean / overall_mean END AS season_index
       FROM bm JOIN ov ON bm.cat3 IS NOT DISTINCT FROM ov.cat3)
SELECT *, first_value(month) OVER (PARTITION BY cat3 ORDER BY season_index DESC NULLS LAST, month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS peak_month
FROM pr
"""

LAUNCH_CURVE_SQL = f"""
WITH p AS ({PANEL}), f AS (SELECT product_id, min(periodo) AS first_periodo FROM p GROUP BY 1)
SELECT p.product_id, p.periodo, f.first_periodo,
       CAST({_idx('p.periodo')} - {_idx('f.first_periodo')} AS INTEGER) AS age, p.tn
FROM p JOIN f ON p.product_id = f.product_id WHERE f.first_periodo > 201701
"""

_SPANS = f"""
SELECT p.product_id, c.cat3, min(p.periodo) AS first_periodo, max(p.periodo) AS last_periodo
FROM ({PANEL}) p LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON p.product_id = c.product_id
GROUP BY p.product_id, c.cat3
"""

CANNIBALIZATION_SQL = f"""
WITH p AS ({PANEL}), s AS ({_SPANS}),
l AS (SELECT * FROM s WHERE first_periodo > 201701 AND cat3 IS NOT NULL),
r AS (
  SELECT l.product_id, l.cat3, l.first_periodo,
    (SELECT count(*) FROM s o WHERE o.cat3 = l.cat3 AND o.first_periodo < l.first_periodo) AS n_older,
    coalesce((SELECT sum(p.tn) FROM p JOIN s o ON p.product_id = o.product_id
              WHERE o.cat3 = l.cat3 AND o.first_periodo < l.first_periodo
                AND {_idx('p.periodo')} BETWEEN {_idx('l.first_periodo')} - 3 AND {_idx('l.first_periodo')} - 1), 0.0)
      AS before_tn,
    coalesce((SELECT sum(p.tn) FROM p JOIN s o ON p.product_id = o.product_id
              WHERE o.cat3 = l.cat3 AND o.first_periodo < l.first_periodo
                AND {_idx('p.periodo')} BETWEEN {_idx('l.first_periodo')} AND {_idx('l.first_periodo')} + 2), 0.0)
      AS after_tn
  FROM l)
SELECT product_id, cat3, first_periodo, CAST(n_older AS BIGINT) AS n_older, before_tn, after_tn,
       after_tn - before_tn AS change, CASE WHEN before_tn = 0 THEN NULL ELSE after_tn / before_tn END AS ratio
FROM r
"""

DISCONTINUED_PRODUCTS_SQL = f"""
WITH s AS ({_SPANS}),
d AS (SELECT product_id, last_periodo, cat3 FROM s WHERE last_periodo < 201910),
r AS (SELECT product_id AS replacement_id, cat3, first_periodo FROM s WHERE first_periodo > 201701 AND cat3 IS NOT NULL)
SELECT d.product_id, d.last_periodo, d.cat3, r.replacement_id, r.first_periodo AS replacement_first_periodo
FROM d LEFT JOIN r ON d.cat3 = r.cat3 AND abs({_idx('r.first_periodo')} - {_idx('d.last_periodo')}) <= 3
"""

PRODUCT_ACTIVITY_SPAN_SQL = f"""
SELECT product_id, min(periodo) AS first_periodo, max(periodo) AS last_periodo, count(*) AS n_months,
       CAST({_idx('max(periodo)')} - {_idx('min(periodo)')} + 1 - count(*) AS BIGINT) AS n_gaps,
       sum(tn) AS total_tn,
       CASE WHEN min(periodo) > 201701 AND max(periodo) < 201910 THEN 'new_discontinued'
            WHEN min(periodo) > 201701 THEN 'new' WHEN max(periodo) < 201910 THEN 'discontinued'
            ELSE 'continuing' END AS status
FROM ({PANEL}) GROUP BY product_id
"""

PRODUCT_LABELS_SQL = """
SELECT product_id, max(concat_ws(', ', CAST(product_id AS VARCHAR), cat1, cat2, cat3, brand,
                                 CAST(sku_size AS VARCHAR), descripcion)) AS label
FROM products GROUP BY product_id
"""

PERIOD_DATES_SQL = """
SELECT periodo, month_start, CAST(month_start AS TIMESTAMP) AS month_ts FROM (
  SELECT periodo, CASE WHEN periodo BETWEEN 100000 AND 999999 AND periodo % 100 BETWEEN 1 AND 12
                       THEN make_date(periodo // 100, periodo % 100, 1) END AS month_start
  FROM (SELECT DISTINCT periodo FROM sell_in))
"""

REGULARIZE_SQL = REGULARIZE_PANEL_SQL
JOIN_TARGETS_SQL = JOIN_TARGETS_INNER_SQL
CUSTOMER_SERIES_SQL = CUSTOMER_MONTHLY_SERIES_SQL

TARGET_JOIN_COUNTS_SQL = f"""
WITH p AS ({PANEL})
SELECT CAST((SELECT count(*) FROM p) AS BIGINT) AS panel_rows,
       CAST((SELECT count(*) FROM p JOIN targets t ON p.product_id = t.product_id) AS BIGINT) AS inner_rows,
       CAST((SELECT count(*) FROM p WHERE product_id IN (SELECT product_id FROM targets)) AS BIGINT) AS semi_rows,
       CAST((SELECT count(DISTINCT product_id) FROM targets) AS BIGINT) AS target_ids,
       CAST((SELECT count(*) FROM (SELECT product_id FROM targets GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
         AS duplicate_target_ids,
       CAST((SELECT count(DISTINCT product_id) FROM targets
             WHERE product_id NOT IN (SELECT product_id FROM p)) AS BIGINT) AS targets_without_sales
"""

_VALID = "coalesce(periodo BETWEEN 201701 AND 201912 AND periodo % 100 BETWEEN 1 AND 12, false)"
_NEXT = "(periodo // 100 * 12 + periodo % 100)"

SELL_IN_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT 'invalid_periodo' AS rule, count(*) FILTER (WHERE NOT {_VALID}) AS n FROM sell_in
  UNION ALL SELECT 'null_tn', count(*) FILTER (WHERE tn IS NULL) FROM sell_in
  UNION ALL SELECT 'negative_tn', count(*) FILTER (WHERE tn < 0) FROM sell_in
  UNION ALL SELECT 'zero_tn', count(*) FILTER (WHERE tn = 0) FROM sell_in
  UNION ALL SELECT 'null_request', count(*) FILTER (WHERE cust_request_qty IS NULL OR cust_request_tn IS NULL) FROM sell_in
  UNION ALL SELECT 'unknown_product', count(*) FROM sell_in WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM sell_in
      GROUP BY periodo, customer_id, product_id, plan_precios_cuidados, cust_request_qty, cust_request_tn, tn, loaded_at)
  UNION ALL SELECT 'restated_key', count(*) FROM (
      SELECT periodo, customer_id, product_id FROM (SELECT DISTINCT * FROM sell_in)
      GROUP BY 1, 2, 3 HAVING count(*) >= 2)
  UNION ALL SELECT 'late_delivery', count(*) FILTER (WHERE {_VALID} AND loaded_at >
      make_timestamptz(CAST({_NEXT} // 12 AS BIGINT), CAST({_NEXT} % 12 + 1 AS BIGINT), 1, 0, 0, 0.0, 'UTC')
      + INTERVAL 45 DAY) FROM sell_in
)
SELECT rule, CAST(n AS BIGINT) AS n_rows, CAST(n AS DOUBLE) / (SELECT count(*) FROM sell_in) AS share FROM r
"""

CUSTOMER_PRODUCT_NAIVE_MEAN_SQL = f"""
SELECT customer_id, product_id, avg(tn) AS tn FROM ({CUR})
WHERE periodo BETWEEN 201901 AND 201912 GROUP BY 1, 2
"""

SEASONAL_NAIVE_MULTISTEP_SQL = f"""
WITH p AS ({PANEL}), l AS (SELECT product_id, max(periodo) AS t FROM p GROUP BY 1),
st AS (SELECT product_id, CAST(s AS INTEGER) AS step, {_idx('t')} + s AS m FROM l, range(1, 3) r(s))
SELECT st.product_id, st.step, {_per('st.m')} AS periodo, p.tn
FROM st LEFT JOIN p ON p.product_id = st.product_id AND p.periodo = {_per('st.m - 12')}
"""

RANDOM_WALK_DRIFT_SQL = f"""
WITH a AS (SELECT product_id, arg_min(tn, periodo) AS y1, arg_max(tn, periodo) AS yn, count(*) AS n
           FROM ({TARGET_PANEL_SQL}) GROUP BY 1),
s AS (SELECT product_id, CAST(s AS INTEGER) AS step,
             yn + s * (CASE WHEN n > 1 THEN (yn - y1) / (n - 1) ELSE 0 END) AS raw
      FROM a, range(1, 3) r(s))
SELECT product_id, step, raw, CASE WHEN raw >= 0 THEN raw ELSE 0 END AS tn FROM s
"""
