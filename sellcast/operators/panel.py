"""Product-month panels and monthly series.

A *panel* is long-form: one row per ``(product_id, periodo)`` with the summed
``tn``.  A month without sales has no row; :func:`regularize_panel` fills the
grid when a model needs one.

All panel builders start from :func:`sellcast.operators.current.current_tonnes`
and sum with a hash aggregate, which Spark runs as a map-side partial sum, a
shuffle of product-month partials and a final sum.  Restricting to target
products happens after aggregation, on the small panel, with a semi join
(Catalyst broadcasts the target list when its size estimate is small and
falls back to a sort-merge join otherwise), so a target listed twice never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sellcast.functions.columns import normalize_category
from sellcast.functions.periods import index_to_period, period_index, period_to_date
from sellcast.operators.current import CURRENT_TONNES_SQL, current_tonnes


def monthly_panel(sell_in: DataFrame, keys=("product_id",)) -> DataFrame:
    """Sum current tonnes per ``keys`` and month; NULL tonnes are ignored."""
    keys = list(keys)
    cur = current_tonnes(sell_in)
    return cur.groupBy(*keys, "periodo").agg(F.sum("tn").alias("tn")).select(*keys, "periodo", "tn")


def distinct_ids(ids: DataFrame, key: str = "product_id") -> DataFrame:
    """The distinct non-NULL ids of a list such as the targets."""
    return ids.select(key).where(F.col(key).isNotNull()).distinct()


def restrict_to_targets(panel: DataFrame, targets: DataFrame, key: str = "product_id") -> DataFrame:
    """Keep panel rows whose key is listed; a repeated id counts once."""
    return panel.join(targets.select(key), key, "left_semi")


def join_targets_inner(panel: DataFrame, targets: DataFrame, key: str = "product_id") -> DataFrame:
    """Inner join with the target list: an id listed ``k`` times gives ``k``
    copies of each of its panel rows.  Kept for parity with row-count checks;
    jobs use :func:`restrict_to_targets`."""
    return panel.join(targets.select(key), key, "inner").select(*panel.columns)


def target_panel(sell_in: DataFrame, targets: DataFrame) -> DataFrame:
    """The monthly product panel restricted to the target products."""
    return restrict_to_targets(monthly_panel(sell_in), targets)


def customer_series(sell_in: DataFrame, ids=None) -> DataFrame:
    """Tonnes per customer and month, with the number of distinct products."""
    cur = current_tonnes(sell_in)
    if ids is not None:
        cur = cur.where(F.col("customer_id").isin(list(ids)))
    # product_id is part of the current key, so rows per (customer, month)
    # are distinct products and a plain count replaces count(distinct).
    return cur.groupBy("customer_id", "periodo").agg(
        F.sum("tn").alias("tn"), F.count("*").alias("n_products"))


def basket_series(panel: DataFrame, ids) -> DataFrame:
    """One summed monthly series for a set of products (repeats count once)."""
    ids = sorted({int(i) for i in ids})
    rows = panel.where(F.col("product_id").isin(ids))
    return rows.groupBy("periodo").agg(F.sum("tn").alias("tn"), F.count("*").alias("n_products"))


def product_categories(products: DataFrame) -> DataFrame:
    """``(product_id, cat3)`` with the category normalised, one row per product.

    Repeated catalogue rows are identical, so any row of a product will do."""
    return products.groupBy("product_id").agg(F.max(normalize_category("cat3")).alias("cat3"))


def category_series(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Tonnes per normalised category and month; unknown products and NULL
    categories fall in the NULL category."""
    cats = product_categories(products)
    rows = panel.join(cats, "product_id", "left")
    return rows.groupBy("cat3", "periodo").agg(
        F.sum("tn").alias("tn"), F.count("*").alias("n_products"))


def regularize_panel(panel: DataFrame, fill=None, keys=("product_id",)) -> DataFrame:
    """Put every series on a complete monthly grid from its first to its last
    month; gap months get ``fill`` (NULL by default).

    Each row is expanded to itself plus the gap months up to the next row of
    its series, found with ``lead`` over a per-series window, so no join with
    a calendar is needed.  A series has one row per month, so window
    partitions are bounded by the length of the history."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("periodo")
    idx = period_index("periodo")
    nxt = F.lead(idx).over(w)
    expanded = panel.select(
        *keys, "periodo", "tn", idx.alias("_i"),
        F.coalesce(nxt - 1, idx).alias("_last"),
    ).select(*keys, "tn", "_i", F.explode(F.sequence("_i", "_last")).alias("_m"))
    fill_col = F.lit(fill).cast("double")
    return expanded.select(
        *keys,
        index_to_period("_m").alias("periodo"),
        period_to_date(index_to_period("_m")).alias("month_start"),
        F.when(F.col("_m") == F.col("_i"), F.col("tn")).otherwise(fill_col).alias("tn"),
    )


#: Monthly product panel in DuckDB.
MONTHLY_PANEL_SQL = f"""
SELECT product_id, periodo, sum(tn) AS tn
FROM ({CURRENT_TONNES_SQL}) GROUP BY product_id, periodo
"""

#: Target panel in DuckDB.
TARGET_PANEL_SQL = f"""
SELECT * FROM ({MONTHLY_PANEL_SQL}) p
WHERE product_id IN (SELECT product_id FROM targets)
"""

JOIN_TARGETS_INNER_SQL = f"""
SELECT p.product_id, p.periodo, p.tn FROM ({MONTHLY_PANEL_SQL}) p JOIN targets t ON p.product_id = t.product_id
"""

CUSTOMER_MONTHLY_SERIES_SQL = f"""
SELECT customer_id, periodo, sum(tn) AS tn, count(DISTINCT product_id) AS n_products
FROM ({CURRENT_TONNES_SQL}) GROUP BY customer_id, periodo
"""

#: Normalised category per product in DuckDB.
PRODUCT_CATEGORIES_SQL = r"""
SELECT product_id,
       max(lower(regexp_replace(regexp_replace(cat3, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS cat3
FROM products GROUP BY product_id
"""

CATEGORY_MONTHLY_SERIES_SQL = f"""
SELECT c.cat3, p.periodo, sum(p.tn) AS tn, count(DISTINCT p.product_id) AS n_products
FROM ({MONTHLY_PANEL_SQL}) p LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON p.product_id = c.product_id
GROUP BY c.cat3, p.periodo
"""

REGULARIZE_PANEL_SQL = f"""
WITH p AS ({MONTHLY_PANEL_SQL}),
span AS (SELECT product_id, min(periodo // 100 * 12 + periodo % 100 - 1) AS lo,
                max(periodo // 100 * 12 + periodo % 100 - 1) AS hi FROM p GROUP BY product_id),
grid AS (SELECT product_id, unnest(range(lo, hi + 1)) AS m FROM span)
SELECT g.product_id, CAST(g.m // 12 * 100 + g.m % 12 + 1 AS INTEGER) AS periodo,
       make_date(CAST(g.m // 12 AS INTEGER), CAST(g.m % 12 + 1 AS INTEGER), 1) AS month_start,
       p.tn
FROM grid g LEFT JOIN p ON p.product_id = g.product_id
  AND p.periodo = CAST(g.m // 12 * 100 + g.m % 12 + 1 AS INTEGER)
"""
