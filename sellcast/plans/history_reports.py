"""Reports on how sales, customers, launches and deliveries develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.functions.columns import normalize_category
from sellcast.functions.periods import LAST_PERIOD, index_to_period, month_end_instant, period_index
from sellcast.operators.current import CURRENT_TONNES_SQL, KEYS, current_tonnes, valid_rows
from sellcast.operators.panel import MONTHLY_PANEL_SQL, PRODUCT_CATEGORIES_SQL, distinct_ids, monthly_panel, product_categories
from sellcast.session import materialize
from sellcast.sources import tables

#: Levels of the product hierarchy, each splitting the groups of the one before.
HIERARCHY = ("cat1", "cat2", "cat3", "brand")

#: Totals this small or smaller cannot be divided by.
LEAST_TOTAL = 1e-9

#: Days after the end of a month at which its total is looked at.
KNOWN_AFTER = (15, 90, 180, 365)

#: Deliveries that one task merges; bounds its memory.
ROWS_TOGETHER = 250_000


def _ratio(part, whole):
    return F.when(F.col(whole) > LEAST_TOTAL, F.col(part) / F.col(whole))


def sales_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly tonnes of the company, of each category level and of each brand in
    it, with the share of the group above and the growth on the year before.

    Sales are summed per product and year first; everything else runs on those few rows."""
    names = tables.products(spark, data_dir).groupBy("product_id").agg(*[F.max(normalize_category(c)).alias(c) for c in HIERARCHY])
    yearly = current_tonnes(tables.sell_in(spark, data_dir)) \
        .groupBy("product_id", F.floor(F.col("periodo") / 100).cast("int").alias("year")) \
        .agg(F.sum("tn").alias("tn")).join(names, "product_id", "left")

    def down_to(depth):
        return [(F.col(c) if i < depth else F.lit(None).cast("string")).alias(c) for i, c in enumerate(HIERARCHY)]

    # A null may be a group's own value or stand below its level, so groups also carry their depth.
    groups = F.array(*[F.struct(F.lit(d).alias("depth"), *down_to(d)) for d in range(len(HIERARCHY) + 1)])
    sums = materialize(yearly.select("year", "tn", F.explode(groups).alias("group")).groupBy("group", "year")
                       .agg(F.count("*").alias("n_products"), F.sum("tn").alias("tn")))
    depth = F.col("group.depth")
    above = F.struct((depth - 1).alias("depth"), *[F.when(depth > i + 1, F.col(f"group.{c}")).alias(c) for i, c in enumerate(HIERARCHY)])
    found = (sums.withColumn("above", above)
             .join(sums.select(F.col("group").alias("above"), "year", F.col("tn").alias("whole")), ["above", "year"], "left")
             .join(sums.select("group", (F.col("year") + 1).alias("year"), F.col("tn").alias("earlier")), ["group", "year"], "left"))
    return found.select(F.get(F.array(*map(F.lit, ("total", *HIERARCHY))), depth).alias("level"), *[f"group.{c}" for c in HIERARCHY],
                        "year", "n_products", "tn", F.when(depth == 0, 100.0).otherwise(100 * _ratio("tn", "whole")).alias("share"),
                        (100 * (_ratio("tn", "earlier") - 1)).alias("growth"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again, and
    how much, in each month since."""
    bought = current_tonnes(tables.sell_in(spark, data_dir)).where("tn > 0").groupBy("customer_id", "periodo").agg(F.sum("tn").alias("tn"))
    cohorts = bought.groupBy("customer_id").agg(F.min("periodo").alias("cohort"), F.collect_list(F.struct("periodo", "tn")).alias("months"))
    active = materialize(cohorts.select("cohort", F.inline("months")).groupBy("cohort", "periodo")
                         .agg(F.count("*").alias("n_active"), F.sum("tn").alias("tn")))  # one row per pair of months
    since, last = period_index("cohort"), period_index(F.lit(LAST_PERIOD))
    grid = active.where("cohort = periodo").select("cohort", F.col("n_active").alias("n_customers"),
                                                   F.posexplode(F.sequence(since, last)).alias("age", "m")) \
        .withColumn("periodo", index_to_period("m"))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort", "periodo"], "left").select(
        "cohort", "periodo", "age", "n_customers", n_active.alias("n_active"), (n_active / F.col("n_customers")).alias("retention"),
        F.coalesce("tn", F.lit(0.0)).alias("tn"))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's final total was known 15 to 365 days after its end.

    Every key is merged once: the version that held at each of these times is the
    latest one loaded before it.  All versions of a key meet in one task, and the
    number of tasks follows the number of deliveries."""
    sell_in = tables.sell_in(spark, data_dir)
    tasks = sell_in.count() // ROWS_TOGETHER + 1
    rows = valid_rows(sell_in).select(*KEYS, "loaded_at", "tn").repartition(tasks, *KEYS) \
        .groupBy(*KEYS, "loaded_at").agg(F.max("tn").alias("tn"))
    end = month_end_instant("periodo")
    known = [F.max_by("tn", F.when(F.col("loaded_at") < end + F.expr(f"INTERVAL {d} DAYS"), F.col("loaded_at"))).alias(f"known_{d}")
             for d in KNOWN_AFTER]
    sums = rows.groupBy(*KEYS).agg(F.max_by("tn", "loaded_at").alias("final"), *known).groupBy("periodo").agg(
        F.sum("final").alias("tn_final"), *[F.coalesce(F.sum(f"known_{d}"), F.lit(0.0)).alias(f"known_{d}") for d in KNOWN_AFTER])
    times = F.array(*[F.struct(F.lit(d).alias("days"), F.col(f"known_{d}").alias("tn_known")) for d in KNOWN_AFTER])
    return sums.where("tn_final is not null").select("periodo", "tn_final", F.inline(times)).select(
        "periodo", "days", "tn_known", "tn_final", _ratio("tn_known", "tn_final").alias("known_share"))


def new_product_forecast(spark: SparkSession, data_dir: str, h: int = 2) -> DataFrame:
    """February 2020 for targets launched after January 2019: December's tonnes,
    moved on as earlier launches of the category moved on at the same age.

    Launches of the first month of the data may be older products, so they are no models."""
    m, last = period_index("periodo"), period_index(F.lit(LAST_PERIOD))
    panel = materialize(monthly_panel(tables.sell_in(spark, data_dir)))
    lives = panel.groupBy("product_id").agg(  # a row per month of the history
        F.min("periodo").alias("first"), F.map_from_entries(F.collect_list(F.struct(m.alias("m"), "tn"))).alias("at")) \
        .join(product_categories(tables.products(spark, data_dir)), "product_id", "left") \
        .withColumn("launch", period_index("first")).withColumn("age", last - F.col("launch"))

    def sold(age):
        return F.coalesce(F.element_at("at", F.col("launch") + age), F.lit(0.0))

    models = lives.where((F.col("first") > 201701) & (F.col("age") >= h)).select(
        "at", "launch", F.col("cat3").alias("model_cat"), F.explode(F.sequence(F.lit(0), F.col("age") - h)).alias("model_age"))
    courses = models.groupBy("model_cat", "model_age").agg(
        F.count("*").alias("n"), F.sum(sold(F.col("model_age"))).alias("now"), F.sum(sold(F.col("model_age") + h)).alias("later"))
    young = lives.where("first > 201901").join(distinct_ids(tables.targets(spark, data_dir)), "product_id", "left_semi") \
        .select("product_id", "cat3", "age", sold(F.col("age")).alias("base_tn"))
    factor = F.when((F.col("now") > LEAST_TOTAL) & (F.col("later") > LEAST_TOTAL), F.col("later") / F.col("now")).otherwise(1.0)
    return young.join(courses, F.col("cat3").eqNullSafe(F.col("model_cat")) & (F.col("age") == F.col("model_age")), "left").select(
        "product_id", "cat3", "age", "base_tn", F.coalesce("n", F.lit(0)).alias("n_models"), factor.alias("factor"),
        (F.col("base_tn") * factor).alias("tn"))


_NAME = r"max(lower(regexp_replace(regexp_replace({0}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS {0}"

SALES_BY_HIERARCHY_SQL = f"""
WITH p AS (SELECT product_id, {", ".join(_NAME.format(c) for c in HIERARCHY)} FROM products GROUP BY product_id),
y AS (SELECT s.product_id, s.periodo // 100 AS year, sum(s.tn) AS tn FROM ({CURRENT_TONNES_SQL}) s GROUP BY ALL),
r AS (SELECT y.*, p.cat1, p.cat2, p.cat3, p.brand FROM y LEFT JOIN p ON p.product_id = y.product_id),
g AS (SELECT 0 AS d, NULL AS cat1, NULL AS cat2, NULL AS cat3, NULL AS brand, year, count(*) AS n, sum(tn) AS tn FROM r GROUP BY year
      UNION ALL SELECT 1, cat1, NULL, NULL, NULL, year, count(*), sum(tn) FROM r GROUP BY cat1, year
      UNION ALL SELECT 2, cat1, cat2, NULL, NULL, year, count(*), sum(tn) FROM r GROUP BY cat1, cat2, year
      UNION ALL SELECT 3, cat1, cat2, cat3, NULL, year, count(*), sum(tn) FROM r GROUP BY cat1, cat2, cat3, year
      UNION ALL SELECT 4, cat1, cat2, cat3, brand, year, count(*), sum(tn) FROM r GROUP BY cat1, cat2, cat3, brand, year)
SELECT CASE g.d WHEN 0 THEN 'total' WHEN 1 THEN 'cat1' WHEN 2 THEN 'cat2' WHEN 3 THEN 'cat3' ELSE 'brand' END AS level,
       g.cat1, g.cat2, g.cat3, g.brand, CAST(g.year AS INTEGER) AS year, g.n AS n_products, g.tn,
       CASE WHEN g.d = 0 THEN 100.0 WHEN a.tn > 1e-9 THEN 100 * g.tn / a.tn END AS share,
       CASE WHEN b.tn > 1e-9 THEN 100 * (g.tn / b.tn - 1) END AS growth
FROM g LEFT JOIN g a ON a.d = g.d - 1 AND a.year = g.year
    AND (a.d < 1 OR a.cat1 IS NOT DISTINCT FROM g.cat1) AND (a.d < 2 OR a.cat2 IS NOT DISTINCT FROM g.cat2)
    AND (a.d < 3 OR a.cat3 IS NOT DISTINCT FROM g.cat3)
LEFT JOIN g b ON b.d = g.d AND b.year = g.year - 1 AND b.cat1 IS NOT DISTINCT FROM g.cat1 AND b.cat2 IS NOT DISTINCT FROM g.cat2
    AND b.cat3 IS NOT DISTINCT FROM g.cat3 AND b.brand IS NOT DISTINCT FROM g.brand
"""

CUSTOMER_RETENTION_SQL = f"""
WITH b AS (SELECT customer_id, periodo, periodo // 100 * 12 + periodo % 100 - 1 AS m, sum(tn) AS tn
           FROM ({CURRENT_TONNES_SQL}) WHERE tn > 0 GROUP BY ALL),
c AS (SELECT customer_id, min(m) AS cohort FROM b GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(range(cohort, 2019 * 12 + 12)) AS m FROM n),
a AS (SELECT c.cohort, b.m, count(*) AS n_active, sum(b.tn) AS tn FROM b JOIN c ON c.customer_id = b.customer_id GROUP BY ALL)
SELECT CAST(g.cohort // 12 * 100 + g.cohort % 12 + 1 AS INTEGER) AS cohort, CAST(g.m // 12 * 100 + g.m % 12 + 1 AS INTEGER) AS periodo,
       CAST(g.m - g.cohort AS INTEGER) AS age, g.n AS n_customers, coalesce(a.n_active, 0) AS n_active,
       coalesce(a.n_active, 0) / g.n AS retention, coalesce(a.tn, 0.0) AS tn
FROM grid g LEFT JOIN a ON a.cohort = g.cohort AND a.m = g.m
"""

MONTH_COMPLETENESS_SQL = f"""
WITH e AS (SELECT *, make_timestamptz(CAST((periodo // 100 * 12 + periodo % 100) // 12 AS BIGINT),
                                      CAST((periodo // 100 * 12 + periodo % 100) % 12 + 1 AS BIGINT), 1, 0, 0, 0.0, 'UTC') AS month_end
           FROM sell_in WHERE coalesce(periodo BETWEEN 201701 AND 201912 AND periodo % 100 BETWEEN 1 AND 12, false)),
d AS (SELECT unnest([{", ".join(map(str, KNOWN_AFTER))}]) AS days),
k AS (SELECT d.days, e.periodo, e.tn, row_number() OVER (PARTITION BY d.days, periodo, customer_id, product_id
                                                         ORDER BY loaded_at DESC, tn DESC NULLS LAST) AS rn
      FROM e JOIN d ON e.loaded_at < e.month_end + to_days(CAST(d.days AS INTEGER))),
s AS (SELECT days, periodo, sum(tn) AS tn FROM k WHERE rn = 1 AND tn IS NOT NULL GROUP BY days, periodo),
f AS (SELECT periodo, sum(tn) AS tn FROM ({CURRENT_TONNES_SQL}) GROUP BY periodo)
SELECT f.periodo, CAST(d.days AS INTEGER) AS days, coalesce(s.tn, 0.0) AS tn_known, f.tn AS tn_final,
       CASE WHEN f.tn > 1e-9 THEN coalesce(s.tn, 0.0) / f.tn END AS known_share
FROM f JOIN d ON true LEFT JOIN s ON s.periodo = f.periodo AND s.days = d.days
"""

NEW_PRODUCT_FORECAST_SQL = f"""
WITH p AS (SELECT product_id, periodo // 100 * 12 + periodo % 100 AS m, periodo, tn FROM ({MONTHLY_PANEL_SQL})),
f AS (SELECT p.product_id, c.cat3, min(periodo) AS first, min(m) AS launch, CAST(2019 * 12 + 12 - min(m) AS INTEGER) AS age
      FROM p LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON c.product_id = p.product_id GROUP BY p.product_id, c.cat3),
y AS (SELECT f.*, coalesce(p.tn, 0.0) AS base_tn FROM f LEFT JOIN p ON p.product_id = f.product_id AND p.periodo = 201912
      WHERE f.first > 201901 AND f.product_id IN (SELECT product_id FROM targets)),
s AS (SELECT y.product_id, count(DISTINCT o.product_id) AS n, coalesce(sum(p.tn) FILTER (WHERE p.m = o.launch + y.age), 0.0) AS now,
             coalesce(sum(p.tn) FILTER (WHERE p.m = o.launch + y.age + 2), 0.0) AS later
      FROM y JOIN f o ON o.cat3 IS NOT DISTINCT FROM y.cat3 AND o.first > 201701 AND o.age >= y.age + 2
      JOIN p ON p.product_id = o.product_id GROUP BY y.product_id),
r AS (SELECT y.*, coalesce(s.n, 0) AS n_models, CASE WHEN s.now > 1e-9 AND s.later > 1e-9 THEN s.later / s.now ELSE 1.0 END AS factor
      FROM y LEFT JOIN s ON s.product_id = y.product_id)
SELECT product_id, cat3, age, base_tn, n_models, factor, base_tn * factor AS tn FROM r
"""
