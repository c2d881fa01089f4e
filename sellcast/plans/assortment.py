"""Reports by product category: what moved sales between two years, how much
hangs on the largest customers, and what the price-agreement plan did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sellcast.functions.periods import period_index
from sellcast.operators.current import CURRENT_SELL_IN_SQL, CURRENT_TONNES_SQL, current_sell_in, current_tonnes
from sellcast.operators.panel import PRODUCT_CATEGORIES_SQL, product_categories
from sellcast.operators.ranking import ranked_shares_by_group
from sellcast.session import materialize
from sellcast.sources import tables


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's change in tonnes from 2018 to 2019, split into added and
    dropped products, new and lost buyers, and continuing business.

    Pairs of customer and product are summed up to three rows per product
    before products are told apart, so no step handles a product's pairs together."""
    rows = current_tonnes(tables.sell_in(spark, data_dir), 201801, 201912)
    early = F.col("periodo") < 201901
    pairs = rows.groupBy("customer_id", "product_id").agg(
        F.coalesce(F.sum(F.when(early, F.col("tn"))), F.lit(0.0)).alias("tn_2018"),
        F.coalesce(F.sum(F.when(~early, F.col("tn"))), F.lit(0.0)).alias("tn_2019"),
        F.max(early).alias("before"), F.max(~early).alias("after"))
    sums = [F.sum("tn_2018").alias("tn_2018"), F.sum("tn_2019").alias("tn_2019")]
    kinds = pairs.groupBy("product_id", "before", "after").agg(F.count("*").alias("n_pairs"), *sums)
    product = Window.partitionBy("product_id")  # at most three rows
    driver = (F.when(~F.max("before").over(product), "added_product").when(~F.max("after").over(product), "dropped_product")
              .when(~F.col("before"), "new_buyer").when(~F.col("after"), "lost_buyer").otherwise("continuing"))
    return (kinds.withColumn("driver", driver).join(product_categories(tables.products(spark, data_dir)), "product_id", "left")
            .groupBy("cat3", "driver").agg(F.sum("n_pairs").alias("n_pairs"), *sums)
            .withColumn("change", F.col("tn_2019") - F.col("tn_2018")))


def customer_pareto_by_category(spark: SparkSession, data_dir: str, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Customers ranked within each category by tonnes, with share and running share."""
    rows = current_tonnes(tables.sell_in(spark, data_dir), lo, hi)
    per = materialize(rows.join(product_categories(tables.products(spark, data_dir)), "product_id", "left")
                      .groupBy("cat3", "customer_id").agg(F.sum("tn").alias("tn")))
    totals = per.groupBy(F.col("cat3").alias("_cat")).agg(F.sum("tn").alias("_total"))
    shares = per.join(totals, F.col("cat3").eqNullSafe(F.col("_cat"))).select(
        "cat3", "customer_id", "tn", F.try_divide(100 * F.col("tn"), F.col("_total")).alias("share"),
        (F.round("tn", 6) + 0.0).alias("_tn"))
    ranked = ranked_shares_by_group(shares, "cat3", "customer_id", "_tn")
    return ranked.select("cat3", "customer_id", "tn", "share", "rank", "cum_share")


def price_plan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product that entered the price-agreement plan, its tonnes in the
    year before and after, those of the products of its category that never
    entered, and the ratio of both changes."""
    rows = current_sell_in(tables.sell_in(spark, data_dir), ["plan_precios_cuidados", "tn"]).where("tn is not null")
    planned = F.min(F.when(F.col("plan_precios_cuidados") == 1, F.col("periodo")))
    month = F.struct(period_index("periodo").alias("m"), "tn")
    series = (rows.groupBy("product_id", "periodo").agg(F.sum("tn").alias("tn"), planned.alias("plan"))
              .groupBy("product_id").agg(F.min("plan").alias("plan_start"), F.collect_list(month).alias("months")))
    series = materialize(series.join(product_categories(tables.products(spark, data_dir)), "product_id", "left"))
    control = (series.where("plan_start is null and cat3 is not null").select("cat3", F.inline("months"))
               .groupBy("cat3", "m").agg(F.sum("tn").alias("tn"))
               .groupBy("cat3").agg(F.collect_list(F.struct("m", "tn")).alias("control")))
    start = period_index("plan_start")

    def year(months, first):
        inside = F.filter(months, lambda x: x["m"].between(first, first + 11))
        return F.coalesce(F.aggregate(inside, F.lit(0.0), lambda total, x: total + x["tn"]), F.lit(0.0))

    sums = series.where("plan_start is not null").join(control, "cat3", "left").select(
        "product_id", "cat3", "plan_start", year("months", start - 12).alias("before_tn"), year("months", start).alias("after_tn"),
        year("control", start - 12).alias("control_before_tn"), year("control", start).alias("control_after_tn"))
    known = F.col("plan_start").between(201801, 201901) & (F.least("before_tn", "control_before_tn", "control_after_tn") > 0)
    ratio = F.try_divide(F.try_divide("after_tn", "before_tn"), F.try_divide("control_after_tn", "control_before_tn"))
    return sums.withColumn("effect", F.when(known, ratio))


SALES_CHANGE_DRIVERS_SQL = f"""
WITH p AS (SELECT customer_id, product_id, coalesce(sum(tn) FILTER (WHERE periodo < 201901), 0) AS a,
                  coalesce(sum(tn) FILTER (WHERE periodo > 201900), 0) AS b,
                  count(*) FILTER (WHERE periodo < 201901) AS na, count(*) FILTER (WHERE periodo > 201900) AS nb
           FROM ({CURRENT_TONNES_SQL}) WHERE periodo > 201800 GROUP BY customer_id, product_id),
d AS (SELECT *, CASE WHEN product_id NOT IN (SELECT product_id FROM p WHERE na > 0) THEN 'added_product'
                     WHEN product_id NOT IN (SELECT product_id FROM p WHERE nb > 0) THEN 'dropped_product'
                     WHEN na = 0 THEN 'new_buyer' WHEN nb = 0 THEN 'lost_buyer' ELSE 'continuing' END AS driver FROM p)
SELECT c.cat3, d.driver, count(*) AS n_pairs, sum(a) AS tn_2018, sum(b) AS tn_2019, sum(b) - sum(a) AS change
FROM d LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON c.product_id = d.product_id GROUP BY c.cat3, d.driver
"""

CUSTOMER_PARETO_BY_CATEGORY_SQL = f"""
WITH t AS (SELECT c.cat3, s.customer_id, sum(s.tn) AS tn
           FROM ({CURRENT_TONNES_SQL}) s LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON c.product_id = s.product_id
           WHERE s.periodo BETWEEN 201901 AND 201912 GROUP BY c.cat3, s.customer_id),
s AS (SELECT *, 100 * tn / nullif(sum(tn) OVER (PARTITION BY cat3), 0) AS share FROM t)
SELECT *, CAST(row_number() OVER (PARTITION BY cat3 ORDER BY round(tn, 6) DESC, customer_id) AS INTEGER) AS rank,
       sum(share) OVER (PARTITION BY cat3 ORDER BY round(tn, 6) DESC) AS cum_share FROM s
"""

PRICE_PLAN_EFFECT_SQL = f"""
WITH r AS (SELECT s.*, c.cat3, periodo // 100 * 12 + periodo % 100 AS m
           FROM ({CURRENT_SELL_IN_SQL}) s LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) c ON c.product_id = s.product_id WHERE tn IS NOT NULL),
p AS (SELECT product_id, any_value(cat3) AS cat3, min(periodo) AS plan_start, min(m) AS k
      FROM r WHERE plan_precios_cuidados = 1 GROUP BY product_id),
own AS (SELECT p.product_id, sum(tn) FILTER (WHERE m BETWEEN k - 12 AND k - 1) AS b, sum(tn) FILTER (WHERE m BETWEEN k AND k + 11) AS a
        FROM p JOIN r ON r.product_id = p.product_id GROUP BY p.product_id),
other AS (SELECT p.product_id, sum(tn) FILTER (WHERE m BETWEEN k - 12 AND k - 1) AS b, sum(tn) FILTER (WHERE m BETWEEN k AND k + 11) AS a
          FROM p JOIN r ON r.cat3 = p.cat3 WHERE r.product_id NOT IN (SELECT product_id FROM p) GROUP BY p.product_id),
s AS (SELECT p.product_id, p.cat3, p.plan_start, coalesce(own.b, 0) AS before_tn, coalesce(own.a, 0) AS after_tn,
             coalesce(other.b, 0) AS control_before_tn, coalesce(other.a, 0) AS control_after_tn
      FROM p JOIN own ON own.product_id = p.product_id LEFT JOIN other ON other.product_id = p.product_id)
SELECT *, CASE WHEN before_tn > 0 AND control_before_tn > 0 AND control_after_tn > 0 AND plan_start BETWEEN 201801 AND 201901
               THEN (after_tn / before_tn) / (control_after_tn / control_before_tn) END AS effect FROM s
"""
