"""Reports on how steadily products sell and how much ordered volume was not shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.functions.periods import period_index
from sellcast.operators.current import CURRENT_SELL_IN_SQL, current_sell_in
from sellcast.operators.panel import MONTHLY_PANEL_SQL, monthly_panel
from sellcast.sources import tables

#: Tonnes above which a month counts as one with sales.
LEAST_SALE = 1e-9


def series_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: months from first to last, share of them without sales, and
    mean number of months from one sale to the next."""
    m, sold = period_index("periodo"), F.col("tn") > LEAST_SALE
    per = monthly_panel(tables.sell_in(spark, data_dir)).groupBy("product_id").agg(
        (F.max(m) - F.min(m) + 1).cast("long").alias("n_months"), F.count_if(sold).alias("n"),
        (F.max(F.when(sold, m)) - F.min(F.when(sold, m))).alias("span"))
    return per.select("product_id", "n_months", (1 - F.col("n") / F.col("n_months")).alias("zero_share"),
                      F.when(F.col("n") > 1, F.col("span") / (F.col("n") - 1)).alias("mean_gap"))


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month: tonnes ordered, shipped and missing, returns left out."""
    rows = current_sell_in(tables.sell_in(spark, data_dir), ["tn", "cust_request_tn"])
    short = F.col("cust_request_tn") - F.col("tn")
    return (rows.where("tn >= 0 and cust_request_tn is not null").groupBy("product_id", "periodo")
            .agg(F.sum("cust_request_tn").alias("requested_tn"), F.sum("tn").alias("shipped_tn"),
                 F.sum(F.greatest(short, F.lit(0.0))).alias("unmet_tn"))
            .withColumn("fill_rate", F.try_divide("shipped_tn", "requested_tn")))


SERIES_INTERMITTENCY_SQL = f"""
WITH p AS (SELECT product_id, periodo // 100 * 12 + periodo % 100 AS m, tn > 1e-9 AS sold FROM ({MONTHLY_PANEL_SQL})),
gaps AS (SELECT product_id, m - lag(m) OVER (PARTITION BY product_id ORDER BY m) AS gap FROM p WHERE sold)
SELECT p.product_id, CAST(max(m) - min(m) + 1 AS BIGINT) AS n_months,
       1 - count(*) FILTER (WHERE sold) / (max(m) - min(m) + 1) AS zero_share, any_value(g.mean_gap) AS mean_gap
FROM p LEFT JOIN (SELECT product_id, avg(gap) AS mean_gap FROM gaps GROUP BY product_id) g ON g.product_id = p.product_id
GROUP BY p.product_id
"""

UNMET_DEMAND_SQL = f"""
SELECT product_id, periodo, sum(cust_request_tn) AS requested_tn, sum(tn) AS shipped_tn,
       coalesce(sum(cust_request_tn - tn) FILTER (WHERE cust_request_tn > tn), 0) AS unmet_tn,
       CASE WHEN sum(cust_request_tn) <> 0 THEN sum(tn) / sum(cust_request_tn) END AS fill_rate
FROM ({CURRENT_SELL_IN_SQL}) WHERE tn >= 0 AND cust_request_tn IS NOT NULL GROUP BY product_id, periodo
"""
