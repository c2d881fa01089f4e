"""How the stored monthly panel changes as deliveries come in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.operators.current import current_sell_in
from sellcast.session import materialize, work_folder
from sellcast.sources import tables
from sellcast.sources.versioned_table import replace_table

KEYS = ["product_id", "periodo"]
CHANGES_SCHEMA = "year int, n_rows long, tn double, n_added long, n_removed long, n_changed long"

#: Tonnes that differ by no more than this are the same.
SAME = 1e-6


def delivery_year() -> "F.Column":
    """Calendar year, in UTC, in which a row was loaded."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: the size of ``new`` and the keys added, removed and changed since ``old``."""
    both = new.select(*KEYS, F.col("tn").alias("new"), F.lit(True).alias("now")).join(
        old.select(*KEYS, F.col("tn").alias("old"), F.lit(True).alias("before")), KEYS, "full")
    now, before = F.col("now").isNotNull(), F.col("before").isNotNull()
    return both.agg(F.count_if(now).alias("n_rows"), F.coalesce(F.sum("new"), F.lit(0.0)).alias("tn"),
                    F.count_if(now & ~before).alias("n_added"), F.count_if(before & ~now).alias("n_removed"),
                    F.count_if(now & before & (F.abs(F.col("new") - F.col("old")) > SAME)).alias("n_changed"))


def panel_table_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the stored monthly panel after each year of deliveries and report what changed.

    The merge of deliveries can go on from its own result, so each year's rows
    are read once and join what is known so far."""
    path = path or os.path.join(work_folder(spark, "panel_versions"), "monthly_panel")
    rows = tables.sell_in(spark, data_dir).select("periodo", "customer_id", "product_id", "tn", "loaded_at")
    years = [r[0] for r in rows.select(delivery_year().alias("y")).where("y is not null").distinct().orderBy("y").collect()]
    known, panel, report = rows.limit(0), spark.createDataFrame([], "product_id long, periodo int, tn double"), []
    for year in years:
        known = materialize(current_sell_in(known.unionByName(rows.where(delivery_year() == year)), ["tn"]))
        before = panel
        panel = replace_table(known.where("tn is not null").groupBy(*KEYS).agg(F.sum("tn").alias("tn")),
                              path, "stored_monthly_panel", KEYS)
        report.append((year, *table_changes(before, panel).first()))
    return spark.createDataFrame(report, CHANGES_SCHEMA)


#: The panel of all rows loaded by the end of each year, and its changes.
PANEL_TABLE_VERSIONS_SQL = f"""
WITH years AS (SELECT DISTINCT CAST(year(loaded_at AT TIME ZONE 'UTC') AS INTEGER) AS year FROM sell_in),
dated AS (SELECT y.year AS as_of, s.* FROM sell_in s JOIN years y ON year(s.loaded_at AT TIME ZONE 'UTC') <= y.year),
ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of, periodo, customer_id, product_id
                                        ORDER BY loaded_at DESC, tn DESC NULLS LAST) AS rn
           FROM dated WHERE periodo BETWEEN 201701 AND 201912 AND periodo % 100 BETWEEN 1 AND 12),
panel AS (SELECT as_of, product_id, periodo, sum(tn) AS tn FROM ranked WHERE rn = 1 AND tn IS NOT NULL GROUP BY ALL),
steps AS (SELECT year, lag(year) OVER (ORDER BY year) AS before FROM years),
pairs AS (SELECT s.year, p.product_id, p.periodo, p.tn AS new, NULL AS old FROM steps s JOIN panel p ON p.as_of = s.year
          UNION ALL SELECT s.year, p.product_id, p.periodo, NULL, p.tn FROM steps s JOIN panel p ON p.as_of = s.before),
both_ AS (SELECT year, product_id, periodo, max(new) AS new, max(old) AS old FROM pairs GROUP BY ALL)
SELECT y.year, count(new) AS n_rows, coalesce(sum(new), 0.0) AS tn,
       count(*) FILTER (WHERE new IS NOT NULL AND old IS NULL) AS n_added,
       count(*) FILTER (WHERE new IS NULL AND old IS NOT NULL) AS n_removed,
       count(*) FILTER (WHERE abs(new - old) > 1e-6) AS n_changed
FROM years y LEFT JOIN both_ b ON b.year = y.year GROUP BY y.year
"""
