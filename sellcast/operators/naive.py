"""Naive forecasts from a panel.

``origin`` is the last observed month and ``h`` the horizon, so the target
month is ``origin + h`` months.  Each forecaster is a single filtered hash
aggregate per product: no window, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.functions.periods import LAST_PERIOD


def shift_period(period: int, months: int) -> int:
    """``yyyyMM`` integer ``months`` calendar months after ``period``."""
    idx = (period // 100) * 12 + period % 100 - 1 + months
    return (idx // 12) * 100 + idx % 12 + 1


def naive_last(panel: DataFrame, origin: int = LAST_PERIOD, keys=("product_id",)) -> DataFrame:
    """Forecast = value at the origin; series without a row there get none."""
    keys = list(keys)
    return panel.where(F.col("periodo") == origin).select(*keys, "tn")


def naive_mean(panel: DataFrame, origin: int = LAST_PERIOD, months: int = 12, keys=("product_id",)) -> DataFrame:
    """Forecast = mean over the ``months`` calendar months ending at the origin,
    divided by the months present (not by ``months``)."""
    keys = list(keys)
    lo = shift_period(origin, -(months - 1))
    rows = panel.where(F.col("periodo").between(lo, origin))
    return rows.groupBy(*keys).agg(F.avg("tn").alias("tn"))


def naive_seasonal(
    panel: DataFrame, origin: int = LAST_PERIOD, h: int = 2, months: int = 12, m: int = 12, keys=("product_id",)
) -> DataFrame:
    """Forecast = value of the target month one season earlier, else the
    trailing mean; one aggregate computes both."""
    keys = list(keys)
    lo = shift_period(origin, -(months - 1))
    season_month = shift_period(origin, h - m)
    rows = panel.where(F.col("periodo").between(lo, origin))
    same_month = F.max(F.when(F.col("periodo") == season_month, F.col("tn")))
    return rows.groupBy(*keys).agg(F.coalesce(same_month, F.avg("tn")).alias("tn"))


def naive_forecasts(panel: DataFrame, origin: int = LAST_PERIOD, h: int = 2) -> DataFrame:
    """The three naive forecasts in one long table ``(model, product_id, tn)``
    computed by a single aggregate over the trailing year."""
    lo = shift_period(origin, -11)
    season_month = shift_period(origin, h - 12)
    rows = panel.where(F.col("periodo").between(lo, origin))
    agg = rows.groupBy("product_id").agg(
        F.max(F.when(F.col("periodo") == origin, F.col("tn"))).alias("naive_last"),
        F.avg("tn").alias("naive_mean"),
        F.coalesce(F.max(F.when(F.col("periodo") == season_month, F.col("tn"))), F.avg("tn")).alias("naive_seasonal"),
    )
    long = agg.select(
        "product_id",
        F.explode(F.array(
            *[F.struct(F.lit(m).alias("model"), F.col(m).alias("tn")) for m in ("naive_last", "naive_mean", "naive_seasonal")]
        )).alias("_f"),
    ).select(F.col("_f.model").alias("model"), "product_id", F.col("_f.tn").alias("tn"))
    return long.where(F.col("tn").isNotNull())


def naive_last_sql(panel_sql: str, origin: int = LAST_PERIOD) -> str:
    return f"SELECT product_id, tn FROM ({panel_sql}) WHERE periodo = {origin}"


def naive_mean_sql(panel_sql: str, origin: int = LAST_PERIOD) -> str:
    lo = shift_period(origin, -11)
    return f"SELECT product_id, avg(tn) AS tn FROM ({panel_sql}) WHERE periodo BETWEEN {lo} AND {origin} GROUP BY product_id"


def naive_seasonal_sql(panel_sql: str, origin: int = LAST_PERIOD, h: int = 2) -> str:
    lo = shift_period(origin, -11)
    sm = shift_period(origin, h - 12)
    return (
        f"SELECT product_id, coalesce(max(CASE WHEN periodo = {sm} THEN tn END), avg(tn)) AS tn "
        f"FROM ({panel_sql}) WHERE periodo BETWEEN {lo} AND {origin} GROUP BY product_id"
    )
