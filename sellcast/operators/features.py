"""Lag matrices for regression and tabular models.

``tn_k`` is the value ``k`` rows earlier in the series (positional lags: gaps
are not filled) and ``clase`` the value ``horizon`` rows later.  The calendar
variant first expands each series to a complete monthly grid, takes the same
positional lags on the grid and keeps the original rows, so ``tn_k`` is the
value ``k`` calendar months earlier.

All lags of one matrix are computed by a single Window node partitioned by
the series key; a series has one row per month, so every window partition
is bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sellcast.operators.panel import regularize_panel

N_LAGS = 12
HORIZON = 2


def lag_names(n_lags: int = N_LAGS) -> list[str]:
    return [f"tn_{k}" for k in range(n_lags)]


def lag_features(panel: DataFrame, n_lags: int = N_LAGS, horizon: int = HORIZON, keys=("product_id",)) -> DataFrame:
    """Positional lags ``tn_0..tn_{n-1}`` and the label ``clase``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("periodo")
    lags = [F.col("tn").alias("tn_0")] + [F.lag("tn", k).over(w).alias(f"tn_{k}") for k in range(1, n_lags)]
    return panel.select(*keys, "periodo", *lags, F.lead("tn", horizon).over(w).alias("clase"))


def calendar_lag_features(panel: DataFrame, n_lags: int = N_LAGS, horizon: int = HORIZON) -> DataFrame:
    """Lags by calendar month: NULL where the month had no row."""
    grid = regularize_panel(panel).withColumn("_observed", F.col("tn").isNotNull())
    # Observed rows of the panel never carry a NULL tn (NULL tonnes are
    # dropped before summing), so a NULL on the grid marks a gap month.
    w = Window.partitionBy("product_id").orderBy("periodo")
    lags = [F.col("tn").alias("tn_0")] + [F.lag("tn", k).over(w).alias(f"tn_{k}") for k in range(1, n_lags)]
    out = grid.select("product_id", "periodo", "_observed", *lags, F.lead("tn", horizon).over(w).alias("clase"))
    return out.where("_observed").drop("_observed")


def training_rows(lags: DataFrame, cohort: DataFrame, period: int, n_lags: int = N_LAGS) -> DataFrame:
    """Lag rows of one month for the cohort, complete lags and label only."""
    complete = F.col("clase").isNotNull()
    for name in lag_names(n_lags):
        complete = complete & F.col(name).isNotNull()
    rows = lags.where((F.col("periodo") == period) & complete)
    return rows.join(cohort.select("product_id"), "product_id", "left_semi")


def _lag_sql(panel_sql: str, n_lags: int = N_LAGS, horizon: int = HORIZON) -> str:
    w = "OVER (PARTITION BY product_id ORDER BY periodo)"
    lags = ", ".join(["tn AS tn_0"] + [f"lag(tn, {k}) {w} AS tn_{k}" for k in range(1, n_lags)])
    return f"SELECT product_id, periodo, {lags}, lead(tn, {horizon}) {w} AS clase FROM ({panel_sql})"


def lag_features_sql(panel_sql: str) -> str:
    return _lag_sql(panel_sql)


def calendar_lag_features_sql(panel_sql: str) -> str:
    def shifted(k: int) -> str:
        i = f"(p.periodo // 100 * 12 + p.periodo % 100 - 1 - ({k}))"
        return f"CAST({i} // 12 * 100 + {i} % 12 + 1 AS INTEGER)"

    offsets = {f"l{k}": k for k in range(1, N_LAGS)}
    offsets["ahead"] = -HORIZON
    joins = " ".join(f"LEFT JOIN p {a} ON {a}.product_id = p.product_id AND {a}.periodo = {shifted(k)}"
                     for a, k in offsets.items())
    cols = ", ".join(["p.tn AS tn_0"] + [f"l{k}.tn AS tn_{k}" for k in range(1, N_LAGS)])
    return f"WITH p AS ({panel_sql}) SELECT p.product_id, p.periodo, {cols}, ahead.tn AS clase FROM p {joins}"


def training_set_sql(panel_sql: str, period: int = 201812) -> str:
    cond = " AND ".join([f"tn_{k} IS NOT NULL" for k in range(N_LAGS)] + ["clase IS NOT NULL"])
    return f"SELECT * FROM ({_lag_sql(panel_sql)}) WHERE periodo = {period} AND {cond}"
