"""Exploratory sales analyses: totals, distinct counts, trends, seasonality
and product life cycles.

Every analysis is a composition of hash aggregates, per-series windows
(bounded by the length of the history) and equi-joins on small derived
tables.  Joins that pair a product with products of the same category in a
band of months are expressed as equi-joins on ``(category, month)`` after
expanding each row to the few months of its band, so their cost grows with
the number of rows, not with the square of a category's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sellcast.functions.periods import (
    FIRST_PERIOD, add_months, epoch_days, index_to_period, is_valid_period,
    month_end_instant, months_between, period_index, period_to_date, period_to_timestamp,
)
from sellcast.operators.panel import product_categories
from sellcast.session import materialize


# ---------------------------------------------------------------- totals

def period_totals(current: DataFrame) -> DataFrame:
    """Total tonnes per month with the first day of the month."""
    return current.groupBy("periodo").agg(F.sum("tn").alias("tn")).select(
        "periodo", period_to_date("periodo").alias("month_start"), "tn")


def yearly_totals(current: DataFrame) -> DataFrame:
    """Total tonnes per calendar year, exact and rounded half away from zero."""
    year = F.floor(F.col("periodo") / 100).cast("int")
    agg = current.groupBy(year.alias("year")).agg(F.sum("tn").alias("tn_exact"))
    return agg.select("year", F.round("tn_exact", 0).cast("bigint").alias("tn"), "tn_exact")


def distinct_counts_per_period(current: DataFrame) -> DataFrame:
    """Exact distinct customers and products per month."""
    return current.groupBy("periodo").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("product_id").alias("n_products"))


def distinct_counts_in_range(current: DataFrame, lo: int = 201901, hi: int = 201912) -> DataFrame:
    rows = current.where(F.col("periodo").between(lo, hi))
    return rows.agg(F.count_distinct("customer_id").alias("n_customers"),
                    F.count_distinct("product_id").alias("n_products"))


def approx_customers_per_period(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative
    standard deviation ``rsd``); a sketch per task, merged after the shuffle."""
    return current.groupBy("periodo").agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_customers"))


def approx_order_size_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current row tonnes per product
    (rank error at most ``1 / accuracy`` of the row count), from mergeable
    quantile sketches."""
    return current.groupBy("product_id").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("tn", [0.5, 0.9], accuracy).alias("_q"),
    ).select("product_id", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def shares_by(current: DataFrame, key: str, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Each key's tonnes in ``[lo, hi]`` and its percentage of the total."""
    rows = current.where(F.col("periodo").between(lo, hi))
    # Per-key totals are read by the share, the grand total and, in ranking
    # reports, several scans; materialise them once.
    agg = materialize(rows.groupBy(key).agg(F.sum("tn").alias("tn")))
    total = agg.select(F.sum("tn")).scalar()
    return agg.select(key, "tn", F.try_divide(F.col("tn") * 100.0, total).alias("share"))


# ---------------------------------------------------------------- trends

def _line(x, y):
    """Slope, intercept and R^2 (NULL when all y are equal) of y on x."""
    r2 = F.when(F.var_pop(y) > 0, F.pow(F.corr(x, y), 2))
    return [F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"), r2.alias("r2")]


def sales_trend(totals: DataFrame) -> DataFrame:
    """Least-squares line of monthly totals against days since 1970-01-01."""
    x = epoch_days("periodo")
    totals = materialize(totals)
    fit = totals.select(*_line(x, F.col("tn")))
    slope, intercept, r2 = (fit.select(c).scalar() for c in ("slope", "intercept", "r2"))
    return totals.select("periodo", "tn", (intercept + slope * x).alias("fitted"),
                         slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def product_trends(panel: DataFrame) -> DataFrame:
    """Per product with at least two months, the line of tn against time."""
    x = epoch_days("periodo")
    agg = panel.groupBy("product_id").agg(F.count("*").alias("n_months"), *_line(x, F.col("tn")))
    return agg.where(F.col("n_months") >= 2)


# ---------------------------------------------------------------- seasonality and life cycle

def seasonal_profile(category_series: DataFrame) -> DataFrame:
    """Calendar-month mean over overall mean per category, with the peak month."""
    month = (F.col("periodo") % 100).cast("int")
    by_month = category_series.groupBy("cat3", month.alias("month")).agg(F.avg("tn").alias("month_mean"))
    overall = category_series.groupBy("cat3").agg(F.avg("tn").alias("overall_mean"))
    prof = by_month.join(overall, by_month.cat3.eqNullSafe(overall.cat3)).select(
        by_month.cat3, "month", "month_mean", "overall_mean",
        F.try_divide(F.col("month_mean"), F.col("overall_mean")).alias("season_index"))
    w = Window.partitionBy("cat3").orderBy(F.desc_nulls_last("season_index"), F.asc("month"))
    return prof.withColumn("peak_month", F.first("month").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))


def product_spans(panel: DataFrame) -> DataFrame:
    """First and last month, months with sales and total tonnes per product."""
    return panel.groupBy("product_id").agg(
        F.min("periodo").alias("first_periodo"), F.max("periodo").alias("last_periodo"),
        F.count("*").alias("n_months"), F.sum("tn").alias("total_tn"))


def activity_span(panel: DataFrame, first: int = FIRST_PERIOD, idle_from: int = 201910) -> DataFrame:
    """Life-cycle summary per product."""
    s = product_spans(panel)
    new = F.col("first_periodo") > first
    gone = F.col("last_periodo") < idle_from
    status = (F.when(new & gone, "new_discontinued").when(new, "new").when(gone, "discontinued")
              .otherwise("continuing"))
    gaps = (months_between("last_periodo", "first_periodo") + 1 - F.col("n_months")).cast("bigint")
    return s.select("product_id", "first_periodo", "last_periodo", "n_months", gaps.alias("n_gaps"),
                    "total_tn", status.alias("status"))


def launch_curve(panel: DataFrame, first: int = FIRST_PERIOD) -> DataFrame:
    """Sales by months since the first sale, for products launched after ``first``."""
    w = Window.partitionBy("product_id")
    rows = panel.withColumn("first_periodo", F.min("periodo").over(w)).where(F.col("first_periodo") > first)
    return rows.select("product_id", "periodo", "first_periodo",
                       months_between("periodo", "first_periodo").alias("age"), "tn")


def cannibalization(panel: DataFrame, products: DataFrame, span: int = 3, first: int = FIRST_PERIOD) -> DataFrame:
    """Sales of older same-category products before and after each launch.

    For a launch in month ``f`` the window is ``span`` months before ``f``
    (before) and ``f`` plus ``span - 1`` months (after).  Each panel row of
    product ``P`` (category ``c``, first month ``g``) can fall in the window
    of launch months ``f`` in ``[m - span + 1, m + span]`` only, so the row is
    expanded to those ``2 * span`` months (keeping ``f > g``, i.e. ``P`` is
    older) and summed per ``(c, f)``.  The result has at most one row per
    category and month and is joined to the launches on ``(c, f)``."""
    panel = materialize(panel)
    cats = product_categories(products)
    spans = materialize(product_spans(panel).join(cats, "product_id", "left"))
    launches = spans.where((F.col("first_periodo") > first) & F.col("cat3").isNotNull()).select(
        "product_id", "cat3", "first_periodo")

    rows = panel.join(spans.select("product_id", "cat3", F.col("first_periodo").alias("_g")), "product_id") \
        .where(F.col("cat3").isNotNull())
    m = period_index("periodo")
    expanded = rows.select(
        "cat3", "tn", m.alias("_m"), period_index("_g").alias("_g"),
        F.explode(F.sequence(m - (span - 1), m + span)).alias("_f"))
    expanded = expanded.where(F.col("_f") > F.col("_g"))
    sums = expanded.groupBy("cat3", "_f").agg(
        F.sum(F.when(F.col("_m") < F.col("_f"), F.col("tn")).otherwise(0.0)).alias("before_tn"),
        F.sum(F.when(F.col("_m") >= F.col("_f"), F.col("tn")).otherwise(0.0)).alias("after_tn"),
    ).select("cat3", index_to_period("_f").alias("first_periodo"), "before_tn", "after_tn")

    # Older products per (category, launch month): exclusive running count
    # over the distinct first months of the category (at most the number of
    # months in the history per category).
    firsts = spans.where(F.col("cat3").isNotNull()).groupBy("cat3", "first_periodo").agg(F.count("*").alias("_k"))
    w = Window.partitionBy("cat3").orderBy("first_periodo").rowsBetween(Window.unboundedPreceding, -1)
    older = firsts.select("cat3", "first_periodo", F.coalesce(F.sum("_k").over(w), F.lit(0)).cast("bigint").alias("n_older"))

    out = launches.join(older, ["cat3", "first_periodo"], "left").join(sums, ["cat3", "first_periodo"], "left")
    before = F.coalesce("before_tn", F.lit(0.0))
    after = F.coalesce("after_tn", F.lit(0.0))
    return out.select("product_id", "cat3", "first_periodo", "n_older", before.alias("before_tn"),
                      after.alias("after_tn"), (after - before).alias("change"),
                      F.try_divide(after, before).alias("ratio"))


def discontinued_products(panel: DataFrame, products: DataFrame, idle_from: int = 201910, band: int = 3,
                          first: int = FIRST_PERIOD) -> DataFrame:
    """Products with no sales from ``idle_from`` on, paired with same-category
    launches whose first month is within ``band`` months of their last month.

    Each discontinued product is expanded to the ``2 * band + 1`` months of
    its band and equi-joined with launches on ``(category, first month)``."""
    cats = product_categories(products)
    spans = materialize(product_spans(panel).join(cats, "product_id", "left"))
    gone = spans.where(F.col("last_periodo") < idle_from).select("product_id", "last_periodo", "cat3")
    launches = spans.where((F.col("first_periodo") > first) & F.col("cat3").isNotNull()).select(
        "cat3", F.col("product_id").alias("replacement_id"),
        F.col("first_periodo").alias("replacement_first_periodo"))
    li = period_index("last_periodo")
    band_rows = gone.where(F.col("cat3").isNotNull()).select(
        "product_id", "cat3",
        F.explode(F.transform(F.sequence(li - band, li + band), index_to_period)).alias("replacement_first_periodo"))
    pairs = band_rows.join(launches, ["cat3", "replacement_first_periodo"]).select(
        "product_id", "replacement_id", "replacement_first_periodo")
    return gone.join(pairs, "product_id", "left").select(
        "product_id", "last_periodo", "cat3", "replacement_id", "replacement_first_periodo")


# ---------------------------------------------------------------- catalogue and months

def product_labels(products: DataFrame, sep: str = ", ") -> DataFrame:
    cols = ["product_id", "cat1", "cat2", "cat3", "brand", "sku_size", "descripcion"]
    label = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
    # Repeated catalogue rows are identical, so max picks the one label.
    return products.groupBy("product_id").agg(F.max(label).alias("label"))


def period_dates(sell_in: DataFrame) -> DataFrame:
    p = sell_in.select("periodo").distinct()
    return p.select("periodo", period_to_date("periodo").alias("month_start"),
                    period_to_timestamp("periodo").alias("month_ts"))


# ---------------------------------------------------------------- data quality

QUALITY_RULES = ["invalid_periodo", "null_tn", "negative_tn", "zero_tn", "null_request", "unknown_product",
                 "exact_repeat", "restated_key", "late_delivery"]


def quality_report(sell_in: DataFrame, products: DataFrame, late_days: int = 45) -> DataFrame:
    """Rows breaking each data rule of the delivered sell-in.

    Identical rows are counted first (a map-side partial count collapses
    copies before the shuffle, so a hot group of copies cannot skew a task),
    then the distinct versions of each key are counted, and every rule count
    is a sum weighted by the row counts, summed per product and then overall.
    Unknown products come from an anti join of the per-product sums with the
    catalogue."""
    valid = is_valid_period("periodo")
    late = valid & (F.col("loaded_at") > month_end_instant("periodo") + F.expr(f"INTERVAL {late_days} DAYS"))
    flags = {
        "invalid_periodo": ~valid,
        "null_tn": F.col("tn").isNull(),
        "negative_tn": F.col("tn") < 0,
        "zero_tn": F.col("tn") == 0,
        "null_request": F.col("cust_request_qty").isNull() | F.col("cust_request_tn").isNull(),
        "late_delivery": late,
    }
    keys = ["periodo", "customer_id", "product_id"]
    distinct = sell_in.groupBy(*sell_in.columns).agg(F.count("*").alias("_c"))
    per_key = distinct.groupBy(*keys).agg(
        F.sum("_c").alias("_rows"), F.count("*").alias("_versions"),
        *[F.sum(F.when(cond, F.col("_c")).otherwise(0)).alias(name) for name, cond in flags.items()])
    # Rule counts summed per product (a table of the catalogue's size), so
    # the totals and the unknown-product check need no second pass over keys.
    per_product = materialize(per_key.groupBy("product_id").agg(
        F.sum("_rows").alias("_rows"),
        *[F.sum(name).alias(name) for name in flags],
        F.sum(F.col("_rows") - F.col("_versions")).alias("exact_repeat"),
        F.count_if(F.col("_versions") >= 2).alias("restated_key"),
    ))
    totals = per_product.agg(
        F.sum("_rows").alias("_rows"),
        *[F.sum(name).alias(name) for name in list(flags) + ["exact_repeat", "restated_key"]])
    unknown = per_product.join(products.select("product_id"), "product_id", "left_anti") \
        .select(F.sum("_rows")).scalar()
    wide = totals.select(
        "_rows", *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in QUALITY_RULES if r != "unknown_product"],
        F.coalesce(unknown, F.lit(0)).cast("bigint").alias("unknown_product"))
    long = wide.unpivot("_rows", QUALITY_RULES, "rule", "n_rows")
    return long.select("rule", "n_rows", F.try_divide(F.col("n_rows").cast("double"), F.col("_rows")).alias("share"))


# ---------------------------------------------------------------- per-series simple forecasts

def customer_product_mean(current: DataFrame, lo: int = 201901, hi: int = 201912) -> DataFrame:
    """Mean 2019 tonnes per customer-product series over months present."""
    rows = current.where(F.col("periodo").between(lo, hi))
    return rows.groupBy("customer_id", "product_id").agg(F.avg("tn").alias("tn"))


def seasonal_naive_multistep(panel: DataFrame, h: int = 2, m: int = 12) -> DataFrame:
    """Per product and step after its last month, the value one season earlier."""
    if not 1 <= h <= m:
        raise ValueError("h must be between 1 and the season length")
    last = panel.groupBy("product_id").agg(F.max("periodo").alias("_t"))
    steps = last.select("product_id", "_t", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    steps = steps.select("product_id", "step", add_months("_t", F.col("step")).alias("periodo"),
                         add_months("_t", F.col("step") - m).alias("_src"))
    src = panel.select("product_id", F.col("periodo").alias("_src"), "tn")
    return steps.join(src, ["product_id", "_src"], "left").select("product_id", "step", "periodo", "tn")


def random_walk_drift(panel: DataFrame, h: int = 2) -> DataFrame:
    """Line from the first to the last observed value (positional), per step,
    clamped at zero."""
    agg = panel.groupBy("product_id").agg(
        F.min_by("tn", "periodo").alias("_y1"), F.max_by("tn", "periodo").alias("_yn"), F.count("*").alias("_n"))
    drift = F.when(F.col("_n") > 1, (F.col("_yn") - F.col("_y1")) / (F.col("_n") - 1)).otherwise(0.0)
    rows = agg.select("product_id", "_yn", drift.alias("_d"), F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    raw = F.col("_yn") + F.col("step") * F.col("_d")
    return rows.select("product_id", "step", raw.alias("raw"),
                       F.when(raw >= 0, raw).otherwise(0.0).alias("tn"))


def target_join_counts(panel: DataFrame, targets: DataFrame) -> DataFrame:
    """Row counts around the restriction of the panel to the targets."""
    t = targets.select("product_id")
    per_id = t.groupBy("product_id").agg(F.count("*").alias("_k"))
    panel_ids = panel.groupBy("product_id").agg(F.count("*").alias("_r"))
    joined = per_id.join(panel_ids, "product_id", "full")
    return joined.agg(
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("panel_rows"),
        F.coalesce(F.sum(F.col("_r") * F.col("_k")), F.lit(0)).cast("bigint").alias("inner_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_r"))), F.lit(0)).cast("bigint").alias("semi_rows"),
        F.count_if(F.col("_k").isNotNull() & F.col("product_id").isNotNull()).cast("bigint").alias("target_ids"),
        F.count_if(F.col("_k") > 1).cast("bigint").alias("duplicate_target_ids"),
        F.count_if(F.col("_k").isNotNull() & F.col("_r").isNull() & F.col("product_id").isNotNull()).cast("bigint")
        .alias("targets_without_sales"),
    )
