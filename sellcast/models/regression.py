"""Pooled ordinary least squares on lag features.

One Spark aggregate computes the sufficient statistics of the regression -
the cross-product matrix ``X'X``, ``X'y``, ``y'y`` and the row count - with
map-side partial sums, so only a ``(p+1) x (p+1)`` matrix reaches the
driver whatever the number of rows.  The driver solves the normal equations
with NumPy, checks the rank, and derives standard errors, t values,
two-sided p values (Student's t, computed from the regularised incomplete
beta function) and R squared.  The residual sum of squares is computed by a
second distributed pass with the coefficients as literals, which avoids the
cancellation of the expanded form.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from sellcast.session import materialize

FIT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()),
])


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p value of Student's t with ``dof`` degrees of freedom."""
    if not math.isfinite(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def t_quantile(dof: float, outside: float = 0.05) -> float:
    """The value that Student's t passes in size with probability ``outside``, by bisection."""
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, dof) > outside:
        hi *= 2
    while lo < (mid := (lo + hi) / 2) < hi:
        lo, hi = (mid, hi) if t_two_sided_p(mid, dof) > outside else (lo, mid)
    return hi


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Probability that an F variable with ``d1`` and ``d2`` degrees of freedom exceeds ``f``."""
    return betainc(d2 / 2, d1 / 2, d2 / (d2 + d1 * f))


def normal_equations(df: DataFrame, features: list[str], label: str) -> tuple[np.ndarray, np.ndarray, float, int]:
    """``X'X``, ``X'y``, ``y'y`` and ``n`` with an intercept column, in one aggregate."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    p = len(cols)
    exprs = [F.count("*").alias("n"), F.sum(y * y).alias("yy")]
    for i in range(p):
        exprs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
        for j in range(i, p):
            exprs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
    row = df.agg(*exprs).first()
    n = int(row["n"])
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    if n:
        for i in range(p):
            xty[i] = row[f"xy_{i}"]
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    return xtx, xty, float(row["yy"] or 0.0), n


def _solve(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray | None:
    """Solve the normal equations, or ``None`` when the columns are linearly
    dependent.  Columns are scaled to unit length first, so the rank test
    and the solve do not suffer from the scale of the data."""
    d = np.sqrt(np.diag(xtx))
    if np.any(d <= 0):
        return None
    scaled = xtx / np.outer(d, d)
    eig = np.linalg.eigvalsh(scaled)
    if eig.min() <= 1e-12 * eig.max():
        return None
    return np.linalg.solve(scaled, xty / d) / d


def ols_fit(train: DataFrame, features: list[str], label: str = "clase") -> DataFrame:
    """Fit ``label ~ 1 + features`` and return one row per term
    (``intercept`` first), with coefficient statistics and goodness of fit."""
    spark = train.sparkSession
    terms = ["intercept"] + list(features)
    p = len(terms)
    xtx, xty, _, n = normal_equations(train, features, label)
    rows = [[t, None, None, None, None, n, None, None] for t in terms]
    beta = _solve(xtx, xty) if n >= p else None
    if beta is not None:
        pred = F.lit(float(beta[0]))
        for b, f in zip(beta[1:], features):
            pred = pred + F.lit(float(b)) * F.col(f)
        resid = F.col(label) - pred
        stats = train.agg(F.sum(resid * resid).alias("rss"),
                          F.sum(F.pow(F.col(label) - F.lit(xty[0] / n), 2)).alias("tss")).first()
        rss, tss = float(stats["rss"]), float(stats["tss"])
        r2 = 1.0 - rss / tss if tss > 0 else None
        dof = n - p
        adj = 1.0 - (1.0 - r2) * (n - 1) / dof if (r2 is not None and dof > 0) else None
        d = np.sqrt(np.diag(xtx))
        cov = np.linalg.inv(xtx / np.outer(d, d)) / np.outer(d, d) * (rss / dof) if dof > 0 else None
        for i, t in enumerate(terms):
            coef = float(beta[i])
            se = tv = pv = None
            if cov is not None and cov[i, i] > 0:
                se = math.sqrt(cov[i, i])
                tv = coef / se
                pv = t_two_sided_p(tv, dof)
            rows[i] = [t, coef, se, tv, pv, n, r2, adj]
    return spark.createDataFrame(rows, FIT_SCHEMA)


SUMMARY = ("ci_low", "ci_high", "f_statistic", "f_p_value", "log_likelihood", "aic", "bic", "durbin_watson", "skew", "kurtosis")


def ols_summary(train: DataFrame, features: list[str], label: str = "clase", order: str = "product_id") -> DataFrame:
    """One row per term: its 95% confidence interval, and on every row the F
    test of all slopes, information criteria and residual checks.

    Residuals are compared with their neighbour by ``order`` within ranges of
    it; the ends of the ranges, one row each, are joined up on the driver.  All
    but the coefficients is null without a degree of freedom or with dependent
    columns, and so are the checks that a fit without any error leaves undefined."""
    spark, schema = train.sparkSession, "term string, coef double, " + ", ".join(f"{c} double" for c in SUMMARY)
    train = materialize(train)
    fit = ols_fit(train, features, label).collect()
    n, p = fit[0]["n_obs"], len(fit)
    if n <= p or fit[0]["coef"] is None:
        return spark.createDataFrame([(r["term"], r["coef"], *[None] * len(SUMMARY)) for r in fit], schema)
    e = F.col(label) - sum((F.lit(r["coef"]) * F.col(r["term"]) for r in fit[1:]), F.lit(fit[0]["coef"]))
    ranged = materialize(train.select(order, label, e.alias("e")).repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    step = F.col("e") - F.lag("e").over(Window.partitionBy("part").orderBy(order))
    parts = ranged.withColumn("step", step).groupBy("part").agg(
        F.min_by("e", order).alias("first"), F.max_by("e", order).alias("last"), F.sum(F.col("step") ** 2).alias("steps"),
        *[F.sum(F.col("e") ** k).alias(f"s{k}") for k in range(1, 5)]).orderBy("part").collect()
    m1, m2, m3, m4 = (math.fsum(r[f"s{k}"] for r in parts) / n for k in range(1, 5))
    total = train.agg(F.var_pop(label)).first()[0] * n
    steps = math.fsum([r["steps"] or 0.0 for r in parts] + [(b["first"] - a["last"]) ** 2 for a, b in zip(parts, parts[1:])])
    rss, common = m2 * n, [None] * 8
    if rss > 0:
        f = (total - rss) / (p - 1) / (rss / (n - p))
        likelihood = -n / 2 * (math.log(2 * math.pi * m2) + 1)
        spread = m2 - m1 ** 2
        common = [f, f_upper_p(f, p - 1, n - p), likelihood, 2 * p - 2 * likelihood, p * math.log(n) - 2 * likelihood, steps / rss,
                  (m3 - 3 * m1 * m2 + 2 * m1 ** 3) / spread ** 1.5,
                  (m4 - 4 * m1 * m3 + 6 * m1 ** 2 * m2 - 3 * m1 ** 4) / spread ** 2]
    reach = t_quantile(n - p)
    return spark.createDataFrame([(r["term"], r["coef"], r["coef"] - reach * (r["std_error"] or 0.0),
                                   r["coef"] + reach * (r["std_error"] or 0.0), *common) for r in fit], schema)


def coefficients(fit: DataFrame) -> dict[str, float] | None:
    """Coefficients of a fit table by term (a handful of rows), or ``None``
    when the fit is degenerate."""
    coefs = {r["term"]: r["coef"] for r in fit.select("term", "coef").collect()}
    if any(v is None for v in coefs.values()):
        return None
    return coefs


def ols_predict(lags: DataFrame, coefs: dict[str, float] | None, features: list[str], keys=("product_id",)) -> DataFrame:
    """The fitted linear value per row, keeping the keys (not clamped)."""
    keys = list(keys)
    if coefs is None:
        return lags.where(F.lit(False)).select(*keys, F.lit(None).cast("double").alias("tn"))
    pred = F.lit(coefs["intercept"])
    for f in features:
        pred = pred + F.lit(coefs[f]) * F.col(f)
    return lags.select(*keys, pred.alias("tn"))
