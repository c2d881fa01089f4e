"""Series tests and calibrated quantiles against plain versions and seeded series."""

import numpy as np
import pytest
from sellcast.plans import forecasts, series_models

PANEL = "product_id long, periodo int, tn double"


def month(i):
    return (2017 + i // 12) * 100 + i % 12 + 1


def to_panel(spark, series):
    return spark.createDataFrame([(k, month(i), float(v)) for k, y in series.items() for i, v in enumerate(y)], PANEL)


def plain_kpss(y):
    if len(y) < 3 or np.ptp(y) <= 1e-6:
        return None
    d, lags = y - y.mean(), int(4 * (len(y) / 100) ** 0.25)
    spread = d @ d + 2 * sum((1 - k / (lags + 1)) * (d[k:] @ d[:-k]) for k in range(1, lags + 1))
    return (d.cumsum() ** 2).sum() / len(y) / spread


def plain_tests(y):
    y = np.array(y, float)
    d, r, statistic, diffs = y - y.mean(), [], plain_kpss(y), 0
    if len(y) >= 24 and np.ptp(y) > 1e-6:
        r = [(d[k:] @ d[:-k]) / (d @ d) for k in range(1, 13)]
    at = y
    while diffs < 2 and (plain_kpss(at) or 0) > 0.463:
        at, diffs = np.diff(at), diffs + 1
    seasonal = bool(r) and abs(r[11]) > 1.645 * np.sqrt((1 + 2 * sum(x * x for x in r[:11])) / len(y))
    return len(y), r[11] if r else None, seasonal, statistic, diffs


def test_bands_hold_their_share_of_later_sales(spark, data_root):
    rows = series_models.calibrated_quantile_forecast(spark, f"{data_root}/sf0.1").toPandas()
    levels = rows[[f"q{i}" for i in range(10, 100, 10)]].to_numpy()
    assert len(rows) > 1000 and np.isfinite(levels).all() and (np.diff(levels) >= 0).all() and rows["mean"].notna().all()
    sold = rows[rows.actual.notna()]
    inside = ((sold.actual >= sold.q10) & (sold.actual <= sold.q90)).to_numpy()
    assert 0.75 <= inside.mean() <= 0.85, inside.mean()
    panel = forecasts.load_target_panel(spark, f"{data_root}/sf0.1").where("periodo <= 201910").toPandas()
    steadiness = panel.groupby("product_id").tn.agg(lambda tn: tn.std(ddof=0) / tn.mean())
    order = np.argsort(sold.product_id.map(steadiness).to_numpy(), kind="stable")
    for part in np.array_split(inside[order], 3):  # steady, middling and unsteady products
        assert 0.65 <= part.mean() <= 0.95, part.mean()
