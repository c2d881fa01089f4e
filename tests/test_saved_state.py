"""Runs that stop and go on, and tables that are replaced under their readers."""

import shutil

import pytest
from pyspark.sql import functions as F

from sellcast.plans import saved_fits

PANEL = "product_id long, periodo int, tn double"


def months(n):
    return [(2017 + i // 12) * 100 + i % 12 + 1 for i in range(n)]


@pytest.fixture(scope="module")
def panel(spark):
    lengths = {1: 36, 2: 36, 3: 20, 4: 9, 5: 3, 6: 1, 7: 30, 8: 14}
    return spark.createDataFrame([(k, p, 10.0 * k + i % 12 + (k * i * i) % 7) for k, n in lengths.items()
                                  for i, p in enumerate(months(n))], PANEL)


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6, 7, 8, 99, None)], "product_id long")


@pytest.fixture()
def fitted(monkeypatch):
    """The products that were really fitted, in order."""
    seen, fit = [], saved_fits.arima_forecasts

    def watched(panel, **options):
        seen.extend(r[0] for r in panel.select("product_id").distinct().collect())
        return fit(panel, **options)

    monkeypatch.setattr(saved_fits, "arima_forecasts", watched)
    return seen


def results(df):
    return {r.product_id: (r.tn, r.model, r.n_months, r.reused) for r in df.collect()}


def test_stopped_run_fits_only_what_is_left(spark, panel, targets, fitted, tmp_path):
    series = saved_fits.target_series(panel, targets)
    whole = results(saved_fits.fit_saved(series, str(tmp_path / "whole"), "a"))
    assert sorted(fitted) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert [whole[i][1:] for i in (1, 5, 99)] == [("seasonal", 36, False), ("nonseasonal", 3, False), (None, 0, False)]
    assert all((tn is None) == (n == 0) for tn, _, n, _ in whole.values()) and len(whole) == 9
    fitted.clear()
    part = results(saved_fits.fit_saved(series, str(tmp_path / "parts"), "a", batches=4, most_batches=2))
    first = sorted(fitted)
    assert 0 < len(first) < 8 and {i for i, r in part.items() if r[0] is not None} == set(first)
    for _ in range(2):  # the second time nothing is left
        assert results(saved_fits.fit_saved(series, str(tmp_path / "parts"), "a", batches=3)) == whole
    assert sorted(fitted) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_a_batch_lost_while_it_is_saved_is_fitted_again(spark, panel, targets, monkeypatch, tmp_path):
    series, fit, calls = saved_fits.target_series(panel, targets), saved_fits.arima_forecasts, []

    def failing(panel, **options):
        calls.append(1)
        found = fit(panel, **options)
        return found if len(calls) != 2 else found.withColumn("tn", F.raise_error(F.lit("executor lost")).cast("double"))

    monkeypatch.setattr(saved_fits, "arima_forecasts", failing)
    with pytest.raises(Exception, match="executor lost"):
        saved_fits.fit_saved(series, str(tmp_path / "fits"), "a", batches=2)
    again = results(saved_fits.fit_saved(series, str(tmp_path / "fits"), "a", batches=2))
    monkeypatch.undo()
    assert again == results(saved_fits.fit_saved(series, str(tmp_path / "whole"), "a"))


def test_later_deliveries_cost_only_their_targets(spark, panel, targets, fitted, tmp_path):
    folder = str(tmp_path / "fits")
    old = results(saved_fits.fit_saved(saved_fits.target_series(panel, targets), folder, "old"))
    fitted.clear()
    news = panel.withColumn("tn", F.col("tn") + F.when(F.col("product_id") == 3, 0.5).otherwise(1e-9)) \
        .unionByName(spark.createDataFrame([(4, 201710, 5.0)], PANEL)).where("product_id <> 7 or periodo > 201701")
    found = results(saved_fits.fit_saved(saved_fits.target_series(news, targets), folder, "new"))
    assert sorted(fitted) == [3, 4, 7]
    assert {i for i, r in found.items() if r[3]} == {1, 2, 5, 6, 8}
    assert all(found[i][:3] == old[i][:3] for i in (1, 2, 5, 6, 8, 99)) and found[3][0] != old[3][0]


def test_submission_is_written_and_complete(spark, odd_dir, tmp_path):
    found = saved_fits.resumable_arima_submission(spark, odd_dir, str(tmp_path / "fits"), str(tmp_path / "out.csv"), batches=2)
    rows = results(found)
    assert {n == 0 for _, _, n, _ in rows.values()} == {tn is None for tn, _, _, _ in rows.values()}
    assert any(r[3] for r in rows.values()) and not all(r[3] for r in rows.values())
    written = spark.read.option("header", True).csv(str(tmp_path / "out.csv"))
    assert written.columns == ["product_id", "tn"] and written.count() == sum(r[0] is not None for r in rows.values())


def values(df):
    return sorted(r.id for r in df.collect())
