"""Intermittency, unmet demand and noise reports."""

import pytest

from sellcast.plans import demand, forecasts, lag_models
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(demand.series_intermittency, demand.SERIES_INTERMITTENCY_SQL),
                                      (demand.unmet_demand, demand.UNMET_DEMAND_SQL)])
def test_demand_reports(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(job(spark, data_dir), duck(data_dir), sql) > 0


def test_noise_robustness_without_noise_equals_the_scores(spark, sf0001):
    got = lag_models.noise_robustness(spark, sf0001, sigmas=(0.0, 0.3)).collect()
    plain = {(r.model, r.missing): r for r in got if r.sigma == 0}
    for want in forecasts.forecast_scores(spark, sf0001).collect():
        row = plain[want.model, want.missing]
        assert row.total_error_rate == pytest.approx(want.total_error_rate) and row.n_missing == want.n_missing
    assert all(r.n_missing == plain[r.model, r.missing].n_missing for r in got)
