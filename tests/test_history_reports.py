"""Reports over time against SQL, and panel versions."""

import pytest

from sellcast.plans import history_reports as reports
from sellcast.plans import panel_history
from sellcast.sources import tables
from tests.oracle import assert_same, duck

JOBS = [(reports.sales_by_hierarchy, reports.SALES_BY_HIERARCHY_SQL),
        (reports.customer_retention, reports.CUSTOMER_RETENTION_SQL),
        (reports.month_completeness, reports.MONTH_COMPLETENESS_SQL),
        (reports.new_product_forecast, reports.NEW_PRODUCT_FORECAST_SQL),
        (panel_history.panel_table_versions, panel_history.PANEL_TABLE_VERSIONS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS)
def test_reports_equal_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(job(spark, data_dir), duck(data_dir), sql, abs_=1e-7) > 0


def test_merging_tasks_follow_the_deliveries(spark, data_root, monkeypatch):
    """More deliveries are merged by more tasks, each with a bounded share, with the same result."""
    data_dir = f"{data_root}/odd"
    whole = sorted(reports.month_completeness(spark, data_dir).select("periodo", "days", "known_share").collect())
    monkeypatch.setattr(reports, "ROWS_TOGETHER", 20, raising=False)
    split = reports.month_completeness(spark, data_dir)
    tasks = tables.sell_in(spark, data_dir).count() // 20 + 1
    assert tasks > 8 and f", {tasks})" in split._jdf.queryExecution().executedPlan().toString()
    for a, b in zip(whole, sorted(split.select("periodo", "days", "known_share").collect()), strict=True):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2])
