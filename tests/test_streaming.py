"""Streaming jobs over a small hand-built delivery feed."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sellcast.operators.current import current_sell_in, newest_versions
from sellcast.sources.tables import SELL_IN_SCHEMA
from sellcast.streaming import deliveries

JAN_END = dt.datetime(2019, 2, 1)


def _batch(spark, rows):
    full = [(p, c, pr, 0, 1, tn, tn, ts) for (p, c, pr, tn, ts) in rows]
    return spark.createDataFrame(full, SELL_IN_SCHEMA)


@pytest.fixture()
def feed(spark):
    base = tempfile.mkdtemp(prefix="sellcast-stream-")
    batches = [
        [(201901, 1, 10, 5.0, JAN_END + dt.timedelta(days=3)),
         (201901, 1, 10, 5.0, JAN_END + dt.timedelta(days=3)),            # exact repeat
         (201901, 2, 10, 2.0, JAN_END + dt.timedelta(days=60, hours=5)),  # late: 60 whole days
         (201913, 3, 10, 1.0, JAN_END)],                                    # malformed month
        [(201901, 1, 10, 8.0, JAN_END + dt.timedelta(days=40)),           # restatement wins
         (201902, 4, 11, None, JAN_END + dt.timedelta(days=30))],          # NULL tonnes
        [(201901, 2, 10, 1.0, JAN_END + dt.timedelta(days=1))],           # older than stored row
    ]
    feed_dir = os.path.join(base, "feed")
    for rows in batches:
        _batch(spark, rows).coalesce(1).write.mode("append").parquet(feed_dir)
    all_rows = [r for b in batches for r in b]
    return base, feed_dir, _batch(spark, all_rows)


def test_stream_current_equals_batch_merge(spark, feed):
    base, feed_dir, all_rows = feed
    got = deliveries.stream_current_sell_in(spark, feed_dir, os.path.join(base, "current"),
                                            os.path.join(base, "ck1"), files_per_batch=1)
    want = current_sell_in(all_rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    tn = {(r.customer_id, r.periodo): r.tn for r in got.collect()}
    assert tn == {(1, 201901): 8.0, (2, 201901): 2.0, (4, 201902): None}


def test_stream_totals(spark, feed):
    base, feed_dir, _ = feed
    got = deliveries.stream_period_totals(spark, feed_dir, os.path.join(base, "current"),
                                          os.path.join(base, "totals"), os.path.join(base, "ck2"),
                                          files_per_batch=1)
    rows = {r.periodo: r for r in got.collect()}
    assert set(rows) == {201901}
    assert rows[201901].tn == 10.0 and rows[201901].n_rows == 2


def test_stream_late_rows(spark, feed):
    base, feed_dir, _ = feed
    got = deliveries.stream_late_deliveries(spark, feed_dir, os.path.join(base, "late"),
                                            os.path.join(base, "ck3"), files_per_batch=1).collect()
    assert [(r.customer_id, r.delay_days) for r in got] == [(2, 60)]


def test_emptied_month_leaves_the_totals(spark, tmp_path):
    feed = str(tmp_path / "feed")
    for tn, day in ((5.0, 3), (None, 9)):
        _batch(spark, [(201901, 1, 10, tn, JAN_END + dt.timedelta(days=day)),
                       (201902, 1, 10, 4.0, JAN_END + dt.timedelta(days=day))]).coalesce(1).write.mode("append").parquet(feed)
    paths = [str(tmp_path / x) for x in ("current", "totals", "checkpoint")]
    got = deliveries.stream_period_totals(spark, feed, *paths, files_per_batch=1)
    assert [(r.periodo, r.tn) for r in got.collect()] == [(201902, 4.0)]


def test_feed_without_valid_rows_gives_empty_totals(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _batch(spark, [(201913, 1, 10, 5.0, JAN_END)]).write.parquet(feed)
    paths = [str(tmp_path / x) for x in ("current", "totals", "checkpoint")]
    assert deliveries.stream_period_totals(spark, feed, *paths).isEmpty()


def test_deliveries_are_merged_in_one_shuffle(spark):
    rows = _batch(spark, [(201901, 1, 10, 5.0, JAN_END), (201901, 1, 10, 8.0, JAN_END), (201901, 1, 10, None, JAN_END + dt.timedelta(days=1)),
                          (201901, 2, 10, None, JAN_END), (201901, 2, 10, 3.0, JAN_END)])
    merged = newest_versions(rows)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.customer_id, r.tn) for r in merged.collect()) == [(1, None), (2, 3.0)]
    assert merged.columns == current_sell_in(rows).columns and sorted(merged.collect(), key=str) == sorted(current_sell_in(rows).collect(), key=str)


def test_totals_read_only_tonnes(spark, tmp_path, monkeypatch):
    """Requested amounts and plans stay out of the merge behind the totals."""
    read, seen = deliveries.totals_of, []
    monkeypatch.setattr(deliveries, "totals_of", lambda rows: seen.append(set(rows.columns)) or read(rows))
    feed, *paths = (str(tmp_path / x) for x in ("feed", "current", "totals", "checkpoint"))
    _batch(spark, [(201901, 1, 10, 5.0, JAN_END)]).write.parquet(feed)
    assert [r.tn for r in deliveries.stream_period_totals(spark, feed, *paths).collect()] == [5.0]
    assert seen == [{"periodo", "customer_id", "product_id", "tn", "loaded_at"}]
