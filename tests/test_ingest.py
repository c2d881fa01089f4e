"""Ingest, the persistent current table and the restartable forecast run."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sellcast.operators.current import current_sell_in
from sellcast.plans import ingest
from sellcast.sources import tables
from tests.oracle import assert_same, duck


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="sellcast-test-"), name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_partitions_input(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    base = _fresh("ingest")
    good = ingest.ingest_sell_in(spark, data_dir, base)
    assert_same(good, duck(data_dir), ingest.INGEST_SELL_IN_SQL)
    bad = spark.read.parquet(os.path.join(base, "quarantine"))
    raw = tables.sell_in(spark, data_dir)
    both = good.unionByName(bad.drop("reason"))
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= set(ingest.INGEST_RULES)
    # Stored sorted by product, month, customer.
    keys = [tuple(r) for r in spark.read.parquet(os.path.join(base, "sell_in"))
            .select("product_id", "periodo", "customer_id").collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_table_matches_merge(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cur = ingest.current_sell_in(spark, data_dir, _fresh("current"))
    assert_same(cur, duck(data_dir), ingest.CURRENT_SELL_IN_QUERY_SQL)


def test_resume_equals_uninterrupted(spark, data_root):
    data_dir = f"{data_root}/odd"
    folder = _fresh("fc")
    partial = ingest.resume_forecast_job(spark, data_dir, folder, batches=4, max_batches=2)
    assert partial.where(F.col("tn").isNull()).count() > 0
    resumed = ingest.resume_forecast_job(spark, data_dir, folder, batches=4)
    assert_same(resumed, duck(data_dir), ingest.RESUME_FORECAST_SQL)
    once = ingest.resume_forecast_job(spark, data_dir, _fresh("fc2"))
    assert resumed.exceptAll(once).count() == 0 and once.exceptAll(resumed).count() == 0
    fresh = ingest.resume_forecast_job(spark, data_dir, folder, fresh=True)
    assert fresh.exceptAll(once).count() == 0
