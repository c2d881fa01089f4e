"""The current sell-in merge on hand-built rows, order and partition laws,
month helpers, and plan shape checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellcast.functions.columns import clamp_non_negative, normalize_category
from sellcast.functions.periods import add_months, is_valid_period, period_to_date
from sellcast.operators.current import current_sell_in, current_tonnes
from sellcast.operators.panel import category_series, monthly_panel
from sellcast.plans import exploration, forecasts
from sellcast.sources.tables import SELL_IN_SCHEMA

T0 = dt.datetime(2019, 2, 3, 10, 0, 0)


def _rows(spark, rows):
    full = [(p, c, pr, 0, 1, tn, tn, ts) for (p, c, pr, tn, ts) in rows]
    return spark.createDataFrame(full, SELL_IN_SCHEMA)


def test_latest_delivery_wins_and_ties(spark):
    later = T0 + dt.timedelta(days=30)
    df = _rows(spark, [
        (201901, 1, 10, 5.0, T0), (201901, 1, 10, 7.0, later),          # restatement: 7 wins
        (201901, 2, 10, 3.0, T0), (201901, 2, 10, 4.0, T0),             # same instant: larger tn wins
        (201901, 3, 10, None, T0), (201901, 3, 10, 2.0, T0),            # same instant: NULL loses
        (201901, 4, 10, None, later), (201901, 4, 10, 9.0, T0),         # latest is NULL: row stays NULL
        (201913, 5, 10, 1.0, T0), (None, 6, 10, 1.0, T0),               # malformed months are dropped
    ])
    got = {(r.customer_id): r.tn for r in current_sell_in(df).collect()}
    assert got == {1: 7.0, 2: 4.0, 3: 2.0, 4: None}
    assert {r.customer_id for r in current_tonnes(df).collect()} == {1, 2, 3}


def test_hot_group_of_copies(spark):
    # One key repeated as identical copies holds most of the rows.
    copies = [(201905, 7, 70, 1.5, T0)] * 3000
    others = [(201905, c, 71, float(c), T0) for c in range(1000)]
    df = _rows(spark, copies + others).repartition(16)
    panel = {(r.product_id, r.periodo): r.tn for r in monthly_panel(df).collect()}
    assert panel[(70, 201905)] == 1.5
    assert panel[(71, 201905)] == pytest.approx(sum(range(1000)))


def test_order_and_partitioning_do_not_matter(spark, data_root):
    raw = spark.read.schema(SELL_IN_SCHEMA).parquet(f"{data_root}/odd/sell_in.parquet")
    a = {(r.product_id, r.periodo): r.tn for r in monthly_panel(raw).collect()}
    b = {(r.product_id, r.periodo): r.tn for r in monthly_panel(raw.orderBy(F.rand(3)).repartition(13)).collect()}
    assert a.keys() == b.keys()
    # Sums of doubles may differ in the last bits with the summation order.
    for k, v in a.items():
        assert b[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_merge_is_idempotent_and_split_invariant(spark, data_root):
    raw = spark.read.schema(SELL_IN_SCHEMA).parquet(f"{data_root}/odd/sell_in.parquet")
    once = current_sell_in(raw)
    twice = current_sell_in(once.unionByName(raw))
    x, y = raw.randomSplit([0.3, 0.7], seed=11)
    split = current_sell_in(current_sell_in(x).unionByName(current_sell_in(y)))
    for other in (twice, split):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0


def test_category_case_and_spacing_do_not_matter(spark):
    panel = spark.createDataFrame([(1, 201901, 2.0), (2, 201901, 3.0)], "product_id bigint, periodo int, tn double")
    products = spark.createDataFrame(
        [(1, None, None, "  Caldo   Líquido ", None, None, "x"), (2, None, None, "caldo líquido", None, None, "y")],
        "product_id bigint, cat1 string, cat2 string, cat3 string, brand string, sku_size int, descripcion string")
    rows = category_series(panel, products).collect()
    assert [(r.cat3, r.tn, r.n_products) for r in rows] == [("caldo líquido", 5.0, 2)]


def test_month_helpers(spark):
    df = spark.createDataFrame([(201912,), (201713,), (20191,), (None,), (201901,)], "p int")
    got = df.select("p", add_months("p", 2).alias("a"), is_valid_period("p").alias("v"),
                    period_to_date("p").alias("d")).collect()
    by = {r.p: r for r in got}
    assert by[201912].a == 202002 and by[201901].a == 201903
    assert by[201912].v and not by[201713].v and not by[20191].v and not by[None].v
    assert by[201713].d is None and by[201901].d == dt.date(2019, 1, 1)
    clamp = spark.createDataFrame([(-1.0,), (float("nan"),), (None,), (2.0,)], "x double") \
        .select(clamp_non_negative("x").alias("c")).collect()
    assert [r.c for r in clamp] == [0.0, 0.0, None, 2.0]
    norm = spark.createDataFrame([(" A  b ",), (None,)], "c string").select(normalize_category("c").alias("n")).collect()
    assert [r.n for r in norm] == ["a b", None]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_shuffles_are_pre_aggregated(spark, data_root):
    plan = _plan(forecasts.monthly_panel(spark, f"{data_root}/sf0.01"))
    assert "REPARTITION_BY_COL" not in plan
    assert plan.count("Exchange hashpartitioning") == plan.count("partial_")
    assert "Python" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [exploration.customer_cumulative_share, exploration.product_pareto])
def test_rankings_read_the_fact_table_once(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "sell_in.parquet" not in plan
