"""Distributed ranks and running shares against a brute-force computation,
with a third of the rows tied on one value and ties across range bounds."""

import numpy as np
import pandas as pd
import pytest

from sellcast.operators import ranking


def _shares(spark, n=900, seed=4):
    rng = np.random.default_rng(seed)
    tn = rng.integers(1, 60, n).astype(float)
    tn[: n // 3] = 25.0  # one value held by a third of the rows
    tn[n // 3: n // 3 + 30] = 7.0
    pdf = pd.DataFrame({"customer_id": rng.permutation(n).astype("int64") + 1, "tn": tn})
    pdf["share"] = pdf.tn * 100.0 / pdf.tn.sum()
    return spark.createDataFrame(pdf).repartition(7), pdf


def _brute(pdf):
    out = pdf.sort_values(["tn", "customer_id"], ascending=[False, True]).reset_index(drop=True)
    out["rank"] = np.arange(1, len(out) + 1)
    out["cum_share"] = [pdf.share[pdf.tn >= v].sum() for v in out.tn]
    out["before"] = out.share.cumsum() - out.share
    return out.set_index("customer_id")


def test_ranked_shares(spark):
    df, pdf = _shares(spark)
    want = _brute(pdf)
    got = ranking.ranked_shares(df, "customer_id").toPandas().set_index("customer_id")
    assert (got["rank"] == want.loc[got.index, "rank"]).all()
    assert np.allclose(got.cum_share, want.loc[got.index, "cum_share"], rtol=1e-12, atol=1e-9)
    assert np.allclose(got._share_before, want.loc[got.index, "before"], rtol=1e-12, atol=1e-9)
    assert sorted(got["rank"]) == list(range(1, len(pdf) + 1))


@pytest.mark.parametrize("k", [5, 40, 400, 2000])
def test_top_and_bottom(spark, k):
    df, pdf = _shares(spark)
    want = _brute(pdf)
    top = ranking.top_shares(df, "customer_id", k).toPandas().set_index("customer_id")
    assert len(top) == min(k, len(pdf))
    assert (top["rank"] == want.loc[top.index, "rank"]).all()
    assert np.allclose(top.cum_share, want.loc[top.index, "cum_share"], rtol=1e-12, atol=1e-9)
    bottom = ranking.bottom_shares(df, "customer_id", k).toPandas().set_index("customer_id")
    assert len(bottom) == min(k, len(pdf))
    assert set(bottom["rank"]) == set(range(len(pdf) - len(bottom) + 1, len(pdf) + 1))
    assert (bottom["rank"] == want.loc[bottom.index, "rank"]).all()
    assert np.allclose(bottom.cum_share, want.loc[bottom.index, "cum_share"], rtol=1e-12, atol=1e-9)


def test_ranked_shares_by_group(spark):
    """One group holds most rows and one value many of them; the shares of one group are unknown."""
    _, pdf = _shares(spark)
    pdf["cat"] = np.where(pdf.customer_id % 7 == 0, "b", np.where(pdf.customer_id % 11 == 0, None, "a"))
    pdf.loc[pdf.customer_id % 49 == 0, "cat"] = "c"
    rows = [(c, int(k), float(v), None if c == "c" else float(x)) for c, k, v, x in zip(pdf.cat, pdf.customer_id, pdf.tn, pdf.share)]
    df = spark.createDataFrame(rows, "cat string, customer_id bigint, tn double, share double").repartition(7)
    got = {r.customer_id: r for r in ranking.ranked_shares_by_group(df, "cat", "customer_id", "tn").collect()}
    assert len(got) == len(pdf)
    for cat in ("a", "b", "c", None):
        part = pdf[pdf.cat.isna()] if cat is None else pdf[pdf.cat == cat]
        for k, want in _brute(part).iterrows():
            assert got[k]["rank"] == want["rank"]
            assert got[k].cum_share is None if cat == "c" else abs(got[k].cum_share - want.cum_share) < 1e-9
