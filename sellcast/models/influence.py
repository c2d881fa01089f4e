"""What each training row does to a regression: holdout errors without it.

Rows are reduced to the triangular factor of their QR decomposition, which
holds all that a least-squares fit needs in as many rows as there are columns.
The fit without one row uses the factors of the rows before and after it, so
nothing is subtracted and a dominant row leaves no rounding error behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triangle(*rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.concatenate(rows), mode="r")


def solve(factor: np.ndarray) -> np.ndarray | None:
    """Coefficients of the last column on the others; ``None`` if these depend on each other."""
    x, y = factor[:, :-1], factor[:, -1]
    size = np.linalg.norm(x, axis=0)
    if len(x) < x.shape[1] or not size.all():
        return None
    u, s, v = np.linalg.svd(x / size, full_matrices=False)
    return (y @ u / s) @ v / size if s[-1] > 1e-6 * s[0] else None


def _matrix(column, width: int) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(-1, width)


def row_influence(train: DataFrame, holdout: DataFrame, features: list[str], label: str, key: str = "product_id",
                  parts: int | None = None) -> DataFrame:
    """(key, rmse_without, rmse_all) for every row of ``train``: the holdout
    error of the fit without that row, and of the fit on all rows.

    An error is null if its fit has fewer rows than terms or dependent columns,
    or if ``holdout`` is empty.  ``parts`` groups of rows, by default one for 500
    rows, are worked on in parallel; one small factor of each reaches the driver."""
    parts = parts or max(8, -(-train.count() // 500))
    width = len(features) + 2
    row = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in (*features, label)]).alias("x")

    def grouped(df):
        return df.select(F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"), F.col(key).cast("long").alias("key"), row).groupBy("part")

    def reduce(table: pa.Table) -> pa.Table:
        factor = triangle(_matrix(table["x"], width))
        return pa.table({"part": table["part"][:1], "n": pa.array([len(table)], pa.int64()), "factor": [factor.ravel().tolist()]})

    def factors(df):
        found = grouped(df).applyInArrow(reduce, "part long, n long, factor array<double>").collect()
        return {r["part"]: np.reshape(r["factor"], (-1, width)) for r in found}, sum(r["n"] for r in found)

    (known, n), (held, n_held) = factors(train), factors(holdout)
    nothing = np.zeros((0, width))
    test = triangle(nothing, *held.values()) if held else nothing

    def error(factor, rows: int) -> float | None:
        weights = solve(factor) if rows >= width - 1 and n_held else None
        return None if weights is None else float(np.linalg.norm(test @ np.r_[weights, -1.0]) / np.sqrt(n_held))

    everything = error(triangle(nothing, *known.values()), n) if known else None

    def leave_out(table: pa.Table) -> pa.Table:
        x, own = _matrix(table["x"], width), table["part"][0].as_py()
        after = [nothing]
        for i in range(len(x) - 1, 0, -1):
            after.append(triangle(after[-1], x[i:i + 1]))
        before = triangle(nothing, *(f for part, f in known.items() if part != own))
        errors = []
        for i in range(len(x)):
            errors.append(error(triangle(before, after[len(x) - 1 - i]), n - 1))
            before = triangle(before, x[i:i + 1])
        return pa.table({"key": table["key"], "rmse_without": pa.array(errors, pa.float64())})

    return grouped(train).applyInArrow(leave_out, "key long, rmse_without double").select(
        F.col("key").alias(key), "rmse_without", F.lit(everything).cast("double").alias("rmse_all"))
