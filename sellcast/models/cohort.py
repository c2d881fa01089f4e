"""The training products with which a pooled regression forecasts best.

The search starts from all products and moves single ones out or in as long as
that lowers the error on the holdout rows.  What each move would do follows from
one small matrix of the fitted rows, so a turn is one pass over the training table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.models.influence import solve, triangle
from sellcast.session import materialize


def _products(rows: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Sum of the outer products of ``row``, and the number of rows; one matrix of each task reaches the driver."""
    def run(batches):
        total, n = np.zeros((width, width)), 0
        for b in batches:
            x = np.array(b.column(0).to_pylist(), float).reshape(-1, width)
            total, n = total + x.T @ x, n + len(x)
        yield pa.record_batch([pa.array([total.ravel().tolist()]), pa.array([n], pa.int64())], ["x", "n"])

    parts = rows.select("row").mapInArrow(run, "x array<double>, n long").collect()
    return sum((np.reshape(p["x"], (width, width)) for p in parts), np.zeros((width, width))), sum(p["n"] for p in parts)


class Moves:
    """Holdout errors after adding or leaving out single rows.

    ``fitted``: outer products of the rows fitted on; ``factor``: triangular factor of the holdout rows."""

    def __init__(self, fitted: np.ndarray, n: int, factor: np.ndarray):
        self.fitted, self.n, self.factor = fitted, n, factor

    def errors(self, rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Error (root of the summed squares) after each row alone is added (1) or left out (-1); infinite if no fit is left."""
        x, y, size = rows[:, :-1], rows[:, -1], np.sqrt(np.diag(self.fitted)[:-1])
        if self.n < x.shape[1] or not size.all():
            return np.full(len(rows), np.inf)
        inverse = np.linalg.pinv(self.fitted[:-1, :-1] / np.outer(size, size), 1e-12) / np.outer(size, size)
        weights = inverse @ self.fitted[:-1, -1]
        toward = x @ inverse
        stays = 1 + signs * (toward * x).sum(1)
        ok = (stays > 1e-9) & (self.n + signs >= x.shape[1])
        moved = weights + (signs * (y - x @ weights) / np.where(ok, stays, 1))[:, None] * toward
        return np.where(ok, np.linalg.norm(np.c_[moved, np.full(len(moved), -1.0)] @ self.factor.T, axis=1), np.inf)

    def move(self, row: np.ndarray, sign: int) -> None:
        self.fitted, self.n = self.fitted + sign * np.outer(row, row), self.n + sign


def best_cohort(train: DataFrame, holdout: DataFrame, features: list[str], label: str, key: str = "product_id",
                gain: float = 5e-4, together: int = 200) -> DataFrame:
    """(key, chosen, cohort_rmse, all_rmse) for every row of ``train``.

    No single product left out of the cohort or added to it lowers its error by a
    share of more than ``gain``, which also ends the search.  Each turn looks at the
    ``together`` most promising moves.  The cohort is chosen by its error on ``holdout``, so expect a
    larger one on other months.  Without any fit all products are chosen and the errors are null."""
    width = len(features) + 2
    row = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in (*features, label)]).alias("row")
    rows = materialize(train.select(F.col(key).cast("long").alias("key"), row, F.lit(True).alias("chosen")))

    def factor_of(table: DataFrame) -> tuple[np.ndarray, int]:
        def run(batches):
            factor, n = np.zeros((0, width)), 0
            for b in batches:
                x = np.array(b.column(0).to_pylist(), float).reshape(-1, width)
                factor, n = triangle(factor, x), n + len(x)
            yield pa.record_batch([pa.array([factor.ravel().tolist()], pa.list_(pa.float64())), pa.array([n], pa.int64())], ["x", "n"])

        parts = table.select("row").mapInArrow(run, "x array<double>, n long").collect()
        return triangle(np.zeros((0, width)), *(np.reshape(p["x"], (-1, width)) for p in parts)), sum(p["n"] for p in parts)

    held, n_held = factor_of(holdout.select(row))

    def error(table: DataFrame) -> float | None:
        factor, n = factor_of(table)
        weights = solve(factor) if n >= width - 1 and n_held else None
        return None if weights is None else float(np.linalg.norm(held @ np.r_[weights, -1.0]) / np.sqrt(n_held))

    everything = best = error(rows)
    while best is not None:
        state = Moves(*_products(rows.where("chosen"), width), held)

        def judged(batches, state=state):
            for b in batches:
                x = np.array(b.column(1).to_pylist(), float).reshape(-1, width)
                signs = np.where(b.column(2).to_numpy(zero_copy_only=False), -1, 1)
                yield pa.record_batch([b.column(0), b.column(1), b.column(2), pa.array(state.errors(x, signs))], ["key", "row", "chosen", "error"])

        now = best * np.sqrt(n_held)
        moves = rows.mapInArrow(judged, "key long, row array<double>, chosen boolean, error double") \
            .where(F.col("error") < now * (1 - gain)).orderBy("error", "key").limit(together).collect()
        moved = []
        for m in moves:  # each is looked at again after those before it
            x, sign = np.array([m["row"]]), -1 if m["chosen"] else 1
            after = float(state.errors(x, np.array([sign]))[0])
            if after < now * (1 - gain):
                state.move(x[0], sign)
                moved.append(m["key"])
                now = after
        if not moved:
            break
        changed = materialize(rows.withColumn("chosen", F.col("chosen") != F.col("key").isin(moved)))
        found = error(changed.where("chosen"))
        if found is None or found >= best:  # rounding, not gain
            break
        rows, best = changed, found
    return rows.select(F.col("key").alias(key), "chosen", F.lit(best).cast("double").alias("cohort_rmse"),
                       F.lit(everything).cast("double").alias("all_rmse"))
