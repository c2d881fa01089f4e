"""The current sell-in: one row per month, customer and product.

Deliveries restate earlier rows (same key, later ``loaded_at``, different
``tn``) and sometimes repeat them exactly.  The current fact keeps, per key
``(periodo, customer_id, product_id)``, the row with the largest
``loaded_at``; among rows sharing that instant, the larger ``tn`` wins (NULL
last).  Months outside the history are left out.

The merge rule is a maximum over a total order, so it is associative,
commutative and idempotent: merging deliveries in any order or batch split,
or merging a delivery twice, gives the same table.  Incremental upserts and
streaming rely on this.

Plan: two hash aggregates, each with a map-side partial aggregate before
its shuffle - first per ``(key, loaded_at)`` to settle ties on the instant,
then per key with ``max_by(..., loaded_at)``, which is deterministic because
``loaded_at`` is now unique within the key.  The partial aggregates collapse
copies inside each map task, so a group of identical rows holding a third of
the table sends at most one row per task through the shuffle; hashing on
all key columns spreads a hot customer or product over every partition.
Analyses on product and month then shuffle only map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.functions.periods import FIRST_PERIOD, LAST_PERIOD, is_valid_period

KEYS = ["periodo", "customer_id", "product_id"]
PAYLOAD = ["plan_precios_cuidados", "cust_request_qty", "cust_request_tn"]
ALL_COLUMNS = KEYS + PAYLOAD + ["tn", "loaded_at"]


def valid_rows(sell_in: DataFrame, lo: int = FIRST_PERIOD, hi: int = LAST_PERIOD) -> DataFrame:
    """Rows whose month lies in the history ``[lo, hi]``."""
    return sell_in.where(F.col("periodo").between(lo, hi) & is_valid_period("periodo", lo, hi))


def current_sell_in(
    sell_in: DataFrame,
    columns: list[str] | None = None,
    lo: int = FIRST_PERIOD,
    hi: int = LAST_PERIOD,
) -> DataFrame:
    """Merge deliveries into the current fact.

    ``columns`` limits the output to the keys plus the listed columns
    (``tn`` and ``loaded_at`` are always available); analyses that only sum
    tonnes pass ``["tn"]`` so the shuffle carries five narrow columns.
    """
    wanted = ALL_COLUMNS if columns is None else [c for c in ALL_COLUMNS if c in set(columns) | set(KEYS)]
    payload = [c for c in PAYLOAD if c in wanted]
    rows = valid_rows(sell_in, lo, hi)

    if payload:
        # Among rows with the same instant the larger tn wins; a full-row
        # maximum makes the choice among identical-tn rows deterministic too.
        best = F.max(F.struct(F.col("tn"), *[F.col(c) for c in payload])).alias("_row")
        per_instant = rows.groupBy(*KEYS, "loaded_at").agg(best).select(
            *KEYS, "loaded_at", *[F.col(f"_row.{c}").alias(c) for c in ["tn"] + payload])
    else:
        per_instant = rows.groupBy(*KEYS, "loaded_at").agg(F.max("tn").alias("tn"))

    latest = per_instant.groupBy(*KEYS).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in payload + ["tn"]],
        F.max("loaded_at").alias("loaded_at"),
    )
    return latest.select(*[c for c in ALL_COLUMNS if c in set(wanted) | {"tn", "loaded_at"}])


def newest_versions(sell_in: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows of :func:`current_sell_in`, merged in one shuffle.

    Suits tables that are merged again and again, where shuffles weigh more than the
    sorting that a maximum of whole rows takes."""
    payload = [c for c in PAYLOAD if columns is None or c in columns]
    newest = F.max(F.struct("loaded_at", "tn", *payload)).alias("_row")
    return valid_rows(sell_in).groupBy(*KEYS).agg(newest).select(*KEYS, *[f"_row.{c}" for c in [*payload, "tn", "loaded_at"]])


def current_tonnes(sell_in: DataFrame, lo: int = FIRST_PERIOD, hi: int = LAST_PERIOD) -> DataFrame:
    """Current rows with a non-NULL ``tn``: ``(periodo, customer_id, product_id, tn)``.

    This is the input of every tonnage analysis; rows whose winning version
    has a NULL ``tn`` are ignored."""
    cur = current_sell_in(sell_in, ["tn"], lo, hi)
    return cur.where(F.col("tn").isNotNull()).select(*KEYS, "tn")


#: DuckDB text of the current sell-in, for tests of the queries built on it.
CURRENT_SELL_IN_SQL = """
SELECT periodo, customer_id, product_id, plan_precios_cuidados, cust_request_qty,
       cust_request_tn, tn, loaded_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY periodo, customer_id, product_id
           ORDER BY loaded_at DESC, tn DESC NULLS LAST, plan_precios_cuidados DESC NULLS LAST,
                    cust_request_qty DESC NULLS LAST, cust_request_tn DESC NULLS LAST) AS rn
  FROM sell_in
  WHERE periodo BETWEEN 201701 AND 201912 AND periodo % 100 BETWEEN 1 AND 12
) WHERE rn = 1
"""

#: Current rows with tonnes, as a DuckDB CTE body.
CURRENT_TONNES_SQL = f"SELECT periodo, customer_id, product_id, tn FROM ({CURRENT_SELL_IN_SQL}) WHERE tn IS NOT NULL"
