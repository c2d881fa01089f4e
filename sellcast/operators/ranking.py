"""Shares, ranks and running shares without a global single-partition window.

``row_number() OVER (ORDER BY ...)`` and ``sum() OVER (ORDER BY ...)`` with no
partition clause move every row into one task.  For a ranking of all
customers or products this module uses a distributed prefix scan instead:

1. range-partition the rows by the sort order and checkpoint them, which
   fixes which partition each row belongs to (range bounds come from a
   sample and could differ if the input were recomputed);
2. count and sum each partition - one small row per partition;
3. turn those into exclusive offsets with a window over the partition
   summaries (as many rows as partitions) and broadcast them;
4. number and sum rows inside each partition with a partitioned window and
   add the offsets.

Running shares where tied values share one value (a RANGE frame) take the
running sum at the last tie of their range.  Ties that go on in later ranges
take it from there, by way of a table with one row per range.  So a value held
by a third of all rows stays spread over many tasks.

Top-k and bottom-k reports sort with ``limit`` (Spark keeps k rows per task
and merges them) and settle ties at the cut with scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sellcast.session import ensure_checkpoint_dir


def prefix_scan(df: DataFrame, order, sums=(), position: str = "_pos", keep_part: bool = False) -> DataFrame:
    """Add a 1-based ``position`` in the given order and, for each column ``c``
    in ``sums``, ``_incl_c`` (running sum including the row) and ``_excl_c``
    (excluding it).  ``order`` is a list of sort expressions that must be a
    total order for the positions to be unique.  With ``keep_part`` the column
    ``_part`` says which range a row is in."""
    order = list(order)
    sums = list(sums)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    stats = ranged.groupBy("_part").agg(
        F.count("*").alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums])
    over_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        F.coalesce(F.sum("_n").over(over_parts), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(over_parts), F.lit(0.0)).alias(f"_off_{c}") for c in sums],
    )

    w = Window.partitionBy("_part").orderBy(*order)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [(F.col("_off_n") + F.row_number().over(w)).cast("long").alias(position)]
    for c in sums:
        excl = F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w_excl), F.lit(0.0))
        cols += [excl.alias(f"_excl_{c}"), (excl + F.col(c)).alias(f"_incl_{c}")]
    # The offsets table has one row per range partition of the input.
    return ranged.join(F.broadcast(offsets), "_part").select(*df.columns, *cols, *(["_part"] if keep_part else []))


def _at_last_tie(ranked: DataFrame, ties: list[str], running: str) -> DataFrame:
    """Add ``_end``: ``running`` at the last row, in the order of the scan,
    that has the same values in ``ties``."""
    last = F.max_by(running, "_pos").over(Window.partitionBy("_part", *ties))
    ranked = ranked.withColumn("_own_end", last)
    # Only the rows that a later range begins with can have ties before it: a row per range.
    names = [f"_tie{i}" for i in range(len(ties))]
    begin = F.struct(*[F.col(t).alias(n) for t, n in zip(ties, names)], F.struct("_own_end").alias("_later"))
    later = ranked.groupBy("_part").agg(F.min_by(begin, "_pos").alias("_begin")).select("_part", "_begin.*")
    later = later.groupBy(*names).agg(F.max_by("_later", "_part").alias("_later"))
    same = [F.col(t).eqNullSafe(F.col(n)) for t, n in zip(ties, names)]
    end = F.when(F.col("_later").isNotNull(), F.col("_later._own_end")).otherwise(F.col("_own_end"))
    return ranked.join(F.broadcast(later), same, "left").withColumn("_end", end).drop("_own_end", "_later", *names)


def ranked_shares(shares: DataFrame, key: str, value: str = "tn", share: str = "share") -> DataFrame:
    """Add ``rank`` (1-based, ``value`` descending then ``key`` ascending) and
    ``cum_share``, the sum of ``share`` over rows whose value is at least this
    row's, so ties share one value."""
    ranked = prefix_scan(shares, [F.desc(value), F.asc(key)], sums=[share], keep_part=True)
    out = _at_last_tie(ranked, [value], f"_incl_{share}")
    return out.select(*shares.columns, F.col("_pos").cast("int").alias("rank"), F.col("_end").alias("cum_share"),
                      F.col(f"_excl_{share}").alias("_share_before"))


def ranked_shares_by_group(shares: DataFrame, group: str, key: str, value: str, share: str = "share") -> DataFrame:
    """:func:`ranked_shares` within each ``group`` (NULL is one): one scan in
    the order of (group, value) numbers all rows, and what lies before a group
    is taken off, so a group with most rows is spread over many tasks."""
    ranked = prefix_scan(shares, [F.asc(group), F.desc(value), F.asc(key)], sums=[share], keep_part=True)
    first = ranked.groupBy(F.col(group).alias("_group")).agg(
        F.min_by(f"_excl_{share}", "_pos").alias("_share_before"), (F.min("_pos") - 1).alias("_rows_before"))
    out = _at_last_tie(ranked, [group, value], f"_incl_{share}").join(first, F.col(group).eqNullSafe(F.col("_group")))
    return out.select(*shares.columns, (F.col("_pos") - F.col("_rows_before")).cast("int").alias("rank"),
                      (F.col("_end") - F.col("_share_before")).alias("cum_share"))


def top_shares(shares: DataFrame, key: str, k: int, value: str = "tn", share: str = "share") -> DataFrame:
    """The ``k`` largest rows with rank and running share (ties at the cut
    still count in ``cum_share``)."""
    top = shares.orderBy(F.desc(value), F.asc(key)).limit(k)
    cut = top.select(F.min(value)).scalar()
    tie_total = shares.where(F.col(value) == cut).select(F.sum(share)).scalar()
    w_rank = Window.orderBy(F.desc(value), F.asc(key))  # at most k rows
    w_range = Window.orderBy(F.desc(value)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    above_cut = F.sum(F.when(F.col(value) > cut, F.col(share)).otherwise(0.0)).over(Window.partitionBy(F.lit(1)))
    cum = F.when(F.col(value) == cut, above_cut + tie_total).otherwise(F.sum(share).over(w_range))
    return top.select(*shares.columns, F.row_number().over(w_rank).alias("rank"), cum.alias("cum_share"))


def bottom_shares(shares: DataFrame, key: str, k: int, value: str = "tn", share: str = "share") -> DataFrame:
    """The ``k`` rows with the largest rank (smallest value, ties by larger key),
    with the rank and the running share counted from the top."""
    bottom = shares.orderBy(F.asc(value), F.desc(key)).limit(k)
    n_all = shares.select(F.count("*")).scalar()
    s_all = shares.select(F.sum(share)).scalar()
    w_pos = Window.orderBy(F.asc(value), F.desc(key))  # at most k rows
    w_le = Window.orderBy(F.asc(value)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    s_lt = F.sum(share).over(w_le) - F.sum(share).over(Window.partitionBy(value))
    return bottom.select(
        *shares.columns,
        (n_all - F.row_number().over(w_pos) + 1).cast("int").alias("rank"),
        (s_all - s_lt).alias("cum_share"),
    )
