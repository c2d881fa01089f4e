"""Structured Streaming jobs over the sell-in delivery feed.

The feed is a folder of Parquet files, each holding rows delivered together
(new files arrive over time).  Three jobs read it with ``readStream``:

* :func:`stream_current_sell_in` upserts every micro-batch into the current
  table (:mod:`sellcast.sources.keyed_table`).
* :func:`stream_period_totals` does the same and then appends the new totals of
  the months that the batch touched.
* :func:`stream_late_deliveries` routes rows delivered more than 45 days
  after their month ended to a late-rows table with the file sink.

All three keep their progress in a checkpoint folder.  The upsert is
idempotent, so a micro-batch replayed after a failure changes nothing; the file sink of the late
rows is exactly-once by itself.  A restart from the checkpoint therefore
gives the same final tables as one uninterrupted run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.functions.periods import is_valid_period, month_end_instant
from sellcast.operators.current import ALL_COLUMNS
from sellcast.sources.keyed_table import read_current, read_if_exists, upsert_current
from sellcast.sources.tables import SELL_IN_SCHEMA

LATE_DAYS = 45

TOTALS_SCHEMA = "batch long, periodo int, tn double, n_rows long, last_loaded_at timestamp"


def read_feed(spark: SparkSession, feed: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SELL_IN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def _run(query, timeout: float | None):
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_current_sell_in(spark: SparkSession, feed: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None, timeout: float | None = None) -> DataFrame:
    """Process all available deliveries into the current table and return it."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_current(batch.sparkSession, table, batch)

    q = (read_feed(spark, feed, files_per_batch).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q, timeout)
    return read_current(spark, table)


def totals_of(current: DataFrame) -> DataFrame:
    """Monthly totals of current rows with tonnes, row count and latest delivery."""
    rows = current.where(F.col("tn").isNotNull())
    return rows.groupBy("periodo").agg(F.sum("tn").alias("tn"), F.count("*").alias("n_rows"),
                                       F.max("loaded_at").alias("last_loaded_at"))


def stream_period_totals(spark: SparkSession, feed: str, table: str, totals: str, checkpoint: str,
                         files_per_batch: int | None = None, timeout: float | None = None) -> DataFrame:
    """Keep monthly totals up to date from the feed.

    Each batch appends the totals of its months, for which it reads only these months
    of the current table, and the latest batch of a month counts.  A month whose rows have all lost
    their tonnes gets a total without rows, which hides it."""
    def update(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched = batch.where(is_valid_period("periodo")).select("periodo").distinct()
        months = [r[0] for r in touched.collect()]  # at most the months of the history
        upsert_current(s, table, batch)
        fresh = touched.join(totals_of(read_current(s, table, months, ["tn"])), "periodo", "left")
        (fresh.select(F.lit(batch_id).cast("long").alias("batch"), "periodo", "tn", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      "last_loaded_at").write.mode("append").parquet(totals))

    q = (read_feed(spark, feed, files_per_batch).writeStream.foreachBatch(update)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q, timeout)
    rows = read_if_exists(spark, totals, TOTALS_SCHEMA)
    rows = spark.createDataFrame([], TOTALS_SCHEMA) if rows is None else rows
    newest = rows.groupBy("periodo").agg(F.max_by(F.struct("tn", "n_rows", "last_loaded_at"), "batch").alias("t"))
    return newest.where("t.n_rows > 0").select("periodo", "t.*")


def late_rows(rows: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Rows of a valid month delivered more than ``days`` days after the month
    ended, with the whole days of delay."""
    end = month_end_instant("periodo")
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros(end)) / 86_400_000_000).cast("int")
    late = is_valid_period("periodo") & (F.col("loaded_at") > end + F.expr(f"INTERVAL {days} DAYS"))
    return rows.where(late).select(*ALL_COLUMNS, delay.alias("delay_days"))


def stream_late_deliveries(spark: SparkSession, feed: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None, timeout: float | None = None) -> DataFrame:
    """Append late rows from the feed to the Parquet table ``out``."""
    q = (late_rows(read_feed(spark, feed, files_per_batch)).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    _run(q, timeout)
    return spark.read.parquet(out)


def folders(base: str) -> dict[str, str]:
    """Standard layout of a streaming run under ``base``."""
    return {name: os.path.join(base, name) for name in ("current", "totals", "late", "checkpoint")}
