"""Writing tables and forecast files.

* :func:`write_sorted_table` range-partitions by the sort key and sorts
  within partitions, so the files are globally ordered and each file covers
  a key range (later filters on the leading key skip whole files through
  Parquet min/max statistics).
* :func:`write_forecast_csv` writes ``product_id,tn`` with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORECAST_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("tn", T.DoubleType()),
])


def write_sorted_table(df: DataFrame, path: str, sort_cols, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet sorted by ``sort_cols`` and return the table read back."""
    sort_cols = list(sort_cols)
    (df.withColumn("_row", F.monotonically_increasing_id())  # splits rows with equal keys
       .repartitionByRange(*sort_cols, "_row")
       .sortWithinPartitions(*sort_cols).drop("_row")
       .write.mode(mode).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, name: str, path: str | None = None, order_by=()) -> DataFrame:
    """Register ``df`` under ``name`` for SQL; with ``path``, first write it
    as a sorted Parquet table and register the stored copy."""
    if path is not None:
        df = write_sorted_table(df, path, order_by) if order_by else _write_parquet(df, path)
    df.createOrReplaceTempView(name)
    return df


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_forecast_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write a forecast as CSV with the header ``product_id,tn``.

    A submission is one file, so by default the sorted rows are coalesced
    into a single writer task (the sort itself stays distributed).  Pass
    ``single_file=False`` for a folder of part files, each with a header."""
    out = df.select("product_id", "tn").orderBy("product_id")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return read_forecast_csv(df.sparkSession, path)


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECAST_SCHEMA).option("header", True).csv(path)
