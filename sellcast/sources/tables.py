"""Loading the sell-in tables from a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Each loader declares the schema it expects, so a
missing or retyped column fails at read time rather than deep inside a job,
and Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SELL_IN_SCHEMA = T.StructType([
    T.StructField("periodo", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("plan_precios_cuidados", T.IntegerType()),
    T.StructField("cust_request_qty", T.IntegerType()),
    T.StructField("cust_request_tn", T.DoubleType()),
    T.StructField("tn", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("cat1", T.StringType()),
    T.StructField("cat2", T.StringType()),
    T.StructField("cat3", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("sku_size", T.IntegerType()),
    T.StructField("descripcion", T.StringType()),
])

TARGETS_SCHEMA = T.StructType([T.StructField("product_id", T.LongType())])

ACTUALS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("tn_real", T.DoubleType()),
])

PANEL_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("periodo", T.IntegerType()),
    T.StructField("tn", T.DoubleType()),
])

SCHEMAS = {
    "sell_in": SELL_IN_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "actuals": ACTUALS_SCHEMA,
    "ideal_panel": PANEL_SCHEMA,
    "ideal_actuals": ACTUALS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def sell_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sell_in")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "targets")


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actuals")


def ideal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ideal_panel")


def ideal_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ideal_actuals")
