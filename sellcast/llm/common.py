"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.session import materialize

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rank_within(df: DataFrame, group: str, order: list, rank: str = "rank") -> DataFrame:
    """Add the 0-based position of each row within its ``group`` by ``order``.

    The rows are dealt out by ranges of (group, order), numbered inside each
    range, and shifted by the row counts of the ranges before it.  A group
    holding most rows is thus spread over many tasks.  The offsets table has
    one row per range and group in it."""
    from pyspark.sql import Window

    n = shuffle_partitions(df.sparkSession)
    ranged = materialize(df.repartitionByRange(n, F.col(group).asc_nulls_last(), *order)
                         .withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_range").count()
               .select(F.col(group).alias("_group"), F.col("_range").alias("_r"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_range", group).orderBy(*order)
    return (ranged.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(offsets, (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(rank, F.col("_inside") + F.col("_before"))
            .drop("_range", "_inside", "_group", "_r", "_before"))


def held_out(doc_id) -> "F.Column":
    """Every fifth document by the checksum of its id: kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def bounded_sample(df: DataFrame, id_col: str, rows: int, group: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, or of each ``group``, chosen by a
    hash of the id so that reruns agree.  Only for fitting models."""
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(1 << 40))
    if group is None:
        total = df.count()
        return df if total <= rows else df.where(place < int((1 << 40) * rows / total))
    large = df.groupBy(group).count().where(F.col("count") > rows).collect()  # one row per group
    if not large:
        return df
    limits = F.create_map(*[F.lit(x) for r in large for x in (r[0], int((1 << 40) * rows / r[1]))])
    return df.where(place < F.coalesce(F.try_element_at(limits, F.col(group)), F.lit(1 << 40)))


def struct(**fields) -> T.StructType:
    kinds = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
             "boolean": T.BooleanType(), "binary": T.BinaryType(), "doubles": T.ArrayType(T.DoubleType())}
    return T.StructType([T.StructField(k, kinds[v]) for k, v in fields.items()])


def text_slices(batch, column: int, max_bytes: int = 16_000_000):
    """Cut an Arrow batch so that each part holds about ``max_bytes`` of text
    in ``column``, or a single longer row: very long texts do not add up."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)
