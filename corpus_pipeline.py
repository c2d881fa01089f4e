"""From raw documents to a training mixture.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, secrets are masked, and the sources are mixed to
their target weights.  Each stage takes the documents that the one before it
kept; the results are written under the session's shared folder.

Decisions are made row by row: documents without an id, and those that share
one, are judged by their own texts.  Further columns are handed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import read
from sellcast.llm.decontamination import benchmark_overlaps
from sellcast.llm.mixing import mix_sources
from sellcast.llm.secret_scan import redact_secrets
from sellcast.llm.simhash import simhash_groups
from sellcast.llm.toxicity import score_toxicity
from sellcast.session import materialize, work_folder


#: Names each row while a stage decides about it.
ROW = "_corpus_row"


def with_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number in each row.  The table is written, since
    numbers made anew in each reading plan may differ."""
    path = work_folder(spark, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half; the labels of the data folder teach the model."""
    docs = with_rows(spark, docs)
    labels = read(spark, sf_dir, "labels").join(docs.select("doc_id", ROW), "doc_id")
    toxic = score_toxicity(docs, labels, id_col=ROW).where("predicted = 1").select(ROW)
    return docs.join(toxic, ROW, "left_anti").drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one
    without an id only if none has one."""
    docs = with_rows(spark, docs)
    members = materialize(simhash_groups(docs, id_col=ROW).join(docs.select(ROW, "doc_id"), ROW))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fp", ROW))[ROW].alias(ROW)
    others = members.join(members.groupBy("component_id").agg(first).select(ROW), ROW, "left_anti")
    return docs.join(others.select(ROW), ROW, "left_anti").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    docs = with_rows(spark, docs)
    leaks = materialize(benchmark_overlaps(docs, read(spark, sf_dir, "benchmark"), id_col=ROW).select(ROW).distinct())
    return docs.join(leaks, ROW, "left_anti").drop(ROW)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret replaced by a mark; ``n_chars`` follows."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as the mixture takes them, numbered by
    ``copy``, which replaces a column of that name."""
    docs = with_rows(spark, docs)
    taken = mix_sources(docs, id_col=ROW, turn_cols=("doc_id", "text")).where("copies > 0") \
        .select(ROW, F.col("copies").cast("long").alias("_times"))
    return (docs.drop("copy").join(taken, ROW)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))))
            .drop(ROW, "_times"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the mixture."""
    docs, folder = read(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
