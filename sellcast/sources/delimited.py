"""Delimited text sources: declared-schema reads with a malformed-line count,
and reads whose separator is detected from the header line.

Gzip text cannot be split, so a delivery should come as several files (Spark
reads them in parallel, one task per file); convert it to Parquet once with
:func:`sellcast.sources.sinks.write_sorted_table` before repeated analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.session import work_folder

#: Separators tried when the delimiter of a file is not known.
CANDIDATE_SEPARATORS = ["\t", ",", ";", "|"]

CORRUPT = "_corrupt_record"

#: ISO-8601 instant with microseconds and zone, as written in text deliveries.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read delimited text with a declared schema (no inference).

    Returns ``(rows, malformed)``: the well-formed rows with the schema's
    columns, and the raw text of lines with a wrong field count or an
    unparsable value.  Spark parses only the columns that a query asks for, and
    would miss bad values in the others, so the lines are parsed whole once and
    kept as Parquet in the session's shared folder."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("sep", sep).option("header", header)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampFormat", TIMESTAMP_FORMAT)
           .option("enforceSchema", False)
           .csv(path))
    parsed = f"{work_folder(spark, 'delimited')}/parsed"
    raw.write.parquet(parsed)
    raw = spark.read.schema(with_corrupt).parquet(parsed)
    rows = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    malformed = raw.where(F.col(CORRUPT).isNotNull()).select(CORRUPT, *[f.name for f in schema.fields])
    return rows, malformed


def malformed_count(malformed: DataFrame) -> int:
    """Number of malformed lines."""
    return malformed.count()


def detect_separator(spark: SparkSession, path: str, candidates=CANDIDATE_SEPARATORS) -> str:
    """The candidate occurring most often in the header line (first line)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    header = first[0][0]
    counts = {c: header.count(c) for c in candidates}
    best = max(candidates, key=lambda c: (counts[c], -candidates.index(c)))
    if counts[best] == 0:
        raise ValueError("no candidate separator in the header line")
    return best


def read_auto(spark: SparkSession, path: str, candidates=CANDIDATE_SEPARATORS, id_suffix: str = "_id") -> DataFrame:
    """Read a delimited file with a header, detecting the separator and
    inferring column types.  Integer id columns are widened to 64 bits.
    White space inside values is kept; quoted fields may contain the
    separator, quotes (doubled) and line breaks."""
    sep = detect_separator(spark, path, candidates)
    df = (spark.read.option("sep", sep).option("header", True).option("inferSchema", True)
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name.endswith(id_suffix) and isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = c.cast("bigint")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", gzip: bool = False) -> None:
    """Write delimited text with a header: NULL as an empty unquoted field,
    fields quoted only when they hold the separator, a quote or a line break
    (quotes doubled), values written without trimming, instants as ISO-8601
    with microseconds."""
    w = (df.write.option("sep", sep).option("header", True)
         .option("quote", '"').option("escape", '"').option("escapeQuotes", True)
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", TIMESTAMP_FORMAT))
    if gzip:
        w = w.option("compression", "gzip")
    w.mode("errorifexists").csv(path)
