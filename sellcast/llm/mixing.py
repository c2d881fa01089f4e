"""Mixing sources to target weights by systematic sampling.

Each source gets a target in words.  Its documents are put in line, each as
long as its expected number of copies; the line starts at one random offset, and
a document is emitted once for every whole number that falls on it.  Lining up
by size makes the words taken follow the target closely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import WORD, rank_within
from sellcast.session import materialize


def word_count(text) -> "F.Column":
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by them.  No target passes ``most`` times the
    source's size; the excess goes to the others by weight."""
    if share > most:
        raise ValueError("no source may give more than its limit, so neither can all together")
    ranked = rank_within(totals.withColumn("_all", F.lit(0)), "_all", [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    limits = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                       (most * F.col("source_size")).alias("limit")))
    total = (limits.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:  # ends when no further source is full: a few turns
        is_full = F.col("weight") * level >= F.col("limit") if full >= 0 else F.lit(False)
        n, taken, rest = limits.agg(F.count(F.when(is_full, 1)), F.sum(F.when(is_full, F.col("limit")).otherwise(0.0)),
                                    F.sum(F.when(is_full, 0.0).otherwise(F.col("weight")))).first()
        if n == full or not rest:
            break
        full, level = n, (total - taken) / rest
    return limits.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=(5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17,
                turn_cols: tuple[str, ...] = ()) -> DataFrame:
    """(id_col, source, size, source_size, target, copies) for every document.

    ``size`` counts words between ASCII white space, 0 for a null text.  A
    document is taken ``copies`` times, ``most`` times (rounded up) at most.  The
    offsets come from ``seed``, so reruns agree.  Documents of one size line up by
    a hash of ``turn_cols``, or of the id; name columns if ids change between runs.  Null sources are one source;
    a source without words is not taken."""
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(F.col(text_col)).alias("size"),
                                    F.xxhash64(*(turn_cols or (id_col,)), F.lit(seed)).alias("turn")))
    totals = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "_source")
    lined = rank_within(sized, "source", [F.col("size"), F.col("turn"), F.col("id")])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor((F.col("rank") + 1) * each + offset) - F.floor(F.col("rank") * each + offset)
    return (lined.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies")))
