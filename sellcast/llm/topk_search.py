"""The nearest rows of each query by inner product, exactly.

Vectors become integers and are dealt out to blocks, each of which gets a
bit-sliced index (:mod:`sellcast.llm.sliced_index`).  Every block answers all
queries with its own best rows, and the best of all blocks are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellcast.llm.sliced_index import SlicedIndex
from sellcast.session import materialize


def quantised(vector, scale: int) -> "F.Column":
    """``floor(scale * x)`` of each component, or null for a vector that takes no part."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    most = F.sqrt(F.lit(2.0 ** 62) / F.greatest(F.size(vector), F.lit(2)))  # scores then fit 64 bits
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < most), F.lit(False)))
    return F.when(fits, scaled.cast("array<int>"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _each(n: int) -> "F.Column":
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def largest_products(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                     scale: int = 64, block_rows: int = 32768, block_queries: int = 1024) -> DataFrame:
    """(query_id, rank, id_col, score): the ``k`` rows with the largest inner
    product for every row where ``is_query`` holds, ties to the smaller id.

    Components count as ``floor(scale * x)``.  Vectors that are null, hold null or
    non-finite components, or are so large that scores could pass 64 bits take no
    part.  Shorter vectors are filled up with zeros.  A row is no neighbour of
    itself, nor of others with its id; repeated queries are answered each."""
    rows = materialize(vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("v"),
                                      F.coalesce(is_query, F.lit(False)).alias("asks"))
                       .where("id is not null and v is not null"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, lanes = -(-n // block_rows) or 1, -(-asking // block_queries) or 1
    numbered = rows.withColumn("at", F.monotonically_increasing_id())

    def indexed(block: pa.Table) -> pa.Table:
        index = SlicedIndex.build(block["id"].to_numpy(), _matrix(block["v"]))
        return pa.table({"block": block["block"][:1], **{p: [getattr(index, p).tobytes()] for p in SlicedIndex.PARTS}})

    index = materialize(numbered.select((F.col("at") % blocks).alias("block"), "id", "v").groupBy("block").applyInArrow(
        indexed, "block long, " + ", ".join(f"{p} binary" for p in SlicedIndex.PARTS)))
    queries = numbered.where("asks").select("at", (F.col("at") % lanes).alias("lane"), "id", "v") \
        .withColumn("block", _each(blocks))
    index = index.withColumn("lane", _each(lanes))

    def answered(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            opened = SlicedIndex(*[np.frombuffer(block[p][0].as_py(), kind) for p, kind in SlicedIndex.PARTS.items()])
            found = [opened.top(q, k, own) for q, own in zip(_matrix(asked["v"]), asked["id"].to_pylist())]
        sizes = [len(ids) for ids, _ in found]
        at, own = (np.repeat(asked[c].to_numpy(), sizes) if found else np.zeros(0, np.int64) for c in ("at", "id"))
        ids, scores = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pa.table({"at": at, "query_id": own, "id": ids, "score": scores})

    best = index.groupBy("block", "lane").cogroup(queries.groupBy("block", "lane")).applyInArrow(
        answered, "at long, query_id long, id long, score long")
    place = Window.partitionBy("at").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
