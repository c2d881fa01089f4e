"""Near-duplicate vectors by cosine, found with one small-world graph per shard."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import struct
from sellcast.llm.components import connected_components
from sellcast.llm.hnsw import Graph
from sellcast.session import materialize


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


#: More than single precision can be off.
ROUNDING = 1e-4

#: Bytes of vectors in one shard.  Every task holds a graph, and each executor runs several.
SHARD_BYTES = 50_000_000


def _verified(queries, vectors, row, node, near, similarity):
    """Which pairs have a cosine of ``similarity`` or more in double precision,
    which only those need whose single-precision cosine ``near`` is close to it."""
    keep = near > similarity + ROUNDING
    close = np.flatnonzero(~keep)
    for i in range(0, len(close), 65536):
        part = close[i:i + 65536]
        a, b = queries[row[part]].astype(np.float64), vectors[node[part]].astype(np.float64)
        a /= np.abs(a).max(1, keepdims=True)  # so that squares neither overflow nor vanish
        b /= np.abs(b).max(1, keepdims=True)
        cosine = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
        keep[part] = cosine >= similarity
    return keep


def _stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id reachable) for the ends of the links: as few rows as ids."""
    ids, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[:len(src)], ends[len(src):]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return ids, ids[root]


class Groups:
    """The smallest id reachable so far from each query and each node.

    Pairs that are connected already are passed over, so a group of many near
    copies costs little more than looking at its pairs."""

    def __init__(self, queries: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels = np.concatenate([queries, nodes]), np.concatenate([queries, nodes])
        self.n = len(queries)

    def connect(self, row: np.ndarray, at: np.ndarray) -> None:
        """Join the queries ``row``, in ascending order, with the nodes ``at``."""
        first = np.r_[True, row[1:] != row[:-1]][:len(row)]
        for row_, at_ in ((row[first], at[first]), (row, at)):
            a, b = self.labels[row_], self.labels[at_ + self.n]
            apart = a != b
            if apart.any():
                old, new = _stars(a[apart], b[apart])
                place = np.minimum(np.searchsorted(old, self.labels), len(old) - 1)
                self.labels = np.where(old[place] == self.labels, new[place], self.labels)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        linked = self.ids != self.labels
        return self.ids[linked], self.labels[linked]


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     similarity: float = 0.9, recall: float = 0.995, shards: int = 4, shard_rows: int = 100_000,
                     block_rows: int = 65536) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row.

    Two vectors are linked if their cosine is at least ``similarity``;
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks the row that has it.  Vectors that
    are null, empty, zero or hold null or non-finite components, and rows with
    a null id, link with nothing.  Vectors link only with those of their length.

    Equal vectors are one node with a count.  Nodes are dealt to ``shards``
    shards, more if a shard would pass ``shard_rows`` or 50 MB, and every shard answers
    all vectors in blocks of about ``block_rows``.  Each shard widens its beam until an audit
    against exact comparison reaches ``recall``, and compares exactly if none does or if
    a vector has very many near copies; found pairs are verified in
    double precision.  A task keeps counts and one link per connected id, never all
    pairs, so large groups of near copies stay small."""
    single = vectors.select(vector_col).dtypes[0][1] == "array<float>"  # half the bytes, and just as exact
    width = 4 if single else 8
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("v"))
    usable = (F.col("id").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = materialize(rows.withColumn("v", F.when(F.coalesce(usable, F.lit(False)), F.col("v"))))
    nodes = materialize(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("node"),
                                                                     F.count("*").alias("copies")))
    n, longest = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    shards, blocks = max(shards, -(-n // min(shard_rows, SHARD_BYTES // (width * longest) + 1))), max(1, -(-n // block_rows))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shards))
    first = F.size("v").cast("long") * shards
    sharded = nodes.select((first + own).alias("shard"), "node", "copies", "v")

    def build(table: pa.Table) -> pa.Table:
        v = _matrix(table["v"])
        graph = Graph(v)
        graph.audit(similarity, recall)
        kept = pickle.dumps((graph.packed(), v, table["node"].to_numpy(), table["copies"].to_numpy()), protocol=5)
        return pa.table({"shard": table["shard"][:1], "graph": pa.array([kept], pa.binary())})

    def search(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        src, dst, links = (np.zeros(0, np.int64),) * 3
        if len(queries) and len(graphs):
            packed, v, node, copies = pickle.loads(graphs["graph"][0].as_buffer())
            graph = Graph.unpacked(packed, v)
            ids, q = queries["node"].to_numpy(), _matrix(queries["v"])
            count, groups = np.zeros(len(ids), np.int64), Groups(ids, node)
            for row, at, near in graph.within(q, similarity - ROUNDING):
                keep = (ids[row] != node[at]) & _verified(q, v, row, at, near, similarity)
                row, at = row[keep], at[keep]
                count += np.bincount(row, weights=copies[at], minlength=len(ids)).astype(np.int64)
                groups.connect(row, at)
            src, dst = groups.links()
            links = np.r_[np.zeros(len(src), np.int64), count[count > 0]]
            src, dst = np.r_[src, ids[count > 0]], np.r_[dst, ids[count > 0]]
        return pa.table({"src": src, "dst": dst, "links": links})

    graphs = materialize(sharded.groupBy("shard").applyInArrow(build, struct(shard="long", graph="binary")))
    block = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(blocks)).alias("block")
    each = F.explode(F.sequence(first, first + shards - 1)).alias("shard")
    asked = nodes.select(each, block, "node", "v").groupBy("shard", "block")
    answers = graphs.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
                            .alias("block"), "graph").groupBy("shard", "block")
    found = materialize(asked.cogroup(answers).applyInArrow(search, struct(src="long", dst="long", links="long")))
    groups = connected_components(found.select("src", "dst"))
    counts = found.where("links > 0").groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    named = (nodes.join(counts, "node", "left").join(groups.withColumnRenamed("id", "node"), "node", "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
