"""A Merkle manifest: one digest for a whole corpus, and a proof for each row.

The leaves of each group (such as a language) form a tree, and the roots of the
groups form the tree above.  Every ``fanout`` neighbouring nodes become the digest
of their joined digests, until one is left.

A tree is cut into equal parts, and each part is hashed in one task.  The parts
then swap their roots in rounds.  In each round a part meets those whose number
differs in one digit, and all of them hash the same ancestor.  After the last
round every part knows the root and all digests next to its path.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellcast.llm.common import rank_within
from sellcast.session import materialize

#: What stands beside a node on each level: the digests before it and after it.
PROOF = "array<struct<before: string, after: string>>"


def digest(*columns) -> "F.Column":
    """SHA-256 of the columns, each written as its length in bytes, ':' and its
    value, or '-' if null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def fold(leaf, proof) -> "F.Column":
    """The root that ``leaf`` and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def _levels(nodes: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels above ``nodes``: ``height`` of them, or up to a single node."""
    levels = [nodes]
    while (len(levels[-1]) > 1) if height is None else (len(levels) <= height):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest()
                       for i in range(0, len(below), fanout)])
    return levels


def _ordered(part: pa.Table, fanout: int, height: int) -> tuple[pa.Table, list[list[str]]]:
    """The leaves of a part in order, and its levels.  Parts of a larger tree all have the same height."""
    part = part.sort_by("position")
    whole = part["leaves"][0].as_py() <= fanout ** height
    return part, _levels(part["leaf"].to_pylist(), fanout, None if whole else height)


def exchange(parts: DataFrame, fanout: int, most_parts: int) -> DataFrame:
    """(tree, part, root, proof) for parts (tree, part, parts, node), ``parts``
    being their number in the tree and ``most_parts`` the largest such number.

    Empty parts fill each tree up to a power of ``fanout``, so that every part
    finds its partners; they learn the ancestors like the others."""
    full, rounds = F.lit(1), 0
    while fanout ** rounds < most_parts:
        full = F.when(F.col("parts") > fanout ** rounds, fanout ** (rounds + 1)).otherwise(full)
        rounds += 1
    last = F.col("part") == F.col("parts") - 1
    state = (parts.withColumn("at", F.explode(F.sequence("part", F.when(last, full - 1).otherwise(F.col("part")).cast("long"))))
             .select("tree", "parts", F.col("at").alias("part"), F.when(F.col("at") == F.col("part"), F.col("node")).alias("node"),
                     F.array().cast(PROOF).alias("proof")))
    for step in (fanout ** r for r in range(rounds)):
        digit = F.floor(F.col("part") / step) % fanout
        partners = Window.partitionBy("tree", F.floor(F.col("part") / (step * fanout)), F.col("part") % step)
        met = state.withColumn("digit", digit).withColumn(
            "met", F.array_sort(F.collect_list(F.when(F.col("node").isNotNull(), F.struct("digit", "node"))).over(partners)))

        def joined(keep):
            return F.array_join(F.transform(F.filter("met", keep), lambda x: x["node"]), "")

        beside = F.struct(joined(lambda x: x["digit"] < F.col("digit")).alias("before"),
                          joined(lambda x: x["digit"] > F.col("digit")).alias("after"))
        grows = F.col("parts") > step
        above = F.when(F.size("met") > 0, F.sha2(joined(lambda x: F.lit(True)).cast("binary"), 256))
        state = met.select("tree", "parts", "part", F.when(grows, above).otherwise(F.col("node")).alias("node"),
                           F.when(grows, F.concat("proof", F.array(beside))).otherwise(F.col("proof")).alias("proof"))
    return state.where("part < parts").select("tree", "part", F.col("node").alias("root"), "proof")


def prove(leaves: DataFrame, fanout: int, height: int, above=None) -> DataFrame:
    """(tree, id, ..., leaf, root, proof) for leaves (tree, id, ..., leaf), which
    line up in each tree by ``id``.

    ``above(roots)`` may hash the roots (tree, root) further: it returns
    (tree, top, top_proof), and each proof then leads to ``top``, a column of the result."""
    ranked = rank_within(leaves, "tree", [F.col("id").asc_nulls_first(), F.col("leaf")], "position")
    sizes = materialize(leaves.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("leaves")))
    size, kept = fanout ** height, leaves.columns[1:]
    ranked = materialize(ranked.join(sizes, F.col("tree") == F.col("_tree"))
                         .select("tree", F.floor(F.col("position") / size).alias("part"), "position", "leaves", *kept))

    def hashed(part: pa.Table) -> pa.Table:
        part, levels = _ordered(part, fanout, height)
        n = part["leaves"][0].as_py()
        return pa.table({"tree": part["tree"][:1], "part": part["part"][:1], "parts": [-(-n // size)], "node": levels[-1]})

    nodes = materialize(ranked.select("tree", "part", "position", "leaves", "leaf").groupBy("tree", "part")
                        .applyInArrow(hashed, "tree string, part long, parts long, node string"))
    paths = exchange(nodes, fanout, nodes.agg(F.max("parts")).first()[0] or 1)
    top = above is not None
    if top:
        paths = materialize(paths)
        roots = above(paths.where("part = 0").select("tree", "root"))
        paths = paths.join(roots, "tree").select("tree", "part", "root", "top", F.concat("proof", "top_proof").alias("proof"))

    def proved(part: pa.Table, path: pa.Table) -> pa.Table:
        part, levels = _ordered(part, fanout, height)
        rest = path["proof"][0].as_py()
        before, after = [], []
        for at in range(len(part)):
            for nodes_ in levels[:-1]:
                run = at - at % fanout
                before.append("".join(nodes_[run:at]))
                after.append("".join(nodes_[at + 1:run + fanout]))
                at //= fanout
            before += [x["before"] for x in rest]
            after += [x["after"] for x in rest]
        each = len(levels) - 1 + len(rest)
        beside = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        proofs = pa.ListArray.from_arrays(pa.array(range(0, each * len(part) + 1, each) if each else [0] * (len(part) + 1), pa.int32()), beside)
        named = {c: pa.repeat(path[c][0], len(part)) for c in ("root", "top")[:1 + top]}
        return pa.table({"tree": part["tree"], **{c: part[c] for c in kept}, **named, "proof": proofs})

    kinds = "".join(f"{c} {leaves.schema[c].dataType.simpleString()}, " for c in kept)
    return ranked.groupBy("tree", "part").cogroup(paths.groupBy("tree", "part")).applyInArrow(
        proved, f"tree string, {kinds}root string, {'top string, ' * top}proof {PROOF}")


def manifest(docs: DataFrame, columns=("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
             group_col: str = "lang", fanout: int = 2, height: int = 12, claimed=None) -> DataFrame:
    """(id_col, leaf, claimed, subroot, root, proof) for every row.

    A leaf is the ``digest`` of ``columns``.  Leaves line up by id in each group,
    nulls first and repeated ids by digest, and the groups by their UTF-8 bytes,
    null first.  ``subroot`` is the root of the row's group.  ``fold(leaf, proof)``
    gives ``root`` again only if the row is unchanged; ``claimed`` may be the digest of
    another version of the row, to be checked that way.  One task hashes ``fanout ** height`` leaves at a time."""
    # Null comes before every other group, and '' keeps a name of its own.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), digest(*columns).alias("leaf"),
                         (F.lit(None) if claimed is None else claimed).cast("string").alias("claimed"))

    def groups(roots: DataFrame) -> DataFrame:
        named = roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"))
        return prove(named, fanout, height).select(F.col("id").alias("tree"), F.col("root").alias("top"),
                                                   F.col("proof").alias("top_proof"))

    return prove(leaves, fanout, height, groups).select(
        F.col("id").alias(id_col), "leaf", "claimed", F.col("root").alias("subroot"), F.col("top").alias("root"), "proof")
