"""The manifest, the filter audit and the top-k search against plain versions."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellcast.llm import jobs
from sellcast.llm.filter_audit import failure_masks, filter_orders, mask_counts
from sellcast.llm.merkle import fold, manifest
from sellcast.llm.sliced_index import SlicedIndex
from sellcast.llm.topk_search import largest_products

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, part int, id string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root, and for each leaf the joined digests (before, after) it on each level."""
    beside, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), fanout):
            run = level[start:start + fanout]
            for at, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    beside[leaf].append(("".join(n for n, _ in run[:at]), "".join(n for n, _ in run[at + 1:])))
            above.append((sha("".join(n for n, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        level = above
    return level[0][0], beside


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def documents():
    """Made-up rows: one large group, small ones, null and empty values, non-ASCII text."""
    langs = ["en"] * 60 + ["de"] * 7 + ["é", "", None, None, None]
    rows = [(i * 3 % 97, "src" if i % 5 else None, lang, None if i % 11 == 0 else i, ["", None, "ñandú", "x" * i][i % 4])
            for i, lang in enumerate(langs)]
    return [(*r, "clash", 1, "clash") for r in rows]


@pytest.mark.parametrize("fanout,height", [(2, 12), (2, 1), (2, 3), (3, 1), (5, 2)])
def test_manifest_equals_a_plain_tree(spark, fanout, height):
    rows = documents()
    got = {r.doc_id: r for r in manifest(spark.createDataFrame(rows, DOCS).repartition(5), fanout=fanout, height=height)
           .withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()}
    groups = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[2] == g), key=lambda r: r[0]) for g in groups]
    trees = [plain_tree([plain_leaf(r[:5]) for r in m], fanout) for m in members]
    root, above = plain_tree([t[0] for t in trees], fanout)
    assert len(got) == len(rows)
    for m, (subroot, beside), rest in zip(members, trees, above):
        for row, proof in zip(m, beside):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root, found.folded) == (plain_leaf(row[:5]), subroot, root, root)
            assert [tuple(p) for p in found.proof] == proof + rest


def test_manifest_of_few_rows_and_repeated_ids(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    assert manifest(docs.limit(0)).isEmpty()
    one = manifest(docs.where("doc_id = 3")).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    twice = docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id")))
    found = manifest(twice, height=2).select("root", (fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert len(found) == 2 * len(documents()) and all(r.ok for r in found) and len({r.root for r in found}) == 1


def test_document_proofs_find_altered_rows(spark, odd_dir):
    found = {r.doc_id: r for r in jobs.document_proofs(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "n_chars").collect()
    altered = {d.doc_id for d in docs if zlib.crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None}
    assert {i for i, r in found.items() if not r.verified} == altered and len(found) == len(docs)
    assert all((r.folded_root == r.root) == r.verified for r in found.values())


def plain_audit(docs, labels):
    """(part, order, step) to the counts, each document judged in each order."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    masks = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and first[text] < i}
        masks.append((source or "", {k for k, v in failed.items() if v}, labels.get(i, (0, 0))))
    found, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, failed, (good, toxic) in masks:
            gone = False
            for step, name in enumerate(order, 1):
                row = found.setdefault((part, order, step), [0] * 6)
                here = name in failed and not gone
                for at, counts in enumerate((not gone and name not in failed, here, name in failed and gone, failed == {name},
                                             here and good == 1, here and toxic == 1)):
                    row[at] += counts
                shapley[part, name] += here
                gone |= name in failed
    return {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in found.items()}


def test_filter_audit_equals_judging_each_document_in_each_order(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(rng.choices(words[:rng.choice([40, 400])], k=rng.choice([5, 199, 200, 300]))), rng.choice(["a", "b", None]))
            for i in range(60)]
    docs += [(100 + i, docs[i % 7][1], "b") for i in range(40)]
    docs += [(200, None, "a"), (201, "", "a"), (202, " \t\v ", "c"), (203, "A #", None), (204, "É" * 9, ""), (205, "x " * 200_000, "c"),
             (None, docs[0][1], "a"), (7, docs[7][1], "a")]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 200, 3)}
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, mask int, print string")
    known = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] * 2 + [(None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    got = filter_orders(mask_counts(failure_masks(table.repartition(3)), known)).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
            for r in got} == plain_audit(docs, labels)
    assert len(got) == 4 * 600
    assert filter_orders(mask_counts(failure_masks(table.limit(0)), known)).isEmpty()


def test_a_full_bloom_filter_changes_nothing(spark, monkeypatch):
    """With few counters most unique texts look repeated and are compared."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id % 2900) AS text", "'s' AS source")
    monkeypatch.setattr("sellcast.llm.filter_audit.ROW_CELLS", 64)
    monkeypatch.setattr("sellcast.llm.filter_audit.sketch_rows", lambda texts: 10)
    copies = failure_masks(docs).where("mask >= 16").select("id").collect()
    assert sorted(r.id for r in copies) == list(range(2900, 3000))


def test_sliced_index_equals_sorting_all_products():
    rng = np.random.default_rng(6)
    for low, high, rows in ((-9, 9, 300), (-1, 2, 1000), (0, 1, 65), (-2**28, 2**28, 200), (5, 6, 10)):
        values, ids = rng.integers(low, high, (rows, 7)), rng.permutation(rows * 3)[:rows]
        index = SlicedIndex.build(ids, values)
        for at in range(0, rows, 9):
            scores = values @ values[at]
            order = [i for i in np.lexsort((ids, -scores)) if i != at][:20]
            found, best = index.top(values[at], 20, ids[at])
            assert list(found) == list(ids[order]) and list(best) == list(scores[order])


def test_top_k_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.normal(size=(90, 6)), [1] * 60 + [4] * 30, 0).astype(np.float32)
    odd = [None, [], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [1.0] * 5, [2.5], [1e30] * 6]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + 5 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("clash"))
    usable = {i: np.floor(64 * np.r_[np.array(v, float), np.zeros(6 - len(v))]).astype(int)
              for i, v in rows if i < 1000 or i in (1005, 1025)}
    want = []
    for i in (i for i in usable if i % 20 == 0):
        best = sorted(((-int(usable[i] @ v), j) for j, v in usable.items() if j != i))[:20]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    for sizes in ({}, {"block_rows": 50, "block_queries": 3}):
        got = largest_products(table, F.col("vec_id") % 20 == 0, **sizes).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert largest_products(table.limit(0), F.lit(True)).isEmpty()
    assert largest_products(table, F.lit(False)).isEmpty()
    assert largest_products(table.where("vec_id = 3"), F.lit(True)).isEmpty()
