"""Groups of near copies against comparing everything with everything."""

import pickle
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sellcast.llm import simhash
from sellcast.llm.components import connected_components
from sellcast.llm.embedding_dedup import embedding_groups
from sellcast.llm.hnsw import Graph


def smallest_reachable(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_hubs_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "src long, dst long")).collect()
    want = smallest_reachable(400, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.id: r.component for r in got} == {x: want[x] for x in linked} and len(got) == len(linked)


def test_golay_keys_meet_for_every_pair_within_three_bits():
    rng, tables = np.random.default_rng(2), simhash.golay_tables()
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    shared = [{(int(r), int(k)) for r, k in zip(*simhash.keys(x, tables))} for x in (a, b)]
    assert {r for r, _ in shared[0] & shared[1]} == set(range(len(a)))


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [16384, 8])
def test_simhash_groups_equal_brute_force(spark, block, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(500)]
    texts = [None, "", "One", "one TWO", " ".join(rng.choices(words, k=20_000))]
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper().replace("é", "É"))
    texts += texts[:40]
    links = simhash.fingerprint_links
    monkeypatch.setattr(simhash, "fingerprint_links", lambda nodes, bits: links(nodes, bits, block))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fp", F.lit("clash")) \
        .withColumn("id", F.lit(0))
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert [got[i].fp % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == smallest_reachable(len(texts), near)
    assert simhash.simhash_groups(docs.limit(0)).isEmpty()


def test_long_runs_of_one_key_stay_connected():
    fps = np.cumsum(np.r_[0, np.uint64(1) << np.arange(60, dtype=np.uint64)], dtype=np.uint64)  # each one bit from the next
    src, dst = simhash._links_of_runs(np.zeros(61, int), fps, 3)
    assert len(set(smallest_reachable(61, list(zip(src, dst))))) == 1 and len(src) == 60


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(60, 16))
    v = np.concatenate([centers, *(centers[:20] + rng.normal(size=(20, 16)) * s for s in (0.05, 0.2, 0.4, 0.45))])
    v = np.concatenate([v, np.repeat(v[:1], 40, 0), 1e30 * v[5:6]])
    bad = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, [float(np.float32(x)) for x in r]) for i, r in enumerate(v)] + [(1000 + i, b) for i, b in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("v", F.lit(1)).withColumn("node", F.lit("x"))
    got = {r.vec_id: r for r in embedding_groups(table, shards=3, block_rows=50).collect()}
    u = v.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    root = smallest_reachable(len(v), list(zip(*np.nonzero(near))))
    assert [got[i].n_links for i in range(len(v))] == list(near.sum(1) - 1)
    assert [got[i].component_id for i in range(len(v))] == root
    assert all((got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(bad)))
    assert embedding_groups(table.limit(0)).isEmpty()


def test_graph_finds_what_exact_comparison_finds():
    rng = np.random.default_rng(5)
    v = rng.normal(size=(4000, 32))
    v[2000:] = v[:2000] + rng.normal(size=(2000, 32)) * 0.3
    graph = Graph(v)
    assert graph.audit(0.9, 0.99) >= 0.99
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    exact = set(zip(*np.nonzero(u @ u.T >= 0.9)))
    found = {pair for r, c, _ in graph.within(v, 0.9) for pair in zip(r, c)}
    assert len(exact & found) >= 0.99 * len(exact)


def test_packed_graph_is_small_and_answers_alike():
    """Tasks hold packed graphs, so these keep no second copy of the vectors."""
    v = np.random.default_rng(8).normal(size=(3000, 64)).astype(np.float32)
    graph = Graph(v)
    packed = pickle.loads(pickle.dumps(graph.packed()))
    assert len(pickle.dumps(packed)) < v.nbytes
    a, b = ([np.concatenate(x) for x in zip(*g.within(v[:200], 0.3))] for g in (graph, Graph.unpacked(packed, v)))
    assert len(a[0]) > 200 and all((x == y).all() for x, y in zip(a, b))
