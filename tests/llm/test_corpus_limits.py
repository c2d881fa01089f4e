"""Rare languages, short benchmark items, dense groups and hostile texts.
All texts here are made up for the tests, the credentials in them too."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellcast.llm import jobs
from sellcast.llm.common import bounded_sample
from sellcast.llm.decontamination import SeedTable
from sellcast.llm.embedding_dedup import embedding_groups
from sellcast.llm.hnsw import Graph
from sellcast.llm.language_id import fit_languages, identify_languages
from sellcast.llm.secret_scan import SecretScanner


def test_a_rare_language_is_learned_from_a_large_table(spark):
    common = spark.range(30_000).selectExpr("id AS doc_id", "'aa' AS lang", "concat('bako limu tali ', id, ' koba muli w', hash(id)) AS text")
    rare = spark.createDataFrame([(100_000 + i, "zz", "schung eipf tzei pfung tzsch") for i in range(3)], "doc_id long, lang string, text string")
    table = common.unionByName(rare)
    sizes = dict(bounded_sample(table, "doc_id", 500, "lang").groupBy("lang").count().collect())
    assert sizes["zz"] == 3 and 300 < sizes["aa"] < 700
    model = fit_languages(table, sample_rows=500, words=300, grams=200)
    asked = spark.createDataFrame([(1, "Schung tzeipf"), (2, "limu bako"), (3, "m² x² y²"), (4, "²³ 12 _"), (5, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()}
    assert found[1] == "zz" and found[2] == "aa" and found[3] in ("aa", "zz") and found[4] == found[5] == "und"


@pytest.mark.parametrize("length", range(5, 14))
def test_every_allowed_replacement_is_found(length):
    item = [f"w{i}" for i in range(length)]
    table = SeedTable([(1, " ".join(item)), (2, "some other text of more than seven words here")])
    allowed = length - int(np.ceil(0.8 * length))
    for a in range(length):
        for b in range(length):
            text = ["x"] * 20 + [w if i not in (a, b if allowed > 1 else a) else "replaced" for i, w in enumerate(item)] + ["x"] * 20
            codes = np.array([table.codes.get(w, 0) for w in text])
            assert any(table.items[i][0] == 1 for i, *_ in table.overlaps(codes)), (length, a, b)


def test_repeated_token_starts_are_read_once():
    scanner = SecretScanner()
    text = b"token " + b"eyJ" * 350_000
    start = time.perf_counter()
    scanner.scan(text)
    scanner.scan(b"secret aB3xK9mQ2vL7pT5w" + b" " * 500_000 + b"x" + b" qwertyuiopasdfgh" * 20_000)
    assert time.perf_counter() - start < 15
    line = "token: \\neyJhbGciOi.eyJzdWIiOi.c2lnbmF0dXJl"
    assert any(line[a:b].startswith("eyJ") and line[a:b].endswith("dXJl") for _, a, b, _ in scanner.scan(line.encode()))


def plain_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_known_forms_equal_plain_patterns_on_random_texts():
    rng, scanner = random.Random(4), SecretScanner()
    pieces = ["password", "PASSWD", "secret", "Token", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCD1234EFGH5678", "0a" * 9,
              "beef", "x", "é", "\n", "eyJ", ".", "-", "12345", "\\n", "ſecret", "toKen"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 25)))
        assert [s[:3] for s in scanner.scan(text.encode()) if s[0] != "novel"] == plain_spans(text), text


def test_dense_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    v = np.concatenate([rng.normal(size=(1500, 24)), rng.normal(size=24) + 0.15 * rng.normal(size=(2500, 24))]).astype(np.float32)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embedding_groups(table, shards=2, block_rows=1500).collect()}
    u = v.astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    assert [got[i].n_links for i in range(len(v))] == list(near.sum(1) - 1)
    assert {got[i].component_id for i in range(1500, len(v))} == {min(np.flatnonzero(near[1500:].any(0)))}


def test_a_graph_with_severed_links_is_left_aside():
    rng = np.random.default_rng(6)
    v = np.repeat(rng.normal(size=(1500, 16)), 2, 0) + 0.05 * rng.normal(size=(3000, 16))
    graph = Graph(v)
    for layer in graph.layers:
        layer[:] = -1
    assert graph.audit(0.9, 0.995) == 1.0 and graph.exact
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    assert sum(len(r) for r, _, _ in graph.within(v, 0.9)) == pytest.approx((u @ u.T >= 0.9).sum(), abs=2)


def test_reports_of_the_jobs(spark, odd_dir):
    """Columns that only the jobs derive: held-out rows, words taken, fingerprints and checksums."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    mixed = jobs.source_mixture(spark, odd_dir).where("taken <> size * copies or copies > 2 or target > 2 * source_size")
    assert mixed.isEmpty()
    prints = jobs.document_near_duplicates(spark, odd_dir)
    assert prints.where(F.col("fingerprint").rlike("^[0-9a-f]{16}$") & (F.col("component_id") <= F.col("doc_id"))).count() == docs
    secrets = jobs.document_secrets(spark, odd_dir)
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # checksum of an empty list
    assert secrets.where((F.col("base_sha256") == nothing) == (F.col("n_assign") + F.col("n_access") + F.col("n_hex") == 0)).count() == docs
