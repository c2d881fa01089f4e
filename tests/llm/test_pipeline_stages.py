"""The stages from raw documents to a mixture, each on its own input.
All texts, insults and passwords here are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy string"


def prose(rng, n):
    return " ".join("".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with labels and a benchmark."""
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    """Documents of (id, text, source), with columns named like those the stages use."""
    full = [(i, t, None, s, len(t) if t is not None else None, "clash", "clash") for i, t, s in rows]
    return spark.createDataFrame(full, COLUMNS)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_tables_stay_empty(spark, folder, name, stage):
    got = stage(spark, table(spark, []), folder)
    assert got.isEmpty() and set(COLUMNS.replace(" long", "").replace(" string", "").split(", ")) == set(got.columns)


def test_toxic_documents_go_and_all_others_stay(spark, folder):
    rng = random.Random(5)
    rows = [(i, prose(rng, 30) + (" you idiot, you stupid loser" if i % 4 == 0 else ""), "a") for i in range(400)]
    rows += [(500, None, None), (501, "", "a"), (None, prose(rng, 20), "a"), (502, prose(rng, 5), "a"), (502, prose(rng, 5), "a")]
    got = pipeline.drop_toxic(spark, table(spark, rows), folder).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, *_ in rows if i is None or i >= 400 or i % 4)


def test_one_document_of_each_group_stays(spark, folder):
    rng = random.Random(6)
    a, b, c = (prose(rng, 300) for _ in range(3))
    rows = [(3, a, "a"), (7, a, "b"), (9, a + " ", "a"), (4, b, "a"), (4, b, "a"), (5, None, "a"), (6, "", "a"), (None, c, "a")]
    got = pipeline.drop_near_duplicates(spark, table(spark, rows), folder).collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "4", "5", "None"]


def test_documents_with_benchmark_passages_go(spark, folder):
    rng, passage = random.Random(7), spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    rows = [(1, f"{prose(rng, 20)} {passage} {prose(rng, 9)}", "a"), (2, prose(rng, 2000), "a"), (3, None, None), (None, "", "a"),
            (2, prose(rng, 10), "a")]
    got = pipeline.drop_benchmark_leaks(spark, table(spark, rows), folder).collect()
    assert sorted(str(r.doc_id) for r in got) == ["2", "2", "3", "None"]


def test_secrets_are_masked_in_place(spark, folder):
    rows = [(1, "the password: hunter22", "a"), (2, None, None), (None, "clean", "a"), (2, "", "a")]
    got = pipeline.mask_secrets(spark, table(spark, rows), folder).collect()
    assert sorted((str(r.doc_id), str(r.text), r.n_chars or 0) for r in got) == [
        ("1", "the [secret]", 12), ("2", "", 0), ("2", "None", 0), ("None", "clean", 5)]


def test_mixture_repeats_documents(spark, folder):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(400)] + [(None, "w " * 10, "a")] * 40 + [(900, "w", "a")] * 3 + [(901, None, None)]
    got = pipeline.mix(spark, table(spark, rows), folder).collect()
    words = sum(len((r.text or "").split()) for r in got)
    assert words == pytest.approx(1.5 * 4403, rel=0.05)
    assert {r.copy for r in got} == {1, 2} and {r.copies for r in got} == {"clash"}
    assert len({(r.doc_id, r.copy) for r in got if r.doc_id is not None and r.doc_id < 900}) == \
        sum(r.doc_id is not None and r.doc_id < 900 for r in got)


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_texts(spark, folder):
    rng, passage = random.Random(8), spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    insult, copied, other = " you idiot, you stupid loser", prose(rng, 300), prose(rng, 300)
    kept = lambda stage, rows: sorted(((str(r.doc_id), r.text) for r in stage(spark, table(spark, rows), folder).collect()
                                       if r.doc_id is None or r.doc_id >= 400))

    taught = [(i, prose(rng, 30) + (insult if i % 4 == 0 else ""), "a") for i in range(400)]
    clean = prose(rng, 30)
    assert kept(pipeline.drop_toxic, taught + [(i, t, "a") for i in (None, 500) for t in (clean, clean + insult)]) == \
        [("500", clean), ("None", clean)]
    assert kept(pipeline.drop_near_duplicates, [(None, copied, "a"), (None, copied, "a"), (500, copied, "a"), (500, other, "a")]) == \
        sorted([("500", copied), ("500", other)])
    assert kept(pipeline.drop_benchmark_leaks, [(i, t, "a") for i in (None, 500) for t in (clean, f"{clean} {passage}")]) == \
        [("500", clean), ("None", clean)]


def test_sources_meet_their_targets_without_ids(spark, folder):
    rows = [(None, "w " * 10, s) for s, n in (("a", 300), ("b", 300), ("c", 300)) for _ in range(n)]
    got = [r.source for r in pipeline.mix(spark, table(spark, rows), folder).collect()]
    # 1350 documents by weights 5, 2 and 1; a source gives twice its size at most
    assert [got.count(s) for s in "abc"] == pytest.approx([600, 500, 250], abs=1)
