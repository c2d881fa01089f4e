"""Held-out accuracy of the text models, and odd texts.
All texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from sellcast.llm.common import held_out
from sellcast.llm.language_id import fit_languages, identify_languages
from sellcast.llm.toxicity import score_toxicity

ODD = [None, "", " \n", "123 !?", "ok", "word " * 60_000]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with their true quality and toxicity."""
    rng = random.Random(6)
    syllables = {"aa": "ba ko li mu ta".split(), "bb": "sch ung ei pf tz".split()}
    rows = []
    for i in range(600):
        lang = rng.choice(["aa", "aa", "bb"])
        words = ["".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        toxic, poor = rng.random() < 0.2, rng.random() < 0.2
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["idiot", "zorgo" + rng.choice(["s", "ne", "ta"])])
        text = " ".join(w + "%%%" if poor else w for w in words)
        rows.append((i, text, lang, int(not poor), int(toxic)))
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int") \
        .withColumn("score", F.lit("clash")).withColumn("x", F.lit("clash")).cache()


def accuracy(scored, corpus, truth, predicted):
    both = scored.join(corpus.select("doc_id", truth), "doc_id").where(held_out("doc_id") & F.col(truth).isNotNull())
    return both.agg(F.avg((F.col(truth) == F.col(predicted)).cast("int"))).first()[0]


@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic")])
def test_scores_of_held_out_documents(corpus, score, label):
    labels = corpus.where(~held_out("doc_id")).select("doc_id", label)
    got = score(corpus, labels).cache()
    assert got.count() == corpus.count() and got.where("score between 0 and 1").count() == corpus.count()
    assert accuracy(got, corpus, label, "predicted") > 0.95
    assert score(corpus.limit(0), labels).isEmpty()
    one = score(corpus, labels.where(F.col(label) == 1))  # nothing to tell apart
    assert one.where("predicted = 1").count() == corpus.count()
    assert score(corpus, labels.limit(0)).count() == corpus.count()


def test_languages_of_held_out_documents(corpus):
    model = fit_languages(corpus.where(~held_out("doc_id")), words=300)
    got = identify_languages(corpus, model)
    assert accuracy(got, corpus, "lang", "lang_pred") > 0.98
    odd = {r.doc_id: r.lang_pred for r in got.where("doc_id >= 1000").collect()}
    assert [odd[1000 + i] == "und" for i in range(len(ODD))] == [True, True, True, True, False, False]
    nothing = fit_languages(corpus.limit(0))
    assert identify_languages(corpus, nothing).where("lang_pred <> 'und'").isEmpty()
