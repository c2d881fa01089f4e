"""Toxicity of texts by boosted trees over a few dense measures.

The measures are densities of insults from a short word list and of words
learned from labelled texts, insults near a second-person word, capitals,
punctuation, and letters disguised by signs or digits.  Isotonic regression
turns the trees' votes into probabilities.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.llm.common import bounded_sample, struct, text_slices
from sellcast.session import materialize

WORDS = re.compile(r"[^\W\d_]+")

#: Plain insults in English, French, German and Spanish.
INSULTS = frozenset("""
abruti arschloch asshole bastard bitch cabron clown connard crétin cretino degenerate depp disgusting dreck dumb
dumbass estúpido fool fuck garbage idiot idiota idiote imbecile imbécil imbécile jerk kretin loser moron pathetic
pendejo pig retard salaud scum shit slut stupid stupide subnormal trash trottel ugly vermin whore wichser worthless
""".split())

#: Words that address the reader.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "tú ti tus usted ustedes vosotros".split())

DISGUISED = re.compile(r"[^\W\d_][@$*!013457]+[^\W\d_]")

NAMES = ("insults", "learned", "weight", "any_hit", "near_you", "capitals", "all_caps", "exclaims", "marks", "disguised",
         "log_words")


#: Lengths of word beginnings that are learned next to whole words (0), so
#: that other endings of an insult count too.
STEMS = (0, 4, 5, 6)

Learned = dict[int, dict[str, float]]


def _weight(word: str, learned: Learned) -> float:
    return max(learned[n].get(word[:n or None], 0.0) for n in STEMS)


def text_features(text: str, learned: Learned, near: int = 6) -> list[float]:
    """The measures in the order of ``NAMES``; all zero for a text without
    words.  ``learned``: weights of words and word beginnings, by length."""
    words = WORDS.findall(text.lower())
    n = len(words)
    if not n:
        return [0.0] * len(NAMES)
    plain = known = weight = close = 0.0
    if not INSULTS.isdisjoint(words) or any(not learned[k].keys().isdisjoint({w[:k or None] for w in words}) for k in STEMS):
        last, hits = -near - 1, []
        for i, w in enumerate(words):
            if w in SECOND_PERSON:
                close += sum(i - h <= near for h in hits[-near:])
                last = i
            speaks = _weight(w, learned)
            if speaks or w in INSULTS:
                plain += w in INSULTS
                known += speaks > 0
                weight += speaks
                close += i - last <= near
                hits.append(i)
    upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = sum(map(text.count, "!?*#%&$"))
    return [100 * plain / n, 100 * known / n, weight, plain + known, 100 * close / n, upper / len(text),
            float(text.isupper()), 100 * text.count("!") / n, 100 * marks / n, 100 * len(DISGUISED.findall(text)) / n,
            float(np.log(n))]


def _features(docs: DataFrame, learned: Learned) -> DataFrame:
    def run(batches):
        for batch in batches:
            for b in text_slices(batch, 1):
                x = [text_features(t or "", learned) for t in b.column(1).to_pylist()]
                yield pa.record_batch([b.column(0), pa.array(x, pa.list_(pa.float64()))], ["_id", "x"])

    id_type = docs.schema["_id"]
    return docs.select("_id", "_text").mapInArrow(run, T.StructType([id_type, *struct(x="doubles").fields]))


def _distinct_terms(wanted: frozenset | None = None):
    """(size, term, family) once per text, for words and word beginnings.
    Near copies mostly share the word with the smallest checksum, so counting
    families keeps them from counting apart."""

    def run(batches):
        for b in (part for batch in batches for part in text_slices(batch, 0)):
            rows = []
            for text in b.column(0).to_pylist():
                words = set(WORDS.findall((text or "").lower()))
                family = min((zlib.crc32(w.encode()) for w in words), default=0)
                terms = {(n, w[:n or None]) for n in STEMS for w in words if len(w) > n}
                rows += [(*t, family) for t in (terms if wanted is None else terms & wanted)]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in
                                   enumerate((pa.int64(), pa.string(), pa.int64()))], ["size", "term", "family"])
    return run


def learn_insults(labelled: DataFrame, least: float = 15.0) -> Learned:
    """Words and word beginnings that speak for a toxic text, from labelled
    ones (_text, _label).  Most texts with such a term are toxic, and the
    log-likelihood ratio of its counts in both kinds reaches ``least``.  All such
    terms are kept, with their log odds as weights."""
    learned: Learned = {n: {} for n in STEMS}
    totals = {r[0]: r[1] for r in labelled.groupBy("_label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return learned
    share = toxic / (toxic + clean)

    def families(label, wanted=None):
        rows = labelled.where(F.col("_label") == label).select("_text")
        return (rows.mapInArrow(_distinct_terms(wanted), struct(size="long", term="string", family="long"))
                .distinct().groupBy("size", "term").count())

    # A term that no clean text holds needs this many toxic ones to reach ``least``.
    enough = least / (-2 * np.log(share))
    a = {(r[0], r[1]): r[2] for r in families(1).where(F.col("count") >= enough).collect()}
    b = {(r[0], r[1]): r[2] for r in families(0, frozenset(a)).collect()}
    for (size, term), n in a.items():
        m = b.get((size, term), 0)
        ratio = 2 * (n * np.log(n / ((n + m) * share)) + (m and m * np.log(m / ((n + m) * (1 - share)))))
        if n > m and ratio >= least:
            learned[size][term] = float(np.log((n + 0.5) / toxic / ((m + 0.5) / clean)))
    return learned


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", threshold: float = 0.5, sample_rows: int = 20_000, trees: int = 12,
                   depth: int = 3) -> DataFrame:
    """(id_col, score, predicted) for every document; ``predicted`` is 1 from
    ``threshold`` on.

    Learns from at most about ``sample_rows`` rows of ``labels`` (id_col,
    label_col of 0 or 1); null labels are left out.  If only one label
    occurs, every score is that label's, and 0 without labels.  A fifth of the sample
    only calibrates: neither words nor trees are learned from it.  Null and empty texts are
    scored like a text without any sign of toxicity."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    known = bounded_sample(labels.where(F.col(label_col).isNotNull()), id_col, sample_rows) \
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    labelled = materialize(rows.join(known, "_id"))
    share = labelled.agg(F.avg("_label")).first()[0]
    if share in (None, 0, 1):
        score = F.lit(float(share or 0.0))
        return rows.select(F.col("_id").alias(id_col), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
    apart = F.pmod(F.xxhash64("_id", F.lit(23)), F.lit(5)) == 0
    learned = learn_insults(labelled.where(~apart))
    x = array_to_vector("x").alias("features")
    fit_on = _features(labelled, learned).join(known, "_id").select("_id", x, F.col("_label").cast("double").alias("label"))
    fit_on = materialize(fit_on.coalesce(4))
    taught, judged = fit_on.where(~apart), fit_on.where(apart)
    if taught.select("label").distinct().count() < 2 or judged.select("label").distinct().count() < 2:
        taught = judged = fit_on  # too few labels to spare any
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, maxBins=64,
                          cacheNodeIds=False).fit(taught)
    vote = vector_to_array("rawPrediction")[1].alias("vote")
    calibration = IsotonicRegression(featuresCol="vote", labelCol="label", predictionCol="score") \
        .fit(model.transform(judged).select("label", vote))
    votes = model.transform(_features(rows, learned).select("_id", x)).select("_id", vote)
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return calibration.transform(votes).select(F.col("_id").alias(id_col), score.alias("score"),
                                               (score >= threshold).cast("int").alias("predicted"))
