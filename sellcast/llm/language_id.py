"""Language of a text by its words, backing off to character n-grams.

A known word counts by its log frequency in each language.  An unseen word
counts by the longest of its character n-grams that are known.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.llm.common import bounded_sample, struct, text_slices

WORDS = re.compile(r"[^\W\d_]+")

UNDETERMINED = "und"


class WordModel:
    """Log frequencies per language of words (order 0) and n-grams (order n).

    ``counts`` has the terms of each order, and how often each language uses them."""

    def __init__(self, languages: list[str], counts: dict[int, tuple[list[str], np.ndarray]]):
        self.languages = languages
        self.orders = sorted((n for n in counts if n), reverse=True)
        self.rows: dict[int, dict[str, int]] = {}
        self.logs: dict[int, np.ndarray] = {}
        for order, (terms, seen) in counts.items():
            self.rows[order] = {term: i for i, term in enumerate(terms)}
            self.logs[order] = np.log((seen + 0.1) / (seen + 0.1).sum(0))

    def log_odds(self, counts: Counter) -> np.ndarray:
        """Sum over the words, an unseen one counting with the mean of its n-grams."""
        rows = self.rows.get(0, {})
        terms = {n: ([], []) for n in (0, *self.orders)}  # places in the table, and how much each counts
        for word, times in counts.items():
            known = rows.get(word)
            if known is not None:
                terms[0][0].append(known)
                terms[0][1].append(times)
                continue
            marked = f"<{word}>"
            for n in self.orders:
                find = self.rows[n].get
                grams = [g for i in range(len(marked) - n + 1) if (g := find(marked[i:i + n])) is not None]
                if grams:
                    terms[n][0].extend(grams)
                    terms[n][1].extend([times / len(grams)] * len(grams))
                    break
        return sum((np.array(much) @ self.logs[n][at] for n, (at, much) in terms.items() if at),
                   np.zeros(len(self.languages)))

    def predict(self, text: str) -> tuple[str, float]:
        """(language, probability); undetermined with 0 if there is no letter."""
        words = WORDS.findall(text.lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        total = self.log_odds(Counter(words))
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _count_words(batches):
    for batch in (part for b in batches for part in text_slices(b, 1)):
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(lang, Counter()).update(WORDS.findall(text.lower()))
        rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                               pa.array([r[2] for r in rows], pa.int64())], ["lang", "term", "n"])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_rows: int = 2_000, words: int = 20_000, grams: int = 8_000,
                  orders=(5, 4, 3, 2, 1)) -> WordModel:
    """Count words and n-grams of labelled texts, at most about ``sample_rows``
    of each language, and keep each language's most frequent ones: ``words`` words and
    ``grams`` n-grams of each order.  A rare language thus learns as much from a large
    corpus as from a small one."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).withColumn("_lang", F.col(lang_col).cast("string"))
    sample = bounded_sample(rows, id_col, sample_rows, "_lang").select("_lang", text_col)
    counts = sample.mapInArrow(_count_words, struct(lang="string", term="string", n="long")) \
        .groupBy("lang", "term").agg(F.sum("n").alias("n"))
    marked = F.concat(F.lit("<"), "term", F.lit(">"))
    terms = F.array(F.struct(F.lit(0).alias("size"), F.col("term")))
    for n in orders:
        pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))),
                             lambda i, n=n: F.struct(F.lit(n).alias("size"), F.substring(marked, i, F.lit(n)).alias("term")))
        terms = F.concat(terms, pieces)
    totals = (counts.select("lang", "n", F.explode(terms).alias("t"))
              .groupBy("lang", "t.size", "t.term").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "term")))
              .groupBy("size", "term").agg(F.min(F.col("rank") - F.when(F.col("size") == 0, words).otherwise(grams)).alias("over"),
                                           F.collect_list(F.struct("lang", "n")).alias("langs")))
    kept = totals.where("over <= 0").orderBy("size", "term").select("size", "term", "langs.lang", "langs.n").toArrow().combine_chunks()
    used = kept["lang"].combine_chunks()
    names = used.flatten().dictionary_encode()
    order = np.argsort(names.dictionary.to_pylist())
    counts = np.zeros((len(kept), len(order)))
    counts[np.repeat(np.arange(len(kept)), used.value_lengths()), np.argsort(order)[names.indices]] = kept["n"].combine_chunks().flatten()
    size = kept["size"].to_numpy()
    tables = {n: (kept["term"].take(np.flatnonzero(size == n)).to_pylist(), counts[size == n]) for n in np.unique(size).tolist()}
    return WordModel([names.dictionary[i].as_py() for i in order], tables)


def identify_languages(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) for every document; ``und`` and 0 for a text
    that is null or has no letter, or if the model has seen no language."""

    def run(batches):
        for batch in batches:
            for b in text_slices(batch, 1):
                found = [model.predict(t or "") for t in b.column(1).to_pylist()]
                yield pa.record_batch([b.column(0), pa.array([f[0] for f in found], pa.string()),
                                       pa.array([f[1] for f in found], pa.float64())], [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, T.StructType([rows.schema[id_col], *struct(lang_pred="string", score="double").fields]))
