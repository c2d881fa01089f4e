"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed is a fixed mask over neighbouring words that looks at some
positions and ignores the others, so a passage is found although words in it
were replaced.  The masked words of all benchmark texts form a table of hashes.
The same masks slide over each document; a hash in the table places the
benchmark text over the document at one offset, and the words there are then
compared one by one.
"""

from __future__ import annotations

import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import struct, text_slices

#: Positions that each mask looks at.  In any 13 words with up to two
#: replaced, at least one placement of a mask meets none of the two.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))

#: The same for texts of five to seven words, which may have one word replaced.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SHORT = 7

#: Odd multipliers that mix the masked words into one hash.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
               np.uint64)

#: Cells of the tables that are compared at a time.
PART = 4_000_000

#: Unknown words between documents, more than any mask spans.
GAP = 8

WORDS = re.compile(r"[^\W_]+")


class SeedTable:
    """Masked hashes of a set of benchmark texts."""

    def __init__(self, items: list[tuple[int, str]], window: int = 13, agreement: float = 0.8):
        self.window, self.agreement = window, agreement
        self.codes: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = WORDS.findall((text or "").lower())
            if len(words) >= len(MASKS[0]):
                self.items.append((item_id, np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words])))
        self.hashes, self.places = [], []
        for mask in MASKS + SHORT_MASKS:
            found = [(h, np.stack([np.full(len(at), i), at])) for i, (_, codes) in enumerate(self.items)
                     if mask in MASKS or len(codes) <= SHORT for at, h in [self.masked(codes, mask)]]
            h = np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in found)])
            places = np.concatenate([np.zeros((2, 0), int), *(x[1] for x in found)], axis=1)
            order = np.argsort(h, kind="stable")
            self.hashes.append(h[order])
            self.places.append(places[:, order])

    @staticmethod
    def masked(codes: np.ndarray, mask) -> tuple[np.ndarray, np.ndarray]:
        """Places where ``mask`` meets known words only, and the hashes there."""
        n = len(codes) - mask[-1]
        if n <= 0:
            return np.zeros(0, int), np.zeros(0, np.uint64)
        known = codes > 0
        at = known[:n].copy()
        for p in mask[1:]:
            at &= known[p:p + n]
        at = np.flatnonzero(at)
        h = np.zeros(len(at), np.uint64)
        for p, mix in zip(mask, MIX):
            h = (h ^ codes[at + p].astype(np.uint64)) * mix
            h ^= h >> np.uint64(29)
        return at, h

    def _placed(self, codes: np.ndarray) -> np.ndarray:
        """The distinct (item, offset) that equal hashes suggest, sorted.  They
        are gathered in parts, as a phrase repeated on both sides meets often."""
        longest = max((len(c) for _, c in self.items), default=0)
        span, found = len(codes) + longest + 1, [np.zeros(0, np.int64)]
        for mask, hashes, places in zip(MASKS + SHORT_MASKS, self.hashes, self.places):
            if not len(hashes):
                continue
            at, h = self.masked(codes, mask)
            low = np.searchsorted(hashes, h, "left")
            n = np.searchsorted(hashes, h, "right") - low
            at, low, n = at[n > 0], low[n > 0], n[n > 0]
            for part in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n) // PART)) + 1):
                times = n[part]
                row = np.repeat(low[part] - np.cumsum(times) + times, times) + np.arange(times.sum())
                found.append(np.unique(places[0][row] * span + np.repeat(at[part], times) - places[1][row] + longest))
        item, offset = np.divmod(np.unique(np.concatenate(found)), span)
        return np.stack([item, offset - longest])

    def overlaps(self, codes: np.ndarray):
        """(item, start, words, equal) of each placed benchmark text with a
        window of enough equal words.  Offsets are positions in ``codes``."""
        placed = self._placed(codes)
        cuts = np.flatnonzero(np.diff(placed[0])) + 1
        for group in np.split(placed, cuts, axis=1) if placed.size else []:
            item = self.items[group[0, 0]][1]
            width = min(self.window, len(item))
            need = int(np.ceil(self.agreement * width))
            for offsets in np.array_split(group[1], len(item) * group.shape[1] // PART + 1):
                places = offsets[:, None] + np.arange(len(item))
                inside = (places >= 0) & (places < len(codes))
                equal = (codes[np.where(inside, places, 0)] == item) & inside
                total = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
                enough = total[:, width:] - total[:, :-width] >= need
                for r in np.flatnonzero(enough.any(1)):
                    first, last = enough[r].argmax(), len(enough[r]) - enough[r][::-1].argmax() - 1 + width
                    hits = np.flatnonzero(equal[r, first:last]) + first
                    yield (group[0, 0], int(offsets[r] + hits[0]), int(hits[-1] - hits[0] + 1), len(hits))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       agreement: float = 0.8, slice_chars: int = 10_000_000) -> DataFrame:
    """Documents that hold benchmark passages: one row per document and item
    with (id_col, item_id_col, start_word, overlap_words, equal_words).

    An overlap is a run of ``window`` words, or the whole item if it is
    shorter, of which a share of ``agreement`` or more equals the item's words
    in place.  Case and punctuation do not count.  Items under five words are
    too short to identify and match nothing, like null and empty texts.  Of
    several overlaps with one item the one with most equal words is returned.

    Only the hash table of the benchmark goes to every executor.  A benchmark
    with more than ``slice_chars`` characters is cut into slices below that size,
    with one pass over the documents for each, so the table stays at about 12 bytes for each character of a slice."""
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).distinct()
    slices = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars) + 1
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k).collect()
        table = SeedTable([tuple(r) for r in part], window, agreement)
        one = rows.mapInArrow(_scan(table), struct(id="long", item="long", start="long", words="long", equal="long"))
        found = one if found is None else found.unionByName(one)
    best = F.max_by(F.struct("start", "words", "equal"), F.struct("equal", -F.col("start"))).alias("b")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("b.start").alias("start_word"),
        F.col("b.words").alias("overlap_words"), F.col("b.equal").alias("equal_words"))


def _scan(table):
    def run(batches):
        code = table.codes.get
        for batch in batches:
            for b in text_slices(batch, 1):
                words = [WORDS.findall((t or "").lower()) for t in b.column(1).to_pylist()]
                starts = np.cumsum([0] + [len(w) + GAP for w in words])
                gap = [0] * GAP
                codes = np.fromiter(chain.from_iterable(chain(map(code, w, repeat(0)), gap) for w in words),
                                    np.int64, starts[-1])
                found = [(int(np.searchsorted(starts, s, "right")) - 1, i, s, n, e)
                         for i, s, n, e in table.overlaps(codes)]
                ids = b.column(0).to_pylist()
                cols = [[ids[f[0]] for f in found], [table.items[f[1]][0] for f in found],
                        [f[2] - int(starts[f[0]]) for f in found], [f[3] for f in found], [f[4] for f in found]]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in cols], ["id", "item", "start", "words", "equal"])
    return run
