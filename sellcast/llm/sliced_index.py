"""A bit-sliced index of integer vectors, for the largest inner products.

Each attribute is kept as bitmaps over the rows: one for each binary digit.  A
query adds them up with logical operations, so that one step handles 64 rows, and
gets its scores as bitmaps too.  The best rows are then found from the highest
digit downward, without ever writing out all scores.
"""

from __future__ import annotations

import numpy as np


def _bitmap(bits: np.ndarray, words: int) -> np.ndarray:
    packed = np.zeros(words * 8, np.uint8)
    packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
    return packed.view(np.uint64)


class SlicedIndex:
    """Integer vectors by binary digits.

    ``ids`` tell the rows apart and stand in ascending order.  ``low`` is the smallest
    value of each attribute, and ``digits`` how many bitmaps in ``slices`` hold what each
    value has above it, lowest digit first."""

    #: What has to be stored to open the index again.
    PARTS = {"ids": np.int64, "low": np.int64, "digits": np.int64, "slices": np.uint64}

    def __init__(self, ids: np.ndarray, low: np.ndarray, digits: np.ndarray, slices: np.ndarray):
        self.ids, self.low, self.digits, self.slices = ids, low, digits, slices
        words = -(-len(ids) // 64)
        self.first = np.r_[0, np.cumsum(digits)].astype(int)  # where the slices of each attribute begin
        slices = slices.reshape(-1, words)
        self.maps = np.concatenate([slices, ~slices])  # the second half holds the complements
        self.rows = _bitmap(np.ones(len(ids), np.uint8), words)

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> "SlicedIndex":
        """Index ``values`` (rows, attributes)."""
        order = np.argsort(ids, kind="stable")
        values, words = values[order], -(-len(ids) // 64)
        low = values.min(0)
        above = (values - low).view(np.uint64)
        digits = np.array([int(x).bit_length() for x in above.max(0)], np.int64)
        slices = [_bitmap((above[:, i] >> np.uint64(j)).astype(np.uint8) & 1, words)
                  for i, n in enumerate(digits) for j in range(n)]
        return cls(ids[order], low, digits, np.concatenate(slices) if slices else np.zeros(0, np.uint64))

    def scores(self, query: np.ndarray) -> tuple[int, list[np.ndarray]]:
        """The inner products with ``query`` as a constant and the bitmaps of what is added to it, lowest digit first.

        A negative weight adds the complement of its attribute, so that nothing is ever taken away."""
        constant, parts = 0, {}
        for i in np.flatnonzero(query[:len(self.low)]):
            weight, digits = int(query[i]), int(self.digits[i])
            constant += weight * int(self.low[i]) + (weight * ((1 << digits) - 1) if weight < 0 else 0)
            start = self.first[i] + (len(self.maps) // 2 if weight < 0 else 0)
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for j in range(digits):
                        parts.setdefault(shift + j, []).append(start + j)
        sums, carried, level = [], [], 0
        while carried or any(k >= level for k in parts):
            maps = np.concatenate([self.maps[parts.get(level, [])], *carried])
            carried = []
            while len(maps) > 1:  # full adders turn three bitmaps into one here and one on the next level
                n = max(1, len(maps) // 3)
                a, b = maps[:n], maps[n:2 * n]
                half = a ^ b
                if len(maps) == 2:
                    carried.append(a & b)
                    maps = half
                else:
                    c = maps[2 * n:3 * n]
                    carried.append(a & b | half & c)
                    maps = np.concatenate([half ^ c, maps[3 * n:]])
            sums.append(maps[0] if len(maps) else np.zeros_like(self.rows))
            level += 1
        return constant, sums

    def top(self, query: np.ndarray, k: int, own=None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` largest scores, ties to the smaller id; rows with the id ``own`` take no part."""
        constant, sums = self.scores(query)
        open_ = self.rows.copy()  # rows that may still be among the best
        for at in range(np.searchsorted(self.ids, own), np.searchsorted(self.ids, own, "right")) if own is not None else ():
            open_[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        sure, missing = np.zeros_like(open_), k
        for digit in reversed(sums):
            with_it = open_ & digit
            n = int(np.bitwise_count(with_it).sum())
            if n > missing:
                open_ = with_it
            else:
                sure, missing, open_ = sure | with_it, missing - n, open_ & ~digit
        # The rows left open have one score: those with the smallest ids fill up.
        rows = np.r_[self._positions(sure), self._positions(open_)[:missing]]
        scores = np.zeros(len(rows), np.uint64)
        for level, digit in enumerate(sums[:64]):
            scores |= (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)) << np.uint64(level)
        scores = (scores + np.uint64(constant % 2**64)).view(np.int64)
        order = np.lexsort((self.ids[rows], -scores))
        return self.ids[rows][order], scores[order]

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        word, bit = np.nonzero(np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return words[word] * 64 + bit
