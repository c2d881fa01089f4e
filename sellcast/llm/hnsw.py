"""A navigable small-world graph over the vectors of one shard.

Nodes are ordered by level, highest first, so that each layer holds a prefix
of the nodes.  All searches run for many queries at once.
"""

from __future__ import annotations

import numpy as np

#: Queries searched together; bounds the table of visited nodes.
TOGETHER = 256

#: Similarities computed at a time where queries are compared with all nodes.
COMPARED = 4_000_000

#: Nodes linked by comparing all of them; later nodes are found by searching.
FIRST = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in single precision for searching."""
    out = np.empty(vectors.shape, np.float32)
    for i in range(0, len(vectors), 8192):  # only a part is held in double precision
        v = vectors[i:i + 8192].astype(np.float64)
        v /= np.abs(v).max(1, keepdims=True)
        out[i:i + 8192] = v / np.linalg.norm(v, axis=1, keepdims=True)
    return out


class Graph:
    """``links``: neighbours kept per node, twice as many in the lowest layer.
    ``build_width`` and ``width``: beams for linking and, at first, for searching."""

    def __init__(self, vectors: np.ndarray, links: int = 16, build_width: int = 48, width: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        level = (-np.log(1 - rng.random(len(vectors))) / np.log(links)).astype(int)
        self.order = np.argsort(-level, kind="stable")
        self.points, self.width, self.exact = unit(vectors)[self.order], width, False
        sizes = [int((level >= k).sum()) for k in range(level.max(initial=0) + 1)]
        self.layers: list[np.ndarray] = []  # highest first
        for k in range(len(sizes) - 1, -1, -1):
            self._add_layer(sizes[k], links * (1 + (k == 0)), build_width)

    def packed(self) -> dict:
        """The graph without its points, which follow from the vectors."""
        return {k: x for k, x in self.__dict__.items() if k != "points"}

    @classmethod
    def unpacked(cls, packed: dict, vectors: np.ndarray) -> "Graph":
        graph = cls.__new__(cls)
        graph.__dict__.update(packed, points=unit(vectors)[packed["order"]])
        return graph

    def _add_layer(self, size: int, links: int, width: int) -> None:
        layer = np.full((size, links), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(FIRST, min(done, 4 * FIRST))) if done else min(size, FIRST))
            own = self.points[new]
            k = min(len(new), width)
            near, sims = np.empty((len(new), k), np.int64), np.empty((len(new), k), np.float32)
            for i in range(0, len(new), TOGETHER):
                part = own[i:i + TOGETHER] @ own.T
                part[np.arange(len(part)), np.arange(i, i + len(part))] = -np.inf
                near[i:i + TOGETHER] = np.argpartition(-part, k - 1, axis=1)[:, :k]
                sims[i:i + TOGETHER] = np.take_along_axis(part, near[i:i + TOGETHER], 1)
            ids = new[near]
            if done:
                starts = self._descend(own)
                starts = np.where(starts < done, starts, 0)
                found = [self._beam(own[i:i + TOGETHER], starts[i:i + TOGETHER], layer[:done], width)
                         for i in range(0, len(new), TOGETHER)]
                ids = np.concatenate([ids, np.concatenate([f[0] for f in found])], axis=1)
                sims = np.concatenate([sims, np.concatenate([f[1] for f in found])], axis=1)
            for i in range(0, len(new), TOGETHER):
                layer[new[i:i + TOGETHER]] = self._spread(ids[i:i + TOGETHER], sims[i:i + TOGETHER], links)
            self._link_back(layer, new)
            done = int(new[-1]) + 1
        self.layers.append(layer)

    def _spread(self, ids: np.ndarray, sims: np.ndarray, links: int) -> np.ndarray:
        """The best ``links`` candidates of each row: first those nearer to the
        node than to any chosen one, so that links lead in all directions."""
        order = np.argsort(-sims, axis=1)[:, :4 * links]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        points = self.points[ids]
        between = points @ points.transpose(0, 2, 1)
        valid = sims > -np.inf
        chosen = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            covered = (chosen & (between[:, j] > sims[:, j, None])).any(1)
            chosen[:, j] = valid[:, j] & ~covered & (chosen.sum(1) < links)
        rank = np.where(chosen, 0, np.where(valid, 1, 2)) * ids.shape[1] + np.arange(ids.shape[1])
        best = np.argsort(rank, axis=1)[:, :links]
        out = np.where(np.take_along_axis(valid, best, 1), np.take_along_axis(ids, best, 1), -1)
        return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Give the neighbours of the new nodes links to them."""
        links = layer.shape[1]
        target, source = layer[new].ravel(), np.repeat(new, links)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else target
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
        for turn in range(int(place.max(initial=-1)) // links + 1):
            now = place // links == turn
            nodes, row = np.unique(target[now], return_inverse=True)
            more = np.full((len(nodes), links), -1, np.int32)
            more[row, place[now] % links] = source[now]
            for i in range(0, len(nodes), TOGETHER):
                own = nodes[i:i + TOGETHER]
                ids = np.sort(np.concatenate([layer[own], more[i:i + TOGETHER]], axis=1), axis=1)
                usable = (ids >= 0) & np.c_[np.ones(len(ids), bool), ids[:, 1:] != ids[:, :-1]]
                sims = (self.points[ids] @ self.points[own][:, :, None])[..., 0]
                layer[own] = self._spread(ids, np.where(usable, sims, -np.inf), links)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """The nearest node found in the layers above, for each query."""
        at = np.zeros(len(queries), int)
        for layer in self.layers:
            for i in range(0, len(queries), TOGETHER):
                part = slice(i, i + TOGETHER)
                ids, sims = self._beam(queries[part], at[part], layer, 8)
                at[part] = np.take_along_axis(ids, sims.argmax(1)[:, None], 1)[:, 0]
        return at

    def _beam(self, queries: np.ndarray, starts: np.ndarray, layer: np.ndarray, width: int, step: int = 4):
        """(ids, similarities) of the ``width`` best nodes met on the way from ``starts``."""
        n = len(queries)
        out_ids, out_sims = np.zeros((n, width), np.int64), np.full((n, width), -np.inf, np.float32)
        seen = np.zeros((n, len(layer)), bool)
        seen[np.arange(n), starts] = True
        rows, ids, sims = np.arange(n), out_ids.copy(), out_sims.copy()
        ids[:, 0], sims[:, 0] = starts, (queries * self.points[starts]).sum(1)
        fresh = sims > -np.inf
        step = min(step, width)
        while len(rows):
            waiting = np.where(fresh, sims, -np.inf)
            pick = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            usable = np.take_along_axis(waiting, pick, 1) > -np.inf
            np.put_along_axis(fresh, pick, False, 1)
            near = np.where(usable[..., None], layer[np.take_along_axis(ids, pick, 1)], -1).reshape(len(rows), -1)
            near.sort(axis=1)
            usable = (near >= 0) & ~seen[rows[:, None], near]
            usable[:, 1:] &= near[:, 1:] != near[:, :-1]
            r, c = np.nonzero(usable)
            seen[rows[r], near[r, c]] = True
            new = np.full(near.shape, -np.inf, np.float32)
            new[r, c] = np.einsum("ij,ij->i", self.points[near[r, c]], queries[rows[r]])
            ids, sims = np.concatenate([ids, near], axis=1), np.concatenate([sims, new], axis=1)
            fresh = np.concatenate([fresh, usable], axis=1)
            best = np.argpartition(-sims, width - 1, axis=1)[:, :width]
            ids, sims, fresh = (np.take_along_axis(x, best, 1) for x in (ids, sims, fresh))
            going = fresh.any(1)
            if not going.all():
                over = ~going
                out_ids[rows[over]], out_sims[rows[over]] = ids[over], sims[over]
                rows, ids, sims, fresh = rows[going], ids[going], sims[going], fresh[going]
        return out_ids, out_sims

    def within(self, vectors: np.ndarray, similarity: float):
        """Yield (query, node, similarity) arrays of all pairs with at least
        ``similarity``, nodes as positions in the vectors that the graph was built from.

        A beam with over a quarter of such nodes is widened.  Once it would visit
        about as many nodes as there are, the query is compared with all of them instead."""
        queries = unit(vectors)
        todo, width = np.arange(len(queries)), self.width
        starts = np.zeros(0, int) if self.exact else self._descend(queries)
        while len(todo) and not self.exact and width * self.layers[-1].shape[1] < len(self.points):
            again = []
            together = max(1, TOGETHER * 64 // max(64, width))
            for i in range(0, len(todo), together):
                part = todo[i:i + together]
                ids, sims = self._beam(queries[part], starts[part], self.layers[-1], width)
                hit = sims >= similarity
                full = 4 * hit.sum(1) > width
                again.append(part[full])
                r, c = np.nonzero(hit & ~full[:, None])
                yield part[r], self.order[ids[r, c]], sims[r, c]
            todo, width = np.concatenate(again), 2 * width
        together = max(1, COMPARED // max(1, len(self.points)))
        for i in range(0, len(todo), together):
            part = todo[i:i + together]
            sims = queries[part] @ self.points.T
            r, c = np.nonzero(sims >= similarity)
            yield part[r], self.order[c], sims[r, c]

    def audit(self, similarity: float, recall: float, queries: int = 200, seed: int = 3) -> float:
        """Widen the beam until searches find a share of ``recall``, on average over
        the queries, of what comparing with every vector finds; if no beam does, the
        graph is left aside and all comparisons become exact.  The queries are vectors of
        the shard, turned away until they are just within ``similarity``."""
        rng = np.random.default_rng(seed)
        own = self.points[rng.integers(0, len(self.points), queries)].astype(np.float64)
        away = rng.normal(size=own.shape)
        away -= (away * own).sum(1, keepdims=True) * own
        near = min(1.0, similarity + 0.002)
        away *= np.sqrt(1 - near * near) / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        turned = near * own + away
        there = np.concatenate([(unit(turned[i:i + 50]) @ self.points.T >= similarity).sum(1) for i in range(0, queries, 50)])
        while True:
            found = sum((np.bincount(r, minlength=queries) for r, _, _ in self.within(turned, similarity)), np.zeros(queries))
            share = float((found[there > 0] / there[there > 0]).mean()) if there.any() else 1.0
            if share >= recall or self.exact:
                return share
            self.width *= 2
            self.exact = self.width * self.layers[-1].shape[1] >= len(self.points)
