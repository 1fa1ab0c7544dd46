"""Random-projection trees over vectors, searched through one priority queue."""

from __future__ import annotations

import heapq

import numpy as np


class Forest:
    """Trees of equal depth; each node splits at the median of a projection.

    Fitted on a sample. The nodes of a level share a direction, so a tree costs
    ``depth`` directions and ``2 ** depth`` thresholds whatever the data.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        rng = np.random.default_rng(seed)
        self.depth = depth
        # Differences of two points follow the spread of the data.
        self.ways = np.empty((trees, depth, sample.shape[1]), np.float32)
        self.cuts = np.zeros((trees, 1 << depth), np.float32)
        for t in range(trees):
            node = np.ones(len(sample), int)
            for level in range(depth):
                a, b = sample[rng.integers(len(sample), size=2)]
                way = a - b + rng.normal(size=len(a)) * 1e-3
                way /= np.linalg.norm(way)
                self.ways[t, level] = way
                along = sample @ way
                order = np.lexsort((along, node))
                parts = np.flatnonzero(np.diff(node[order], prepend=-1))
                for part in np.split(order, parts[1:]):
                    self.cuts[t, node[part[0]]] = np.median(along[part])
                node = 2 * node + (along > self.cuts[t, node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree: rows by columns."""
        out = np.ones((len(vectors), len(self.ways)), int)
        for t, ways in enumerate(self.ways):
            along = vectors @ ways.T
            for level in range(self.depth):
                node = out[:, t]
                out[:, t] = 2 * node + (along[:, level] > self.cuts[t, node])
        return out

    def search(self, vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The ``visits`` most promising leaves over all trees.

        A branch on the far side of a cut is worth as much as the widest
        margin on its way is small; all trees share the queue.
        """
        along = self.ways @ vector
        queue = [(0.0, t, 1, 0) for t in range(len(self.ways))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < visits:
            worst, t, node, level = heapq.heappop(queue)
            while level < self.depth:
                margin = float(along[t, level] - self.cuts[t, node])
                near = 2 * node + (margin > 0)
                heapq.heappush(queue, (max(worst, abs(margin)), t, near ^ 1,
                                       level + 1))
                node, level = near, level + 1
            found.append((t, node))
        return found
