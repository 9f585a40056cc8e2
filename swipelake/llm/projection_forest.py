"""A random-projection forest (Dasgupta and Freund, 2008), searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of hyperplanes. Node 1 is a root; node n has children 2n and 2n + 1.

    Leaf ids are assigned consecutively across all trees, in tree order.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> ProjectionForest:
        """Fit a forest by median-splitting ``sample`` down to at most ``leaf_size`` points per leaf.

        Each split direction is the difference of two random points in the node, so splits adapt
        to the data distribution.
        """
        rng = np.random.default_rng(seed)
        leaves_per_tree = 1 << ((len(sample) - 1) // leaf_size).bit_length()
        normals = rng.standard_normal((trees, leaves_per_tree, sample.shape[1]))
        offsets = np.zeros((trees, leaves_per_tree))
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(sample))}
            for node in range(1, leaves_per_tree):
                rows = rows_by_node.pop(node)
                points, normal = sample[rows], normals[tree, node]
                if len(rows) > 1:
                    p1, p2 = rng.choice(points, 2, replace=False)
                    normal[:] = p1 - p2 if np.linalg.norm(p1 - p2) > 0 else normal
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                offsets[tree, node] = np.median(projections) if len(rows) else 0.0
                is_right = projections > offsets[tree, node]
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[~is_right],
                    rows[is_right],
                )
        return cls(normals, offsets)

    @property
    def leaves(self) -> int:
        """The total number of leaves across all trees."""
        return self.offsets.size

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves in each tree, a power of two."""
        return self.offsets.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        num_trees, leaves_per_tree = self.offsets.shape
        leaf_ids = np.empty((len(vectors), num_trees), np.int64)
        for tree in range(num_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("nd,nd->n", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaf_ids[:, tree] = (tree - 1) * leaves_per_tree + nodes
        return leaf_ids

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        A single priority queue holds the unvisited branches of all trees, ordered by the sum of
        squared distances to the hyperplanes that separate them from the query.
        """
        num_trees, leaves_per_tree = self.offsets.shape
        margins = self.normals @ query - self.offsets
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node
