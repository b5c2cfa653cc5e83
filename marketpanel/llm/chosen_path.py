"""Chosen-path trees over MinHash sketches.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A node
samples `1 / threshold` sketch positions on average, and has one child for each token that its
documents have at those positions. Two documents at the threshold thus share one child on average,
while less similar pairs are quickly separated.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from marketpanel.llm.batches import run_bounds, mix64
from marketpanel.llm.shingles import SKETCH_SIZE, find_component_roots

# A candidate pair's sketch similarity may be this many standard deviations below the threshold.
_SKETCH_MARGIN = 4.5
_MAX_TREES = 1000


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized to find a pair at `threshold` with probability `recall`.

    That probability applies to a pair followed down to `max_depth`. Recall is far higher at
    `min_depth`, where most leaves are, and for more similar pairs.
    """

    threshold: float = 0.75
    recall: float = 0.99
    leaf_size: int = 64
    min_depth: int = 3
    max_depth: int = 8

    def least_agreement(self) -> int:
        """Return the minimum number of matching sketch tokens for a pair to be compared exactly."""
        stddev = math.sqrt(SKETCH_SIZE * self.threshold * (1 - self.threshold))
        return math.floor(SKETCH_SIZE * self.threshold - _SKETCH_MARGIN * stddev)

    def tree_count(self) -> int:
        """Return the minimum tree count to reach `recall`, allowing for sketch sampling error."""
        matches = np.arange(max(self.least_agreement(), 0), SKETCH_SIZE + 1)
        coeffs = np.array([float(math.comb(SKETCH_SIZE, k)) for k in matches])
        pmf = (
            coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (SKETCH_SIZE - matches)
        )
        collision_probs = np.ones(len(matches))
        for _ in range(self.max_depth):
            per_draw_probs = np.outer(
                self._draw_chances(), collision_probs * matches / SKETCH_SIZE
            )
            collision_probs = 1 - (1 - per_draw_probs).prod(axis=0)
        for num_trees in range(1, _MAX_TREES + 1):
            if pmf @ (1 - (1 - collision_probs) ** num_trees) >= self.recall:
                return num_trees
        raise ValueError(
            f"Even {_MAX_TREES} trees do not reach a recall of {self.recall}"
        )

    def branch(
        self, sketches: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign the given `rows` of `sketches` to the children of their current `nodes`."""
        child_rows, child_nodes = [], []
        for draw, probability in enumerate(self._draw_chances(), 1):
            hashes = mix64(mix64(nodes) + np.uint64(draw))
            is_sampled = (hashes >> 32) < probability * 2**32
            hashes = hashes[is_sampled]
            sampled_rows = rows[is_sampled]
            child_rows.append(sampled_rows)
            child_nodes.append(
                mix64(hashes ^ sketches[sampled_rows, hashes % SKETCH_SIZE])
            )
        return np.concatenate(child_rows), np.concatenate(child_nodes)

    def look_alikes(
        self, sketches: np.ndarray, node: int, depth: int
    ) -> list[np.ndarray]:
        """Recursively expand `node` and return the groups of rows with similar sketches.

        A node's rows are compared exhaustively when it is small, at the maximum depth, or so dense
        that branching would barely shrink it.
        """
        min_matches = self.least_agreement()

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            return (sketches[candidates] == sketches[row]).sum(axis=1) >= min_matches

        rows = np.arange(len(sketches))
        if (
            len(rows) <= self.leaf_size
            or depth >= self.max_depth
            or is_similar(0, rows).mean() > 0.5
        ):
            return [
                group
                for _, group in _group_rows_by_key(
                    rows, find_component_roots(len(rows), is_similar)
                )
            ]
        children = _group_rows_by_key(
            *self.branch(sketches, rows, np.full(len(rows), node, np.uint64))
        )
        return [
            members[group]
            for child, members in children
            for group in self.look_alikes(sketches[members], child, depth + 1)
        ]

    def _draw_chances(self) -> list[float]:
        expected_draws = 1 / self.threshold
        return [
            min(1.0, expected_draws - draw) for draw in range(math.ceil(expected_draws))
        ]


def _group_rows_by_key(
    rows: np.ndarray, keys: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group `rows` into `(key, rows)` pairs, dropping single-row groups."""
    order = keys.argsort(kind="stable")
    rows, keys = rows[order], keys[order]
    bounds = pairwise(run_bounds(keys).tolist())
    return [(keys[start], rows[start:end]) for start, end in bounds if end - start > 1]
