"""Cover trees over a few thousand unit vectors, with a dual-tree traversal to find similar pairs between two trees.

The metric is Euclidean distance between unit vectors, so cosine similarity ``c`` maps to ``sqrt(2 - 2c)``. The root
covers the sphere with radius 2, and the radius halves at each level. Points are ordered so that each node is a
contiguous range starting with its center, and a center remains a center at all deeper levels. A tree is therefore fully
defined by its point order and the level at which each point first becomes a center.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, sqrt

import numpy as np

from riskpanel.llm.words import expand_ranges

# Exceeds the rounding error of a distance computed from a cosine, so bounds never prune or accept a borderline pair.
SLACK = 1e-6

# Index ranges of points within one tree, as (starts, stops).
Ranges = tuple[np.ndarray, np.ndarray]


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return sqrt(2 - 2 * cosine)


def get_leaf_level(threshold: float) -> int:
    """Return the level of single-point leaves: one past the level where radii fall well below the search radius."""
    return 1 + ceil(log2(16 / max(cosine_to_distance(threshold), 1e-3)))


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors scaled by powers of two, and their norms. Scaling prevents overflow and preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))


def build_tree_layout(
    vectors: np.ndarray, leaf_level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree and return its point order and, in that order, the level at which each point becomes a center."""
    scaled, norms = rescale_vectors(vectors)
    unit_vectors = scaled / norms[:, None]

    def build_subtree(
        members: np.ndarray, level: int, center_level: int
    ) -> Iterator[tuple[int, int]]:
        if len(members) == 1 or level + 1 == leaf_level:
            yield members[0], center_level
            yield from ((member, leaf_level) for member in members[1:])
            return
        points = unit_vectors[members]
        uncovered = np.ones(len(members), bool)
        min_cosine = 1 - (2 / 2 ** (level + 1)) ** 2 / 2
        for i in range(len(members)):
            if uncovered[i]:
                child = i + np.flatnonzero(
                    uncovered[i:] & (points[i:] @ points[i] >= min_cosine)
                )
                uncovered[child] = False
                yield from build_subtree(
                    members[child], level + 1, level + 1 if i else center_level
                )

    order, levels = np.array(list(build_subtree(np.arange(len(unit_vectors)), 0, 0))).T
    return order, levels


class CoverTree:
    """Vectors in tree order, with the node offsets (``bounds``) and actual node ``radii`` for each level."""

    def __init__(
        self, vectors: np.ndarray, levels: np.ndarray, leaf_level: int
    ) -> None:
        self.vectors, self.norms = rescale_vectors(vectors)
        self.units = self.vectors / self.norms[:, None]
        self.bounds = [
            np.append(np.flatnonzero(levels <= level), len(levels))
            for level in range(leaf_level + 1)
        ]
        self.radii = [self._radii(bounds) for bounds in self.bounds]

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first child index and number of children."""
        child_starts = np.searchsorted(self.bounds[level + 1], self.bounds[level])
        return child_starts[nodes], np.diff(child_starts)[nodes]

    def ranges(self, level: int, nodes: np.ndarray) -> Ranges:
        """Return the index range of the points in each node's subtree."""
        return self.bounds[level][nodes], self.bounds[level][nodes + 1]

    def _radii(self, bounds: np.ndarray) -> np.ndarray:
        deltas = self.units - np.repeat(
            self.units[bounds[:-1]], np.diff(bounds), axis=0
        )
        return np.maximum.reduceat(np.linalg.norm(deltas, axis=1), bounds[:-1])


def find_candidate_ranges(
    one: CoverTree, other: CoverTree, threshold: float
) -> Iterator[tuple[Ranges, Ranges]]:
    """Yield range pairs that cover each point pair with cosine similarity of at least ``threshold`` exactly once.

    Both trees are traversed level by level. A node pair is pruned if its lower distance bound exceeds the search
    radius, and emitted whole if its upper bound is within it. A self-join emits each pair in both directions.
    """
    search_radius = cosine_to_distance(threshold)
    leaf_level = len(one.bounds) - 1
    left = right = np.zeros(1, np.int64)
    for level in range(leaf_level):
        margins = (
            np.sqrt(
                np.maximum(2 - 2 * _centre_cosines(one, other, level, left, right), 0)
            )
            - search_radius
        )
        radii = one.radii[level][left] + other.radii[level][right] + SLACK
        accepted = np.flatnonzero(margins < -radii)
        yield one.ranges(level, left[accepted]), other.ranges(level, right[accepted])

        undecided = np.flatnonzero(np.abs(margins) <= radii)
        left_starts, left_counts = one.children(level, left[undecided])
        right_starts, right_counts = (
            np.repeat(arr, left_counts)
            for arr in other.children(level, right[undecided])
        )
        left, right = np.repeat(
            expand_ranges(left_starts, left_counts), right_counts
        ), expand_ranges(right_starts, right_counts)
    is_match = (_centre_cosines(one, other, leaf_level, left, right) >= threshold) | (
        (left == right) & (one is other)
    )
    yield one.ranges(leaf_level, left[is_match]), other.ranges(
        leaf_level, right[is_match]
    )


def _centre_cosines(
    one: CoverTree, other: CoverTree, level: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute cosines between node centers. With many pairs, one matrix product is cheaper than per-pair gathers."""
    rows = one.bounds[level][:-1]
    columns = other.bounds[level][:-1]
    if len(left) * one.vectors.shape[1] > len(rows) * len(columns):
        products = one.vectors[rows] @ other.vectors[columns].T
        products /= np.outer(one.norms[rows], other.norms[columns])
        return products[left, right]
    rows, columns = rows[left], columns[right]
    return np.einsum("ij,ij->i", one.vectors[rows], other.vectors[columns]) / (
        one.norms[rows] * other.norms[columns]
    )
