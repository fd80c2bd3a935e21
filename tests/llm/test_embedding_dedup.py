"""Test cover trees and their traversal against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import cover_tree, embedding_dedup
from riskpanel.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    find_candidate_ranges,
    get_leaf_level,
)
from riskpanel.llm.embedding_dedup import near_duplicate_vectors, similar_vectors
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def _make_clustered_vectors(size, dimensions):
    """Generate clusters ranging from very tight to loose, with norms spanning many orders of magnitude."""
    rng = np.random.default_rng(dimensions)
    cluster_ids = rng.integers(0, 12, size)
    noise = (
        rng.normal(size=(size, dimensions))
        * np.geomspace(1e-4, 0.5, 12)[cluster_ids, None]
    )
    return (
        rng.normal(size=(12, dimensions))[cluster_ids] + noise
    ) * 10.0 ** rng.integers(-9, 9, (size, 1))


def _cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def _make_embeddings_df(spark, ids, vectors, labels):
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
        pa.array(labels, pa.int32()),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding", "label"]))
    )


def _build_cover_tree(vectors, threshold):
    order, levels = build_tree_layout(vectors, get_leaf_level(threshold))
    return CoverTree(vectors[order], levels, get_leaf_level(threshold))


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = _build_cover_tree(_make_clustered_vectors(400, 5), 0.98)
    for level, (bounds, radii) in enumerate(zip(tree.bounds[:-2], tree.radii)):
        assert (
            set(bounds) <= set(tree.bounds[level + 1])
            and radii.max() <= 2 / 2**level + 1e-9
        )
        for first, count in zip(*tree.children(level, np.arange(len(radii)))):
            cosines = _cosine_similarities(
                tree.units[tree.bounds[level + 1][first : first + count]]
            )[np.triu_indices(count, 1)]
            assert (np.sqrt(2 - 2 * cosines) > 1 / 2**level).all()


@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.98, 0.9999])
def test_traversal_reports_each_similar_pair_once_and_prunes_most_comparisons(
    monkeypatch, threshold
):
    vectors = _make_clustered_vectors(900, 4)
    comparison_counts = []
    centre_cosines = cover_tree._centre_cosines
    monkeypatch.setattr(
        cover_tree,
        "_centre_cosines",
        lambda *args: comparison_counts.append(len(args[-1])) or centre_cosines(*args),
    )
    left_tree = _build_cover_tree(vectors[:500], threshold)
    right_tree = _build_cover_tree(vectors[500:], threshold)
    pair_counts = np.zeros((500, 400), int)
    for left, right in find_candidate_ranges(left_tree, right_tree, threshold):
        for left_start, left_stop, right_start, right_stop in zip(*left, *right):
            pair_counts[left_start:left_stop, right_start:right_stop] += 1
    np.testing.assert_array_equal(
        pair_counts, left_tree.units @ right_tree.units.T >= threshold
    )
    assert sum(comparison_counts) < pair_counts.size / 4


@pytest.mark.parametrize(("dimensions", "tree_size"), [(3, 12), (64, 1024)])
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, dimensions, tree_size
):
    monkeypatch.setattr(embedding_dedup, "_FAN_OUT", 6)
    indices = np.append(np.arange(600), np.arange(150) % 7)
    vectors = _make_clustered_vectors(600, dimensions)[indices]
    labels = indices % 3 // 2
    ids = list(range(len(indices)))
    adjacency = np.triu(
        (_cosine_similarities(vectors) >= 0.98) & (labels[:, None] == labels), 1
    )
    edges = list(zip(*(endpoints.tolist() for endpoints in np.nonzero(adjacency))))
    components = find_connected_components(ids, edges)
    degrees = (adjacency | adjacency.T).sum(axis=1)

    embeddings_df = _make_embeddings_df(spark, ids, vectors.tolist(), labels)
    actual = near_duplicate_vectors(embeddings_df, tree_size=tree_size).collect()
    assert sorted(actual) == [
        (vec_id, degrees[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id in ids
    ]
    pairs = similar_vectors(embeddings_df, tree_size=tree_size).collect()
    assert sorted(pairs) == [pair for pair in edges if pair[1] < 600]


def test_invalid_rows_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    unmatched_rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
    ]
    matched_rows = [
        (4, [1e300, 0.0], 1),
        (5, [1e-300, 0.0], 1),
        (6, [3.0, 4.0], 2),
        (7, [1.0, 0.0], 2),
        (7, [1.0, 0.0], 2),
    ]
    actual = near_duplicate_vectors(
        _make_embeddings_df(spark, *zip(*unmatched_rows, *matched_rows)), threshold=0.6
    ).collect()
    expected = [
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 2, 6, True),
        (7, 2, 6, False),
        (7, 2, 6, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(_make_embeddings_df(spark, [], [], [])).collect() == []
    )
