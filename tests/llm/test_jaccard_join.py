"""Test the Jaccard similarity join on shingles against a brute-force comparison in pure Python."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpanel.llm import jaccard_join
from riskpanel.llm.jaccard_join import (
    find_near_duplicate_groups,
    overlap_if_enough,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    corpus,
    generate_text,
    words_of,
)


def _shingles(text, size):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def _reference_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield (left_id, right_id), len(left & right) / len(left | right)


def _apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choice(
            [[], ["x"], [str(rng.random())]]
        )
    return " ".join(words)


def _make_near_duplicates(rng):
    """Generate loose near-duplicate clusters, a chain of overlapping texts, and pairs at and just below 0.8 similarity."""
    texts = [
        _apply_random_edits(rng, base, rng.randrange(4))
        for base in [generate_text(rng, 70) for _ in range(4)] * 30
    ]
    chain_words = generate_text(rng, 300).split()
    distinct_words = [f"w{i}" for i in range(60)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 5)]
    texts += [
        " ".join(distinct_words[start:stop])
        for start, stop in ((0, 24), (0, 20), (30, 54), (30, 49))
    ]
    texts += [*EDGE_CASE_TEXTS, "É", "é", generate_text(rng, 20_000)]
    texts.append(texts[-1].upper() + " more")
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "percent", "tile"), [(5, 80, 1000), (5, 80, 4), (1, 55, 7)]
)
def test_groups_match_brute_force_connected_components(spark, words, percent, tile):
    texts = _make_near_duplicates(random.Random(tile))
    shingle_sets = [_shingles(text, words) for text in texts]
    expected = find_connected_components(
        list(range(len(texts))),
        [pair for pair, _ in _reference_similar_pairs(shingle_sets, percent)],
    )
    groups_df = find_near_duplicate_groups(
        corpus(spark, texts), words, percent / 100, block_bytes=30_000, tile=tile
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in sorted(expected.items())
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = _make_near_duplicates(random.Random(0))
    shingle_sets = [_shingles(text, 5) for text in texts]
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(corpus(spark, texts), tile=5)
    assert sorted(members_df.select("doc_id", "set_id").collect()) == list(
        enumerate(set_ids)
    )
    expected = [
        (*pair, similarity)
        for pair, similarity in _reference_similar_pairs(shingle_sets, 80)
        if set(pair) <= set(set_ids)
    ]
    assert sorted(pairs_df.collect()) == expected


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs verified in each step of the join."""
    original_verified = jaccard_join._JaccardJoin.verified
    counts = []

    def count_and_verify(join, pairs):
        counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verified", count_and_verify)
    return counts


@pytest.mark.parametrize(("endings", "most_pairs"), [(3000, 0), (1500, 1499)])
def test_large_near_duplicate_group_verifies_linear_number_of_pairs(
    spark, verified_pairs, endings, most_pairs
):
    base = generate_text(random.Random(0), 100)
    groups_df = find_near_duplicate_groups(
        corpus(spark, [f"{base} {i % endings}" for i in range(3000)]), tile=100
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(verified_pairs) <= most_pairs


def test_star_shaped_group_is_connected_without_verifying_all_pairs(
    spark, verified_pairs
):
    base = generate_text(random.Random(0), 64).split()
    edit_positions = [(i, 4 + i % 56) for i in range(1000)]
    variants = [
        [*base[:position], f"x{i}", *base[position + 1 :]]
        for i, position in edit_positions
    ]
    excerpts = [
        words[position - 4 : position + 5]
        for words, (_, position) in zip(variants, edit_positions)
    ]
    groups_df = find_near_duplicate_groups(
        corpus(spark, list(map(" ".join, [*variants, base, *excerpts]))), tile=20
    )
    assert (
        groups_df.filter("component_id = 0").count() == 1001
        and sum(verified_pairs) < 3000
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = corpus(
        spark, ["a b", "a b", "A  b", "a b", "alone"], [7, 7, 3, None, None]
    )
    actual = (
        find_near_duplicate_groups(docs_df).orderBy("doc_id", "component_id").collect()
    )
    assert actual == [(None, 1, None), (None, 1, 3), (3, 1, 3), (7, 1, 3), (7, 1, 3)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []


@given(
    st.sets(st.integers(0, 40), min_size=1),
    st.sets(st.integers(0, 40), min_size=1),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_suffix_filter_only_prunes_pairs_below_min_overlap(left, right, min_overlap):
    overlap = overlap_if_enough(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    assert (
        overlap == len(left & right) or overlap == 0 and len(left & right) < min_overlap
    )
