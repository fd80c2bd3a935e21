"""Test substring deduplication against a pure-Python reference that counts every sliding window."""

import random
from collections import Counter

import pytest

from riskpanel.llm import substring_dedup
from riskpanel.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, words_of


def _reference_dedup(ids, texts, window):
    tokenized_texts = list(map(words_of, texts))
    counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in zip(ids, tokenized_texts):
        starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        ]
        removed_indices = {i for start in starts for i in range(start, start + window)}
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def _assert_matches_reference(spark, texts, window, ids=None):
    ids = ids or list(range(len(texts)))
    actual = remove_repeated_passages(
        corpus(spark, texts, ids), window, block_bytes=20_000
    ).collect()
    assert Counter((*row[:3], row.text) for row in actual) == Counter(
        _reference_dedup(ids, texts, window)
    )
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in actual
    )


def _make_texts_with_duplicates(rng):
    passages = [generate_text(rng, size, "fr") for size in (34, 35, 36, 70, 71, 200)]
    texts = [
        f"{generate_text(rng, rng.randrange(50))}\n{rng.choice(passages)} {i}"
        for i in range(60)
    ]
    intra_doc_passage = generate_text(rng, 40)
    texts += [
        f"{intra_doc_passage} x {intra_doc_passage}",
        "la " * 35,
        "lo " * 36,
        "li lu " * 3000,
    ]
    return [*texts, "x" + passages[1], generate_text(rng, 30_000)]


def test_removes_injected_duplicates_and_handles_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *_make_texts_with_duplicates(rng)]
    duplicate_text = generate_text(rng, 50)
    _assert_matches_reference(
        spark,
        [*texts, duplicate_text, duplicate_text, texts[20]],
        35,
        [*range(len(texts)), -1, -1, None],
    )


@pytest.mark.parametrize("window", [1, 2, 9, 12])
def test_matches_reference_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", "aa"], k=rng.randrange(80))) for _ in range(70)
    ]
    _assert_matches_reference(spark, [*EDGE_CASE_TEXTS, *texts], window)


def test_matches_reference_with_hash_collisions_and_small_automata(spark, monkeypatch):
    original_shortened = substring_dedup.shortened
    monkeypatch.setattr(
        substring_dedup,
        "shortened",
        lambda hashes, width: original_shortened(hashes % 50, width),
    )
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_CHARACTERS", 500)
    _assert_matches_reference(spark, _make_texts_with_duplicates(random.Random(1)), 35)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    _assert_matches_reference(spark, texts, 35)
