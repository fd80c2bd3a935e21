"""Test exact deduplication against a pure-Python reference that groups by normalized text."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from riskpanel.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, words_of


def _reference_dedup(ids, texts):
    normalized_texts = ["".join(words_of(text)) for text in texts]
    sort_keys = [
        (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        for doc_id, text in zip(ids, texts)
    ]
    for doc_id, normalized, sort_key in zip(ids, normalized_texts, sort_keys):
        best_key = min(
            key for key, text in zip(sort_keys, normalized_texts) if text == normalized
        )
        yield doc_id, best_key[-1], normalized_texts.count(
            normalized
        ), sort_key == best_key, hashlib.sha256(normalized.encode()).hexdigest()


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 2), (7, 2), (20, 4)])
def test_matches_reference_across_merge_tree_shapes(spark, partitions, fan_in):
    rng = random.Random(0)
    long_text = generate_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "\n",
        long_text + "!",
        *["hot text", "h ot\ttext"] * 40,
    ]
    texts += [generate_text(rng, 1) for _ in range(150)]
    ids = rng.sample(range(-500, 500), len(texts))
    texts = [*texts, texts[3], "a b c d", "alone"]
    ids = [*ids, ids[3], None, None]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    result_df = find_exact_duplicates(corpus(session, texts, ids), fan_in=fan_in)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        _reference_dedup(ids, texts)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        corpus(spark, ["ab", "ba", "a b", "c"]), digest=lambda text: lit("00ff00ff")
    )
    assert sorted(result_df.select("doc_id", "keep_id").collect()) == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_plan_shuffles_once_per_merge_level_and_uses_sort_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    find_exact_duplicates(corpus(session, ["a"]), fan_in=4).explain()
    plan = capsys.readouterr().out
    assert plan.count("shufflepartitionidpassthrough") == 3
    assert "SortAggregate" in plan and "SinglePartition" not in plan


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []
