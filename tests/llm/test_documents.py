"""Tests for filtering documents by ID, with both broadcast and shuffled hash joins, and for deduplication."""

import random

import pytest

from riskpanel.llm import documents
from riskpanel.llm.documents import filter_by_ids, deduplicate_documents
from tests.llm.corpora import corpus

DOC_IDS = [*range(-130, 130), -(2**63), 2**63 - 1, 2**63 - 2, 2**40, None, 63, 63]


@pytest.mark.parametrize(
    ("max_words", "join"), [(100, "BroadcastHashJoin"), (3, "ShuffledHashJoin")]
)
def test_filter_keeps_exactly_the_selected_ids(
    scattered_spark, monkeypatch, capsys, max_words, join
):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_WORDS", max_words)
    selected_ids = [
        *random.Random(0).sample(range(-200, 200), 150),
        -(2**63),
        2**63 - 1,
        63,
        63,
        None,
    ]
    docs_df = corpus(
        scattered_spark,
        list(map(str, DOC_IDS)),
        DOC_IDS,
        word=["clash"] * len(DOC_IDS),
        bits=[None] * len(DOC_IDS),
    )
    filtered_df = filter_by_ids(
        docs_df, corpus(scattered_spark, [None] * len(selected_ids), selected_ids)
    )
    filtered_df.explain()
    assert join in capsys.readouterr().out and filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        doc_id for doc_id in DOC_IDS if doc_id is not None and doc_id in selected_ids
    )


def test_filter_returns_empty_when_no_ids_are_selected(spark):
    assert filter_by_ids(corpus(spark, ["a"]), corpus(spark, [])).isEmpty()


def test_documents_with_unique_ids_are_not_shuffled(spark, capsys):
    docs_df = corpus(spark, ["a", "a", "b"])
    deduplicate_documents(
        filter_by_ids(docs_df, docs_df.filter("doc_id < 2"))
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_deduplicates_on_id_and_text(spark):
    deduplicated_df = deduplicate_documents(
        corpus(spark, ["a", "a", "b", "a"], [1, 1, 1, 2])
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "a"),
        (1, "b"),
        (2, "a"),
    ]
