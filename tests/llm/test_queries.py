"""Test the named corpus queries on sample data against equivalent SQL, reference implementations or ground truth."""

import hashlib
import re
import zlib

import pytest

from riskpanel.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm.test_personal_data import REFERENCE_DETECTORS, find_reference_spans

QUERIES_WITH_SQL = [
    name
    for name in vars(queries)
    if name.upper() in vars(queries_sql) and not name.startswith("_")
]


@pytest.fixture(scope="module")
def documents(sample_dir):
    rows = run_sql(
        "FROM documents LEFT JOIN labels USING (doc_id)", sample_dir
    ).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(scattered_spark, sample_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), sample_dir)
    assert_same_table(
        getattr(queries, name)(scattered_spark, sample_dir).toArrow(), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.personal_data_spans,
        queries.corpus_mixture,
        queries.url_verdicts,
    ],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_pii_counts_and_digests_match_reference(spark, sample_dir, documents):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(documents) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(documents[row.doc_id]["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ) and row.spans.startswith(serialized_spans)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, documents):
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in documents
    }
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_predictions_match_labels(spark, sample_dir, documents):
    kept_by_id = dict(
        queries.document_quality(spark, sample_dir).select("doc_id", "kept").collect()
    )
    is_correct = [
        kept_by_id[doc_id] == row["quality"]
        for doc_id, row in documents.items()
        if row["quality"] is not None
    ]
    assert kept_by_id.keys() == documents.keys() and sum(is_correct) >= 0.97 * len(
        is_correct
    )


def test_tokenization_round_trips_all_documents(spark, sample_dir, documents):
    assert queries.piece_tokens(spark, sample_dir).where("round_trip").count() == len(
        documents
    )
