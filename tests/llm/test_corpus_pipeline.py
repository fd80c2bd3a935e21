"""Pipeline tests on a synthetic corpus with low-quality and duplicate documents, plus edge-case tests per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text

NUM_CLEAN_DOCS = 300
FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def texts():
    """Return clean texts followed by 20 corrupted texts, 20 exact duplicates and 20 near-duplicates."""
    rng = random.Random(0)
    clean = [generate_text(rng, rng.randrange(60, 120)) for _ in range(NUM_CLEAN_DOCS)]
    corrupted = [generate_text(rng, 80).upper().replace(" ", "!! ") for _ in range(20)]
    return (
        clean
        + corrupted
        + [text.replace(" ", "", 1) for text in clean[:20]]
        + [f"{text} end" for text in clean[20:40]]
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids = range(len(texts))
    sources = ["hot" if doc_id % 3 else "rare" for doc_id in ids]
    documents = {
        "doc_id": ids,
        "text": texts,
        "lang": ["en"] * len(ids),
        "source": sources,
    }
    labels = {
        "doc_id": ids[: NUM_CLEAN_DOCS + 20 : 2],
        "quality": [
            int(doc_id < NUM_CLEAN_DOCS) for doc_id in ids[: NUM_CLEAN_DOCS + 20 : 2]
        ],
    }
    pq.write_table(pa.table(documents), corpus_dir / "documents.parquet")
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir, monkeypatch):
    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source"]
            stage_input_ids.append(
                {row.doc_id for row in docs.select("doc_id").collect()}
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokenized_rows = corpus_pipeline.run(spark, data_dir).collect()
    dropped_ids = [
        sorted(before - after)
        for before, after in zip(stage_input_ids, stage_input_ids[1:4])
    ]
    assert dropped_ids == [
        list(range(start, start + 20))
        for start in range(NUM_CLEAN_DOCS, NUM_CLEAN_DOCS + 60, 20)
    ]
    assert sum(doc_id % 3 == 0 for doc_id in stage_input_ids[4]) / len(
        stage_input_ids[4]
    ) == pytest.approx(0.5, abs=0.1)
    assert (
        {row.doc_id for row in tokenized_rows if row.round_trip}
        == stage_input_ids[4]
        < stage_input_ids[3]
    )


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_filter_stage_returns_subset_of_edge_case_input(spark, data_dir, texts, name):
    input_texts = [*EDGE_CASE_TEXTS, *texts[:40], texts[0], texts[50], texts[60] * 500]
    ids = [*range(len(input_texts) - 3), len(EDGE_CASE_TEXTS), None, 99]
    docs_df = corpus(
        spark,
        input_texts,
        ids,
        lang=[None] * len(input_texts),
        source=[None, "a"] * (len(input_texts) // 2),
    )
    result_df = FILTER_STAGES[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes and result_df.exceptAll(docs_df).isEmpty()
    result_ids = [row.doc_id for row in result_df.collect()]
    assert result_ids and None not in result_ids
    assert "dedup" not in name or result_ids.count(len(EDGE_CASE_TEXTS)) == 1


def test_all_stages_handle_empty_corpus(spark, data_dir):
    docs_df = corpus(spark, [], lang=[], source=[])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, data_dir).collect() == []
