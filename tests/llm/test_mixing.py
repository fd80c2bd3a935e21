"""Test raking against a reference implementation, and sampled token shares against their targets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import mixing
from riskpanel.llm.mixing import MarginalTarget, sample_mixture
from riskpanel.llm.topics import assign_topics
from tests.llm.corpora import corpus, with_conflicting_columns

TARGET_WEIGHTS = {
    "source": {"hot": 1, "a": 1, "b": 2},
    "lang": {"en": 5, "de": 4, None: 1},
    "topic": {"x": 1, "y": 1},
}
MARGINS = [
    MarginalTarget(column, weights) for column, weights in TARGET_WEIGHTS.items()
]


def _documents(spark, size=20_000):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "b", "unwanted"], [10, 3, 5, 1], k=size)
    columns = {
        "doc_id": range(size),
        "source": sources,
        "lang": [
            rng.choice(["en", "de", None, "en" if source == "hot" else "de"])
            for source in sources
        ],
        "subject": rng.choices("xy", [2, 1], k=size),
        "amount": [rng.randrange(200) for _ in sources],
    }
    df = with_conflicting_columns(spark.createDataFrame(pa.table(columns)))
    return df.withColumns({"topic": df.subject, "tokens": df.amount})


def _weighted_shares(pdf, column, weights):
    return (weights.groupby(pdf[column].fillna("none")).sum() / weights.sum()).to_dict()


def _target_shares(column):
    return {
        name or "none": weight / sum(TARGET_WEIGHTS[column].values())
        for name, weight in TARGET_WEIGHTS[column].items()
    }


def test_probabilities_match_reference_raking_and_sample_meets_targets(spark):
    mixture_pdf = (
        sample_mixture(_documents(spark), MARGINS, share=0.15).toArrow().to_pandas()
    )
    expected = np.ones(len(mixture_pdf))
    for column in list(TARGET_WEIGHTS) * 30:
        levels = mixture_pdf[column].fillna("none")
        target_tokens = (
            levels.map(_target_shares(column)).fillna(0)
            * 0.15
            * mixture_pdf.tokens.sum()
        )
        expected *= (
            target_tokens
            / (expected * mixture_pdf.tokens).groupby(levels).transform("sum")
        ).fillna(0)
    np.testing.assert_allclose(mixture_pdf.probability, expected, atol=1e-4)
    for column in TARGET_WEIGHTS:
        sampled_pdf = mixture_pdf[mixture_pdf.kept]
        assert _weighted_shares(
            sampled_pdf, column, sampled_pdf.tokens
        ) == pytest.approx(_target_shares(column), abs=0.03)


def test_shortfall_from_exhausted_cells_is_redistributed(spark):
    mixture_pdf = (
        sample_mixture(_documents(spark), MARGINS, share=0.4)
        .where("probability > 0")
        .toArrow()
        .to_pandas()
    )
    assert mixture_pdf.probability.max() == 1
    for column in TARGET_WEIGHTS:
        assert _weighted_shares(
            mixture_pdf, column, mixture_pdf.probability * mixture_pdf.tokens
        ) == pytest.approx(_target_shares(column), abs=1e-3)


def test_sample_is_independent_of_partitioning(spark, scattered_spark, monkeypatch):
    margins = [
        MarginalTarget("lang", exponent=0.5),
        MarginalTarget("source", exponent=0),
    ]
    single_task_rows = (
        sample_mixture(_documents(spark, 2000), margins, 0.1)
        .where("kept")
        .select("doc_id")
        .collect()
    )
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 0)
    distributed_df = (
        sample_mixture(_documents(scattered_spark, 2000).repartition(3), margins, 0.1)
        .where("kept")
        .select("doc_id")
    )
    assert sorted(distributed_df.collect()) == sorted(single_task_rows) != []


def test_caps_probability_for_infeasible_target_and_handles_edge_case_rows(spark):
    rows = "(1, 'rare', 1), (2, 'big', 99), (2, 'big', 99), (NULL, 'big', 1), (4, 'void', NULL), (5, 'void', -3)"
    mixture_df = sample_mixture(
        spark.sql(f"VALUES {rows} AS t(doc_id, source, tokens)"),
        [MarginalTarget("source", exponent=0)],
    )
    probabilities = mixture_df.select("source", "probability").distinct().collect()
    assert dict(probabilities) == pytest.approx(
        {"rare": 1, "big": 50 / 199, "void": 0.5}
    )
    assert (
        mixture_df.count() == 6
        and mixture_df.where("doc_id = 2").distinct().count() == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            assign_topics(corpus(spark, [])), [MarginalTarget("topic")]
        ).collect()
        == []
    )


def test_assigns_topics_from_keywords_in_full_text(spark):
    texts = [
        None,
        " ",
        "x " * 100_000 + "Court",
        "court\tserver  database",
        "server court",
    ]
    actual = assign_topics(corpus(spark, texts)).select("tokens", "topic").collect()
    assert actual == [
        (0, "general"),
        (0, "general"),
        (100_001, "law"),
        (3, "technology"),
        (2, "law"),
    ]
