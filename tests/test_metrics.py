"""Tests for rank metrics, early stopping and checkpoint selection against a reference implementation and known values."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from riskpanel.operators.bounded import create_local_df
from riskpanel.operators.curves import find_best_rounds, select_checkpoints
from riskpanel.operators.metrics import compute_rank_metrics
from tests.plain_metrics import compute_reference_metrics

SCORED_SCHEMA = "team int, customer_id string, target tinyint, prediction double"


def _create_scored_df(spark, rankings):
    rows = (
        {"team": team, "customer_id": str(i), "target": y, "prediction": -i}
        for team, targets in enumerate(rankings)
        for i, y in enumerate(targets)
    )
    return create_local_df(spark, rows, SCORED_SCHEMA)


def test_rank_scores_match_known_values(spark):
    target_strings = [
        "11010000",
        "11100000",
        "00000111",
        "1" * 20 + "0" * 24,
        "1" * 19 + "01" + "0" * 23,
    ]
    rankings = [list(map(int, digits)) for digits in target_strings]
    scores = [
        row.rank_score
        for row in compute_rank_metrics(_create_scored_df(spark, rankings), ["team"])
        .orderBy("team")
        .collect()
    ]
    assert scores == pytest.approx([0.751587, 1, -0.726190, 1, 0.972834], abs=1e-6)


@settings(max_examples=6, deadline=None, database=None)
@given(
    teams=st.lists(
        st.lists(
            st.tuples(st.sampled_from([-0.0, 0.0, 0.5, 1.0]), st.integers(0, 1)),
            min_size=1,
            max_size=60,
        ),
        min_size=8,
        max_size=12,
    )
)
def test_breaks_score_ties_by_customer_id(scattered_spark, teams):
    rows = (
        {"team": team, "customer_id": f"{i:02}", "target": y, "prediction": score}
        for team, members in enumerate(teams)
        for i, (score, y) in enumerate(members)
    )
    results = (
        compute_rank_metrics(
            create_local_df(scattered_spark, rows, SCORED_SCHEMA), ["team"]
        )
        .orderBy("team")
        .collect()
    )
    for result, members in zip(results, teams, strict=True):
        expected = compute_reference_metrics(
            [y for _, y in sorted(members, key=lambda member: -member[0])]
        )
        assert (result.capture_rate, result.gini) == pytest.approx(expected)


def test_large_single_group_matches_reference(scattered_spark):
    rng = np.random.default_rng(3)
    targets = (rng.random(400_000) < 0.6).astype(np.int8)
    scores = targets * 3 + rng.normal(size=len(targets))
    table = pa.table(
        {
            "customer_id": np.arange(len(targets)),
            "target": targets,
            "prediction": scores,
        }
    )
    result = compute_rank_metrics(scattered_spark.createDataFrame(table)).first()
    assert result.rows_inside > 2**16
    expected = compute_reference_metrics(targets[np.argsort(-scores)].tolist())
    assert (result.capture_rate, result.gini) == pytest.approx(expected, rel=1e-12)


def test_early_stopping_and_checkpoints_on_known_curve(spark):
    scores = [0.70, 0.7931, 0.795, 0.794, 0.795, 0.80]
    curve_df = spark.createDataFrame(
        pa.table({"fold": [0] * 6, "boost_round": range(0, 300, 50), "score": scores})
    )
    assert sorted(select_checkpoints(curve_df, ["fold"]).collect()) == [
        (0, 100, 0.795, 1),
        (0, 250, 0.80, 2),
    ]
    best_rounds = sorted(find_best_rounds(curve_df, ["fold"], [100, 600]).collect())
    assert best_rounds == [(0, 100, 100, 0.795, 200), (0, 600, 250, 0.80, None)]
