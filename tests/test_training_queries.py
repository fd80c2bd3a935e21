"""Test that training queries on edge-case data score each customer once and detect the synthetic signal out of fold."""

import pandas as pd
import pytest

from riskpanel.queries import (
    customers_sql,
    histories_sql,
    prediction_files_sql,
    training,
)
from tests.background import started
from tests.comparison import assert_same_table, run_sql

ROUNDS = training.DEFAULT_BOOST_ROUNDS
TRAINING_QUERIES = [
    training.train_categorical_trees,
    training.train_numeric_trees,
    training.resume_from_checkpoint,
    training.stop_training_early,
    training.statements_to_submission,
    training.resume_fold_training,
    training.training_history,
    training.trained_feature_importance,
    training.reload_fold_models,
]
# These ten cross-validation runs only compare and rank results from the same learner, so a few boosting rounds suffice.
TUNING_QUERIES = [
    training.tune_by_rank_score,
    training.feature_switch_comparison,
    training.prune_features_by_importance,
]
TUNING_ROUNDS = 3


def parametrize_queries(*queries):
    """Parametrize a test over the given queries, exposing each query's output through the ``result`` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def running(request, spark, odd_dir):
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    tuning_spark = spark.newSession()
    tuning_spark.conf.set(training.BOOST_ROUNDS_KEY, TUNING_ROUNDS)
    with (
        started(
            spark, odd_dir, [query for query in TRAINING_QUERIES if query in selected]
        ) as training_futures,
        started(
            tuning_spark,
            odd_dir,
            [query for query in TUNING_QUERIES if query in selected],
        ) as tuning_futures,
    ):
        yield training_futures | tuning_futures


@pytest.fixture
def result(running, query) -> pd.DataFrame:
    return running[query].result().to_pandas()


@pytest.fixture(scope="module")
def labels(odd_dir) -> dict[str, int]:
    labelled_rows = run_sql(
        f"FROM ({customers_sql.ATTACH_LABELS}) WHERE target IS NOT NULL", odd_dir
    ).to_pylist()
    return {row["customer_id"]: row["target"] for row in labelled_rows}


@pytest.fixture(scope="module")
def scored_customers(odd_dir) -> list[str]:
    return sorted(
        run_sql(f"FROM {histories_sql.calendar_sql('test_statements')}", odd_dir)[
            "customer_id"
        ].to_pylist()
    )


def _assert_valid_oof_predictions(oof_df, labels):
    assert sorted(zip(oof_df.customer_id, oof_df.target)) == sorted(labels.items())
    assert (
        oof_df.fold.value_counts().max() - oof_df.fold.value_counts().min() <= 1
        and oof_df.fold.nunique() == 5
    )
    assert oof_df.prediction.between(0, 1).all()
    ranks = oof_df.prediction.rank()
    positives = sum(labels.values())
    roc_auc = (
        (ranks[oof_df.target == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(oof_df) - positives)
    )
    assert roc_auc > 0.85


@parametrize_queries(training.train_categorical_trees, training.train_numeric_trees)
def test_trainers_learn_signal_and_score_all_customers(
    result, labels, scored_customers
):
    test_df = result[result.dataset == "test"]
    _assert_valid_oof_predictions(result[result.dataset == "train"], labels)
    assert sorted(test_df.customer_id) == scored_customers
    assert test_df.prediction.between(0, 1).all() and test_df.prediction.nunique() > 1
    assert (
        test_df.drop(columns=["dataset", "customer_id", "prediction"])
        .isna()
        .all()
        .all()
    )


@parametrize_queries(training.statements_to_submission)
def test_full_pipeline_blends_internal_and_external_predictions(
    running, query, result, odd_dir, scored_customers
):
    external_cols = ["customer_id", "model_b", "model_d"]
    aligned = run_sql(prediction_files_sql.ALIGN_PREDICTIONS, odd_dir)
    assert_same_table(
        running[query].result().select(external_cols), aligned.select(external_cols)
    )
    for internal_predictions in (result.model_a, result.model_c):
        assert internal_predictions.between(0, 1).equals(
            result.customer_id.isin(scored_customers)
        )
    assert result.model_a.rank().corr(result.model_c.rank()) > 0.5
    expected_blend = (
        0.32175 * (result.model_a + result.model_b)
        + 0.0065 * result.model_c
        + 0.35 * result.model_d
    )
    pd.testing.assert_series_equal(result.prediction, expected_blend, check_names=False)


@parametrize_queries(training.resume_fold_training)
def test_restart_trains_only_missing_folds(result, labels):
    _assert_valid_oof_predictions(result, labels)
    assert set(zip(result.fold, result.attempt)) == {
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    }


@parametrize_queries(training.resume_from_checkpoint)
def test_resuming_mid_fold_matches_uninterrupted_run(result, labels):
    _assert_valid_oof_predictions(result, labels)
    assert result.prediction.equals(result.unbroken_prediction)
    assert set(zip(result.rounds, result.save_every)) == {(ROUNDS, 5)}
    assert set(zip(result.fold, result.kept_trees)) == {
        (0, ROUNDS),
        (1, ROUNDS),
        (2, 6),
        (3, 0),
        (4, 0),
    }


@parametrize_queries(training.stop_training_early)
def test_early_stopping_ends_fold_when_patience_is_exhausted(result, labels):
    assert result.groupby("fold").customers.first().sum() == len(labels)
    for _, fold_df in result.sort_values("boost_round").groupby("fold"):
        scores = fold_df.rank_score.tolist()
        best_round = scores.index(max(scores))
        assert fold_df.boost_round.tolist() == list(range(min(best_round + 3, ROUNDS)))
        assert (
            fold_df.boost_round[fold_df.is_best].tolist() == [best_round]
            and (fold_df.patience == 2).all()
        )
        assert all(
            i - scores.index(max(scores[: i + 1])) < 2 for i in range(len(scores) - 1)
        )


@parametrize_queries(training.training_history)
def test_history_covers_every_round_and_training_loss_decreases(result, labels):
    assert (
        len(result)
        == len(result.groupby(["fold", "data_split", "boost_round"]))
        == 5 * 2 * ROUNDS
    )
    assert (
        result.groupby(["fold", "boost_round"]).customers.sum() == len(labels)
    ).all()
    losses = result[result.data_split == "train"].pivot(
        index="fold", columns="boost_round", values="log_loss"
    )
    assert (losses[ROUNDS - 1] < losses[0]).all()
    assert result[result.data_split == "valid"].rank_score.mean() > 0.5


@parametrize_queries(training.trained_feature_importance)
def test_split_counts_match_leaf_counts_and_identify_signal_features(result):
    for _, fold_df in result.groupby("fold"):
        assert len(fold_df) == fold_df.feature.nunique() == 1397
        assert (fold_df.model_trees == ROUNDS).all() and (
            fold_df.model_leaves == ROUNDS + fold_df.split_count.sum()
        ).all()
    assert (
        result.groupby("feature").split_count.sum().idxmax().startswith(("p_2", "b_38"))
    )


@parametrize_queries(training.reload_fold_models)
def test_reloaded_models_match_original_predictions(result, scored_customers):
    assert sorted(zip(result.fold, result.customer_id)) == [
        (fold, c) for fold in range(5) for c in scored_customers
    ]
    assert ((result.fresh_prediction - result.reloaded_prediction).abs() < 1e-12).all()
    assert (result.groupby("fold").fresh_prediction.nunique() > 1).all()


@parametrize_queries(training.tune_by_rank_score)
def test_tuning_selects_depth_with_best_mean_score(result, labels):
    by_depth = result.groupby("max_depth")
    assert by_depth.customers.sum().to_dict() == dict.fromkeys([4, 6, 8], len(labels))
    assert result.mean_score.tolist() == pytest.approx(
        by_depth.fold_score.transform("mean").tolist()
    )
    assert result.chosen.equals(
        result.max_depth == by_depth.mean_score.first().idxmax()
    )
    assert result.mean_score.min() > 0.5


@parametrize_queries(training.feature_switch_comparison)
def test_ablation_compares_each_variant_with_full_feature_set(result):
    by_variant = result.groupby("variant")
    expected_counts = {
        "all": 1397,
        "no_category": 1346,
        "no_lag": 1141,
        "no_middle": 1312,
    }
    assert by_variant.feature_count.first().to_dict() == expected_counts
    expected_changes = (
        by_variant.fold_score.transform("mean") - by_variant.fold_score.mean()["all"]
    )
    assert result.score_change.tolist() == pytest.approx(expected_changes.tolist())
    assert result.mean_score.min() > 0.5


@parametrize_queries(training.prune_features_by_importance)
def test_each_pruning_pass_keeps_top_half_by_split_count(result):
    ranked_df = result.sort_values(["split_count", "feature"], ascending=[False, True])
    first, second, third = (
        pass_df.feature.tolist() for _, pass_df in ranked_df.groupby("pass_no")
    )
    assert (
        len(first) == 1397
        and sorted(second) == sorted(first[:699])
        and sorted(third) == sorted(second[:350])
    )
    assert result.mean_score.min() > 0.5
