"""Queries that train boosted trees on all labelled customers and all features, using five-fold cross-validation.

They fit ``DEFAULT_BOOST_ROUNDS`` trees per model unless the session config ``spark.riskpanel.boostRounds`` overrides it.
The jobs in :mod:`riskpanel.plans` default to the full round counts of the boosting presets, which are in the thousands.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskpanel.models import trials
from riskpanel.models.boosting import predict_by_fold
from riskpanel.models.cross_validation import CrossValidation
from riskpanel.models.ensembles import MODEL_ID
from riskpanel.models.evaluation import RANK_SCORE
from riskpanel.models.settings import CATEGORICAL_TREES, NUMERIC_TREES, BoostingSettings
from riskpanel.models.store import ModelStore
from riskpanel.models.training_set import TrainingSet
from riskpanel.operators.features import FeatureSet, FeatureFlags, build_features
from riskpanel.operators.matrix import assemble_features, require_same_features
from riskpanel.plans import full_run
from riskpanel.plans.feature_tables import build_feature_tables
from riskpanel.plans.training import (
    publish_results,
    rehearse_restart,
    score_feature_table,
    train_fold_models,
)
from riskpanel.queries import inputs
from riskpanel.sources.tables import write_table
from riskpanel.spec import CUSTOMER, DATASET, FOLD, PREDICTION, TARGET
from riskpanel.spec import CARD_STATEMENTS as SPEC
from riskpanel.workspace import checkpoint_dataframe, new_scratch_path

BOOST_ROUNDS_KEY = "spark.riskpanel.boostRounds"
DEFAULT_BOOST_ROUNDS = 10
DEPTH_GRID = (4, 6, 8)
PRUNING_PASSES = 3
FEATURE_VARIANTS = {
    "all": FeatureFlags(),
    "no_category": FeatureFlags(category=False),
    "no_lag": FeatureFlags(lag=False),
    "no_middle": FeatureFlags(middle=False),
}


def train_categorical_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions of boosted trees with categorical splits on the latest category codes."""
    return _train_and_score(spark, data_dir, CATEGORICAL_TREES).drop("trees_used")


def train_numeric_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions of early-stopped boosted trees that treat every feature as numeric."""
    return _train_and_score(spark, data_dir, NUMERIC_TREES)


def stop_training_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's validation rank score for every round until early stopping, with the best round flagged."""
    rounds = _with_configured_rounds(spark, NUMERIC_TREES).rounds
    patience = max(1, min(NUMERIC_TREES.patience, rounds // 5))
    return trials.stop_early(
        _build_training_set(spark, data_dir),
        new_scratch_path(spark, "models"),
        rounds,
        patience,
    )


def statements_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, train both models and blend with two external ones; return the submission with all four scores."""
    scratch_dir = new_scratch_path(spark, "full-run")
    sources = inputs.prepare_statement_inputs(spark, data_dir, f"{scratch_dir}/inputs")
    template, external_predictions = inputs.prediction_files(
        spark, data_dir, f"{scratch_dir}/inputs", ("model_b", "model_d")
    )
    model_settings = [
        _with_configured_rounds(spark, preset)
        for preset in (CATEGORICAL_TREES, NUMERIC_TREES)
    ]
    return full_run.statements_to_submission(
        spark, sources, template, external_predictions, scratch_dir, model_settings
    )


def resume_fold_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train folds 0 and 1, then resume for the rest; ``attempt`` identifies the run that trained each row's model."""
    cv = _build_cross_validation(spark, data_dir, NUMERIC_TREES)
    cv.train(folds=(0, 1))
    cv_result = cv.run(resume=True)
    attempt = lit([result.attempt for result in cv_result.results])[col(FOLD)].alias(
        "attempt"
    )
    out_of_fold_df = publish_results(cv_result, cv.data, cv.models.path)
    return out_of_fold_df.select(CUSTOMER, TARGET, FOLD, attempt, PREDICTION)


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the out-of-fold predictions of a run interrupted mid-fold and resumed with those of an uninterrupted run."""
    settings = _with_configured_rounds(spark, CATEGORICAL_TREES)
    settings = replace(
        settings, save_every=max(2, min(settings.save_every, settings.rounds // 2))
    )
    training_set = _build_training_set(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "restart")
    comparison_df = rehearse_restart(
        training_set,
        settings,
        scratch_dir,
        stop_fold=2,
        stop_round=settings.save_every + 1,
    )
    settings_cols = [
        lit(settings.rounds).alias("rounds"),
        lit(settings.save_every).alias("save_every"),
    ]
    return comparison_df.select(
        CUSTOMER,
        TARGET,
        FOLD,
        *settings_cols,
        "kept_trees",
        PREDICTION,
        "unbroken_prediction",
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log loss and rank score after every boosting round, on each fold's training and validation sets."""
    return (
        _build_cross_validation(spark, data_dir, replace(NUMERIC_TREES, patience=None))
        .run()
        .history
    )


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the categorical fold models and count each one's splits per feature, including unused features."""
    cv = replace(
        _build_cross_validation(spark, data_dir, CATEGORICAL_TREES),
        track_training_rows=False,
    )
    split_counts_df = cv.run().ensembles.split_counts()
    return split_counts_df.withColumn(
        MODEL_ID, col(MODEL_ID).cast("int")
    ).withColumnRenamed(MODEL_ID, FOLD)


def reload_fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fold model's test predictions right after training with those after reloading it from its files.

    The test features are stored in reverse column order, to verify that saved models resolve their features by name.
    """
    cv = replace(
        _build_cross_validation(spark, data_dir, CATEGORICAL_TREES),
        track_training_rows=False,
    )
    fitted_models = cv.train()
    reversed_features = FeatureSet.by_name(SPEC, cv.data.features[::-1])
    features_df = write_table(
        build_features(inputs.valid(spark, data_dir, "test"), reversed_features),
        new_scratch_path(spark, "features"),
    )

    assembled_df = checkpoint_dataframe(
        assemble_features(features_df, cv.data.features)
    )
    fresh_df = predict_by_fold(list(fitted_models.values()), assembled_df)
    saved_ensembles = ModelStore(spark, cv.models.path).load().ensembles
    reloaded_df = saved_ensembles.predictions(
        assemble_features(features_df, saved_ensembles.features)
    ).selectExpr(
        f"int({MODEL_ID}) AS {FOLD}", CUSTOMER, f"{PREDICTION} AS reloaded_prediction"
    )
    return fresh_df.withColumnRenamed(PREDICTION, "fresh_prediction").join(
        reloaded_df, [FOLD, CUSTOMER]
    )


def tune_by_rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold rank scores for tree depths 4, 6 and 8, with the best depth flagged."""
    training_set = _build_training_set(spark, data_dir)
    settings = _with_configured_rounds(spark, NUMERIC_TREES)
    return trials.tune_depth(
        training_set,
        settings,
        DEPTH_GRID,
        new_scratch_path(spark, "depths"),
        metric=RANK_SCORE,
    )


def feature_switch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation: per-fold rank scores with the category, lag and middle groups disabled in turn."""
    variants = {
        name: FeatureSet.full(SPEC, flags).names
        for name, flags in FEATURE_VARIANTS.items()
    }
    training_set = _build_training_set(spark, data_dir)
    settings = _with_configured_rounds(spark, NUMERIC_TREES)
    return trials.compare_features(
        training_set, settings, variants, new_scratch_path(spark, "feature-blocks")
    )


def prune_features_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split counts of three cross-validation passes, keeping the most used half of the features after each."""
    training_set = _build_training_set(spark, data_dir)
    settings = _with_configured_rounds(spark, NUMERIC_TREES)
    return trials.prune_features(
        training_set, settings, PRUNING_PASSES, new_scratch_path(spark, "pruning")
    )


def _with_configured_rounds(
    spark: SparkSession, preset: BoostingSettings
) -> BoostingSettings:
    return replace(
        preset, rounds=int(spark.conf.get(BOOST_ROUNDS_KEY, str(DEFAULT_BOOST_ROUNDS)))
    )


def _build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    statements_df = inputs.valid(spark, data_dir, "train")
    labels_df = inputs.labels(spark, data_dir)
    return TrainingSet.from_statements(statements_df, labels_df, FeatureSet.full(SPEC))


def _build_cross_validation(
    spark: SparkSession, data_dir: str, preset: BoostingSettings
) -> CrossValidation:
    model_store = ModelStore(spark, new_scratch_path(spark, "models"))
    return CrossValidation(
        _build_training_set(spark, data_dir),
        _with_configured_rounds(spark, preset),
        model_store,
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, preset: BoostingSettings
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, f"{preset.model_kind}-trees")
    features_dir = f"{scratch_dir}/features"
    models_dir = f"{scratch_dir}/models"
    feature_tables = build_feature_tables(
        spark,
        inputs.prepare_statement_inputs(spark, data_dir, scratch_dir),
        features_dir,
    )
    require_same_features(feature_tables["train"], feature_tables["test"])
    train_df = train_fold_models(
        spark,
        f"{features_dir}/train",
        models_dir,
        _with_configured_rounds(spark, preset),
    )
    test_df = score_feature_table(
        spark, f"{features_dir}/test", models_dir, f"{scratch_dir}/test_predictions.csv"
    )
    tagged_test_df = test_df.select(lit("test").alias(DATASET), "*")
    return train_df.select(lit("train").alias(DATASET), "*").unionByName(
        tagged_test_df, allowMissingColumns=True
    )
