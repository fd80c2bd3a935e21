"""Queries that blend the four models, and evaluate and tune the blend weights on holdout customers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators.blending import (
    SUBMISSION_BLEND,
    Blend,
    best_candidate,
    evaluate_blends,
    greedy_selection,
)
from riskpanel.operators.bounded import create_local_df
from riskpanel.operators.predictions import align_by_customer
from riskpanel.plans.submission import blend_files, write_submission
from riskpanel.queries import inputs
from riskpanel.sources.csv_files import read_predictions
from riskpanel.spec import CUSTOMER, PREDICTION
from riskpanel.workspace import new_scratch_path

BLEND_MODELS = SUBMISSION_BLEND.models
MODEL_C_WEIGHT_PERCENTS = (0, 1, 10, 25)
MODEL_D_WEIGHT_PERCENTS = range(0, 51, 5)
GREEDY_STEPS = 10


def blend_two_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ``model_a`` and ``model_b`` for each template customer; null if either score is missing."""
    base_blend = Blend(SUBMISSION_BLEND.base)
    aligned_df = align_by_customer(
        inputs.template(spark, data_dir),
        inputs.read_score_lines(spark, data_dir),
        base_blend.models,
    )
    return aligned_df.select(CUSTOMER, base_blend.column())


def blend_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the four models' CSV files in weighted stages, write the submission file and return its contents."""
    scratch_dir = new_scratch_path(spark, "submission")
    template_path, model_paths = inputs.prediction_files(
        spark, data_dir, scratch_dir, BLEND_MODELS
    )
    blend_files(
        spark,
        template_path,
        model_paths,
        f"{scratch_dir}/submission.csv",
        line_breaks=True,
    )
    return read_predictions(
        spark, f"{scratch_dir}/submission.csv", line_breaks=True
    ).select(CUSTOMER, PREDICTION)


def rank_normalized_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission in which each blended score is replaced by its rank divided by the customer count."""
    template = inputs.template(spark, data_dir)
    lines = inputs.read_score_lines(spark, data_dir)
    submission = write_submission(
        template, lines, new_scratch_path(spark, "ranked-submission"), as_ranks=True
    )
    return submission.select(CUSTOMER, "blended", PREDICTION)


def blend_stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rank score of each model and each blend stage: ``pair``, ``trio`` and ``final``."""
    candidates = {model: Blend((model,)) for model in BLEND_MODELS}
    for stage_count, name in enumerate(("pair", "trio", "final")):
        candidates[name] = replace(
            SUBMISSION_BLEND, stages=SUBMISSION_BLEND.stages[:stage_count]
        )
    records = {name: {"candidate": name, "customers": 0} for name in candidates}
    for name, row in evaluate_blends(
        inputs.read_blend_panel(spark, data_dir), candidates
    ).items():
        records[name].update(
            row.asDict(), customers=row["positives"] + row["negatives"]
        )
    schema = "candidate string, customers bigint, capture_rate double, gini double, rank_score double"
    return create_local_df(spark, records.values(), schema)


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the ``model_c`` and ``model_d`` weights by holdout rank score; ``chosen`` marks the best."""
    grid = {
        (c, d): replace(
            SUBMISSION_BLEND, stages=(("model_c", c / 100), ("model_d", d / 100))
        )
        for c in MODEL_C_WEIGHT_PERCENTS
        for d in MODEL_D_WEIGHT_PERCENTS
    }
    results = evaluate_blends(inputs.read_blend_panel(spark, data_dir), grid)
    scores = {weights: row["rank_score"] for weights, row in results.items()}
    best_weights = best_candidate(results)
    records = (
        {
            "c_percent": c,
            "d_percent": d,
            "rank_score": scores.get((c, d)),
            "chosen": (c, d) == best_weights,
        }
        for c, d in grid
    )
    return create_local_df(
        spark,
        records,
        "c_percent int, d_percent int, rank_score double, chosen boolean",
    )


def greedy_blend_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten steps of greedy ensemble selection by holdout rank score, and return the weights after each step."""
    weight_columns = {model: model.replace("model", "weight") for model in BLEND_MODELS}
    records = (
        {
            "step_no": len(step.bag),
            "added_model": step.bag[-1],
            "rank_score": step.rank_score,
            **{
                column: step.bag.count(model) / len(step.bag)
                for model, column in weight_columns.items()
            },
        }
        for step in greedy_selection(
            inputs.read_blend_panel(spark, data_dir), BLEND_MODELS, GREEDY_STEPS
        )
    )
    weight_fields = ", ".join(f"{column} double" for column in weight_columns.values())
    return create_local_df(
        spark,
        records,
        f"step_no int, added_model string, rank_score double, {weight_fields}",
    )
