"""Command-line interface with one subcommand per job. Cluster config comes from ``spark-submit`` or Spark defaults."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from riskpanel.models.settings import RECIPES, BoostingSettings
from riskpanel.operators.blending import SUBMISSION_BLEND, Blend
from riskpanel.operators.features import FeatureSet, FeatureFlags
from riskpanel.operators.folds import NUM_FOLDS
from riskpanel.operators.redundancy import compute_pairwise_stats
from riskpanel.operators.statements import filter_valid_statements
from riskpanel.plans import (
    feature_tables,
    full_run,
    intake,
    scoring,
    submission,
    training,
)
from riskpanel.sources.csv_files import read_labels, read_predictions
from riskpanel.sources.tables import read_statements, write_table
from riskpanel.streaming import scores as score_streams
from riskpanel.streaming import statements as statement_streams
from riskpanel.streaming.runtime import StreamConfig

FEATURE_BLOCKS = ("category", "lag", "middle")

# Recipe hyperparameters that can be overridden on the command line: name -> (type, help text).
BOOSTING_OPTIONS = {
    "rounds": (int, "the most trees per model"),
    "learning_rate": (float, "the factor by which every tree is shrunk"),
    "max_depth": (int, "the most splits on a path"),
    "bins": (int, "the most ranges that a numeric feature is divided into"),
    "patience": (int, "stop so many rounds after the best one"),
    "evaluate_every": (int, "take metrics at every so-many-th round"),
    "save_every": (int, "save the model at every so-many-th round"),
    "seed": (int, "decides the folds and what is drawn for each tree"),
}

# Streaming jobs: name -> (job, reader for its static input, or None if it has none).
STREAMING_JOBS = {
    "intake": (statement_streams.take_in_statements, None),
    "features": (statement_streams.track_feature_table, None),
    "latest": (statement_streams.track_latest_statements, None),
    "statistics": (statement_streams.track_history_statistics, None),
    "recent": (statement_streams.track_recent_statements, None),
    "score": (
        statement_streams.rescore_customers,
        lambda spark, path, _: scoring.load_ensembles(spark, path),
    ),
    "blend": (score_streams.blend_arriving_scores, read_predictions),
    "log-loss": (score_streams.track_log_loss, read_labels),
    "checkpoints": (score_streams.track_checkpoints, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskpanel").setLevel(logging.INFO)
    options.job(
        SparkSession.builder.appName(f"riskpanel {options.command}").getOrCreate(),
        options,
    )


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Import Parquet statements that have uppercase column names or no arrival sequence numbers."""
    intake.import_statements(spark, options.source, options.output)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load valid statements and quarantine invalid ones."""
    intake.load_statements(
        spark, options.statements, options.output, options.quarantine
    )


def _run_load_scores(spark: SparkSession, options: Namespace) -> None:
    """Load a directory of prediction files and quarantine malformed lines."""
    intake.load_prediction_files(
        spark, options.files, options.output, options.quarantine
    )


def _run_compare(spark: SparkSession, options: Namespace) -> None:
    """Write equality and correlation statistics for each pair of numeric columns."""
    statements, spec = read_statements(spark, options.statements)
    numeric_columns = [
        name for name in spec.numeric + spec.redundant if name in statements.columns
    ]
    write_table(
        compute_pairwise_stats(filter_valid_statements(statements), numeric_columns),
        options.output,
    )


def _run_features(spark: SparkSession, options: Namespace) -> None:
    """Build the training and test feature tables."""
    feature_tables.build_feature_tables(
        spark,
        _get_statement_inputs(options),
        options.output,
        _get_feature_flags(options),
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Upsert features for the customers in an incremental batch, which must already be in the statements table."""
    statements, spec = read_statements(spark, options.statements)
    increment, _ = read_statements(spark, options.increment)
    features = FeatureSet.full(spec, _get_feature_flags(options))
    feature_tables.refresh_feature_table(
        filter_valid_statements(statements),
        filter_valid_statements(increment),
        options.table,
        options.increment,
        features,
    )


def _run_matrix(spark: SparkSession, options: Namespace) -> None:
    """Impute and downcast both feature tables, and write a summary report."""
    write_table(
        feature_tables.prepare_model_matrices(spark, options.features, options.output),
        f"{options.output}/report",
    )


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Cross-validate boosted trees on a feature table and save the fold models."""
    training.train_fold_models(
        spark,
        options.features,
        options.models,
        _get_boosting_settings(options.recipe, options),
        folds=options.folds,
        resume=options.resume,
        debug_customers=options.debug_customers,
    )


def _run_predict(spark: SparkSession, options: Namespace) -> None:
    """Score a feature table with trained fold models."""
    training.score_feature_table(
        spark, options.features, options.models, options.output, options.saves
    )


def _run_score(spark: SparkSession, options: Namespace) -> None:
    """Score raw statements with the models in the fold_models and tree_nodes tables."""
    scoring.score_statements(spark, options.statements, options.models, options.output)


def _run_explain(spark: SparkSession, options: Namespace) -> None:
    """Write each feature's contribution to each customer's score."""
    write_table(
        scoring.explain_statements(spark, options.statements, options.models),
        options.output,
    )


def _run_blend(spark: SparkSession, options: Namespace) -> None:
    """Blend prediction files into the submission."""
    paths = dict(options.file)
    blend = _get_blend(options)
    submission.blend_files(
        spark,
        options.template,
        paths,
        options.output,
        blend,
        options.ranks,
        options.single_file,
        options.line_breaks,
    )


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline from statements to submission; rerun to resume after an interruption."""
    full_run.statements_to_submission(
        spark,
        _get_statement_inputs(options),
        options.template,
        dict(options.file),
        options.output,
        [_get_boosting_settings(recipe, options) for recipe in options.recipes],
        _get_feature_flags(options),
        _get_blend(options),
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive."""
    job, read_static_input = STREAMING_JOBS[options.kind]
    if read_static_input and not options.against:
        raise SystemExit(f"the stream '{options.kind}' needs --against")
    static_inputs = (
        [read_static_input(spark, options.against, options.line_breaks)]
        if read_static_input
        else []
    )
    for query in job(
        spark,
        StreamConfig(options.inbox, options.output, options.interval),
        *static_inputs,
    ):
        query.awaitTermination()


def _get_statement_inputs(options: Namespace) -> feature_tables.StatementInputs:
    return feature_tables.StatementInputs(
        options.train, options.test, options.labels, line_breaks=options.line_breaks
    )


def _get_feature_flags(options: Namespace) -> FeatureFlags:
    return FeatureFlags(
        **dict.fromkeys(options.without, False), half_precision=options.half_precision
    )


def _get_boosting_settings(recipe: str, options: Namespace) -> BoostingSettings:
    overrides = {name: getattr(options, name) for name in BOOSTING_OPTIONS}
    return replace(
        RECIPES[recipe],
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _get_blend(options: Namespace) -> Blend:
    if not options.base and not options.stage:
        return SUBMISSION_BLEND
    stages = tuple((model, float(weight)) for model, weight in options.stage)
    return Blend(tuple(options.base or SUBMISSION_BLEND.base), stages)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _add_feature_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--without",
        nargs="+",
        choices=FEATURE_BLOCKS,
        default=[],
        help="feature blocks to leave out",
    )
    command.add_argument(
        "--half-precision", action="store_true", help="also round the inputs to 16 bits"
    )


def _add_boosting_options(command: ArgumentParser) -> None:
    for name, (arg_type, help_text) in BOOSTING_OPTIONS.items():
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            help=f"{help_text} (default: the recipe's)",
        )


def _add_csv_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--line-breaks",
        action="store_true",
        help="ids in CSV may hold them; files are not split",
    )


def _add_blend_options(command: ArgumentParser) -> None:
    append_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    command.add_argument(
        "--file",
        metavar="MODEL=PATH",
        help="a model's CSV prediction file",
        **append_kwargs,
    )
    command.add_argument(
        "--base", nargs="+", metavar="MODEL", help="the models that are averaged first"
    )
    command.add_argument(
        "--stage",
        metavar="MODEL=WEIGHT",
        help="a model to mix in next",
        **append_kwargs,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="riskpanel", description="Credit-default scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[..., None], paths: str, *groups: Callable[..., None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in paths.split():
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        for add_group in groups:
            add_group(command)
        return command

    add_command("import", _run_import, "source output")
    add_command("load", _run_load, "statements output quarantine")
    add_command("load-scores", _run_load_scores, "files output quarantine")
    add_command("compare", _run_compare, "statements output")
    add_command(
        "features",
        _run_features,
        "train test labels output",
        _add_feature_options,
        _add_csv_options,
    )
    add_command(
        "refresh", _run_refresh, "statements increment table", _add_feature_options
    )
    add_command("matrix", _run_matrix, "features output")

    train = add_command("train", _run_train, "features models", _add_boosting_options)
    train.add_argument("--recipe", choices=RECIPES, required=True)
    train.add_argument("--folds", type=int, default=NUM_FOLDS)
    train.add_argument(
        "--resume",
        action="store_true",
        help="go on from what an earlier start has saved",
    )
    train.add_argument(
        "--debug-customers",
        type=int,
        metavar="N",
        help="train on a repeatable sample of this size",
    )

    predict = add_command("predict", _run_predict, "features models output")
    predict.add_argument(
        "--saves",
        choices=training.SAVES,
        default="finished",
        help="which state of the folds to use",
    )
    add_command("score", _run_score, "statements models output")
    add_command("explain", _run_explain, "statements models output")

    blend = add_command(
        "blend", _run_blend, "template output", _add_blend_options, _add_csv_options
    )
    blend.add_argument(
        "--ranks",
        action="store_true",
        help="submit each blend's rank as a share of all customers",
    )
    blend.add_argument(
        "--single-file", action="store_true", help="write one part, through one task"
    )

    groups = (
        _add_feature_options,
        _add_boosting_options,
        _add_blend_options,
        _add_csv_options,
    )
    run = add_command(
        "run", _run_pipeline, "train test labels template output", *groups
    )
    run.add_argument(
        "--recipes", nargs="+", choices=RECIPES, default=["categorical", "numeric"]
    )

    stream = add_command("stream", _stream, "inbox output", _add_csv_options)
    stream.add_argument("kind", choices=STREAMING_JOBS)
    stream.add_argument(
        "--against",
        metavar="PATH",
        help="models for score, template for blend, labels for log-loss",
    )
    stream.add_argument(
        "--interval", help="such as '10 minutes' (default: take what is there and end)"
    )
    return parser
