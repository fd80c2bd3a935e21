"""Score raw statements with saved fold models, without materializing an intermediate feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskpanel.models.ensembles import MODEL_KIND, Ensembles
from riskpanel.models.explanations import compute_feature_contributions
from riskpanel.operators.features import FeatureSet
from riskpanel.operators.matrix import feature_array_expr
from riskpanel.operators.statements import filter_valid_statements
from riskpanel.sources.csv_files import write_csv_per_model
from riskpanel.sources.tables import read_statements, read_table
from riskpanel.spec import CARD_STATEMENTS, CUSTOMER, MODEL, PREDICTION, PanelSpec
from riskpanel.workspace import checkpoint_dataframe


def load_ensembles(
    spark: SparkSession, model_dir: str, model_kind: str | None = None
) -> Ensembles:
    """Load models from the ``fold_models`` and ``tree_nodes`` tables, optionally filtered by ``model_kind``."""
    models = read_table(spark, model_dir, "fold_models")
    if model_kind is not None:
        models = models.filter(col(MODEL_KIND) == model_kind)
    return Ensembles.from_tables(models, read_table(spark, model_dir, "tree_nodes"))


def read_model_inputs(
    spark: SparkSession,
    statements_path: str,
    ensembles: Ensembles,
    spec: PanelSpec = CARD_STATEMENTS,
) -> DataFrame:
    """Compute only the features the models use, per customer, imputed but not downcast. Unknown features raise."""
    raw_df, spec = read_statements(spark, statements_path, spec)
    features = FeatureSet.by_name(spec, ensembles.features, ensembles.half_precision)
    profiles = features.profiles(filter_valid_statements(raw_df))
    return profiles.selectExpr(
        CUSTOMER, feature_array_expr(features.expressions().values(), "double")
    )


def score_statements(
    spark: SparkSession,
    statements_path: str,
    model_dir: str,
    output_dir: str,
    spec: PanelSpec = CARD_STATEMENTS,
) -> DataFrame:
    """Score every customer with each model kind, write one CSV output per kind, and return the scores."""
    ensembles = load_ensembles(spark, model_dir)
    scores = checkpoint_dataframe(
        ensembles.mean_predictions(
            read_model_inputs(spark, statements_path, ensembles, spec)
        )
    )
    write_csv_per_model(
        scores.select(CUSTOMER, PREDICTION, col(MODEL_KIND).alias(MODEL)), output_dir
    )
    return scores


def explain_statements(
    spark: SparkSession,
    statements_path: str,
    model_dir: str,
    spec: PanelSpec = CARD_STATEMENTS,
) -> DataFrame:
    """Return each feature's contribution to the predicted log odds, per customer and model kind."""
    ensembles = load_ensembles(spark, model_dir)
    return compute_feature_contributions(
        ensembles, read_model_inputs(spark, statements_path, ensembles, spec)
    )
