"""Tests for training, the model store and scoring, using small synthetic datasets with a known signal."""

import math
import os
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from riskpanel.models.ensembles import Ensembles
from riskpanel.models.explanations import compute_feature_contributions
from riskpanel.models.forest import Forest
from riskpanel.operators.curves import select_checkpoints
from riskpanel.plans.scoring import load_ensembles, read_model_inputs
from riskpanel.queries.training import train_categorical_trees
from riskpanel.sources.tables import read_table, table_path
from riskpanel.workspace import checkpoint_dataframe
from tests.comparison import assert_same_table

FAST_TRAINING_PARAMS = {
    "rounds": 4,
    "learning_rate": 0.3,
    "max_depth": 2,
    "min_leaf_rows": 10,
    "row_share": 1.0,
    "feature_share": 1.0,
}


def _create_training_df(spark, num_rows, codes):
    """Create training data where a high ``level`` or a ``code`` of 1 or 4 predicts default. Some labels and values are missing."""
    rng = np.random.default_rng(num_rows)
    level = rng.integers(0, 5, num_rows) * 2.0
    code = rng.choice(codes, num_rows)
    target = (
        rng.random(num_rows) < 0.05 + 0.4 * (level > 4) + 0.5 * np.isin(code, [1, 4])
    ).astype(np.int8)
    columns = {
        "customer_id": [f"c{i}" for i in range(num_rows)],
        "target": pa.array(target, mask=np.arange(num_rows) % 50 == 0),
        "noise": rng.choice([math.nan, math.inf, 0.3, 1e30], num_rows),
        "level": level,
        "code": pa.array(code, pa.int32(), mask=np.arange(num_rows) % 40 == 1),
        "constant": np.ones(num_rows),
    }
    return spark.createDataFrame(pa.table(columns))


def test_categorical_trees_reach_minimum_training_auc(spark, sample_dir):
    scored_df = train_categorical_trees(
        spark, os.path.join(os.path.dirname(sample_dir), "sf0.01")
    )
    train_pdf = scored_df.where("dataset = 'train'").toArrow().to_pandas()
    positive_scores, negative_scores = (
        train_pdf.prediction[train_pdf.target == target].to_numpy() for target in (1, 0)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.75


def _compute_reference_margins(x, y, params):
    """Boost decision stumps on one feature using exhaustive split search and return the margins."""
    margins = np.full(len(y), math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    for _ in range(params.rounds):
        probability = 1 / (1 + np.exp(-margins))
        residual, hessian = y - probability, probability * (1 - probability)
        splits = [(x <= threshold, x > threshold) for threshold in np.unique(x)[:-1]]
        gains = [
            sum(residual[mask].sum() ** 2 / hessian[mask].sum() for mask in masks)
            for masks in splits
        ]
        for mask in splits[np.argmax(gains)]:
            margins[mask] += (
                params.learning_rate * residual[mask].sum() / hessian[mask].sum()
            )
    return margins


@pytest.fixture(scope="module")
def saved(spark, odd_dir):
    """Return the saved ensembles from the edge-case dataset and their model inputs with arbitrary targets."""
    ensembles = load_ensembles(spark, odd_dir)
    inputs_df = read_model_inputs(
        spark, table_path(odd_dir, "test_statements"), ensembles
    )
    return ensembles, checkpoint_dataframe(
        inputs_df.selectExpr("*", "pmod(hash(customer_id), 2) AS target")
    )


def test_sharded_broadcast_matches_single_broadcast(saved):
    ensembles, inputs_df = saved
    sharded = replace(ensembles, max_broadcast_nodes=250)
    assert_same_table(
        sharded.predictions(inputs_df).toArrow(),
        ensembles.predictions(inputs_df).toArrow(),
    )
    assert_same_table(
        compute_feature_contributions(sharded, inputs_df).toArrow(),
        compute_feature_contributions(ensembles, inputs_df).toArrow(),
    )


def test_holds_one_shard_in_memory_at_a_time(saved):
    (ensembles, inputs_df), live_shards, live_counts = saved, weakref.WeakSet(), []

    def track_shard(shard):
        live_shards.add(shard)
        live_counts.append(len(live_shards))
        return inputs_df

    replace(ensembles, max_broadcast_nodes=250).for_each_share(track_shard)
    assert len(live_counts) > 1 and set(live_counts) == {1} and not live_shards


def test_each_row_traverses_only_its_assigned_model(saved, monkeypatch):
    ensembles, inputs_df = saved
    assigned_df = inputs_df.selectExpr(
        "*", f"{2**40} + pmod(hash(customer_id), 4) AS own"
    )
    actual_df = ensembles.own_predictions(assigned_df, "own")
    expected_df = ensembles.predictions(assigned_df).where("model_id = own")
    assert_same_table(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )

    forest = Forest(ensembles.nodes.toArrow(), ensembles.features)
    traversal_counts = []
    monkeypatch.setattr(
        forest,
        "steps",
        lambda rows, roots: traversal_counts.append(len(rows) * len(roots)) or (),
    )
    tree_limits = np.array([(model.model_id, 11) for model in ensembles.models])
    forest.own_leaf_sums(
        np.zeros((4, len(ensembles.features))), tree_limits, tree_limits[:, 0]
    )
    assert sum(traversal_counts) == 4 * 11


def test_rejects_tree_with_missing_node(spark, odd_dir):
    nodes_df = read_table(spark, odd_dir, "tree_nodes").where("node_no != 2")
    invalid_ensembles = Ensembles.from_tables(
        read_table(spark, odd_dir, "fold_models"), nodes_df
    )
    with pytest.raises(ValueError, match="child"):
        invalid_ensembles.predictions(
            spark.sql("SELECT 'a' AS customer_id, array(1D) AS features")
        )
