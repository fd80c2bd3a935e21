"""Tree ensembles stored in the ``fold_models`` and ``tree_nodes`` tables, and batch scoring with them.

Node 0 is the root of each tree. A ``numeric`` node routes a row left if its feature is below ``threshold``, a
``category`` node if it is in ``left_codes``. A model's margin is ``base_margin`` plus the sum of the ``leaf_value``
reached in each of its trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from riskpanel.functions.arrays import array_literal
from riskpanel.functions.scores import probability
from riskpanel.models.forest import Forest, add_leaf_sums
from riskpanel.operators.bounded import collect_at_most
from riskpanel.operators.folds import NUM_FOLDS
from riskpanel.operators.matrix import FEATURES
from riskpanel.spec import FOLD, PREDICTION
from riskpanel.workspace import checkpoint_dataframe

MODEL_ID = "model_id"
MODEL_KIND = "model_kind"
MARGIN = "margin"
TREES = "trees"
LEAF_SUMS = "leaf_sums"
HALF_PRECISION = "half_precision"

FOLD_MODELS_SCHEMA = (
    "model_id bigint, model_kind string, fold int, tree_limit int, base_margin double"
)
TREE_NODES_SCHEMA = (
    "model_id bigint, tree_no int, node_no int, node_kind string, feature string, threshold double, "
    "left_codes array<int>, left_no int, right_no int, gain double, leaf_value double"
)

MAX_MODELS = 10_000
# About 60 MB of arrays.
MAX_BROADCAST_NODES = 2_000_000

_IS_SPLIT = "node_kind != 'leaf'"


@dataclass(frozen=True)
class FoldModel:
    """Metadata for one ensemble. ``trees`` and ``nodes`` are totals; prediction uses the first ``tree_limit`` trees."""

    model_id: int
    model_kind: str
    fold: int
    tree_limit: int
    base_margin: float
    trees: int
    nodes: int


# A model and the number of trees to evaluate, counting from the first.
ModelCheckpoint = tuple[FoldModel, int]


@dataclass(frozen=True)
class Ensembles:
    """A set of models and their tree nodes.

    Scoring expects one row per customer, with a ``features`` array ordered like ``self.features``. ``half_precision``
    means the models were trained on attributes rounded to 16 bits, so scoring inputs must be rounded the same way.
    """

    models: tuple[FoldModel, ...]
    nodes: DataFrame
    features: tuple[str, ...]
    half_precision: bool = False
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @classmethod
    def from_tables(cls, fold_models: DataFrame, tree_nodes: DataFrame) -> Ensembles:
        """Load the models in ``fold_models`` with only the features they split on. All must use the same precision."""
        model_stats = tree_nodes.groupBy(MODEL_ID).agg(
            (F.max("tree_no") + 1).alias(TREES),
            count("*").alias("nodes"),
            collect_set(when(expr(_IS_SPLIT), col("feature"))).alias(FEATURES),
        )
        if HALF_PRECISION not in fold_models.columns:
            fold_models = fold_models.withColumn(HALF_PRECISION, lit(False))
        models_df = fold_models.select(
            MODEL_ID, MODEL_KIND, FOLD, "tree_limit", "base_margin", HALF_PRECISION
        )
        metadata_df = models_df.join(model_stats, MODEL_ID, "left").fillna(
            0, [TREES, "nodes"]
        )
        rows = sorted(
            collect_at_most(metadata_df, MAX_MODELS, "fold models"),
            key=lambda row: row[MODEL_ID],
        )
        features = sorted({name for row in rows for name in row[FEATURES] or ()})
        nodes = tree_nodes.filter(col(MODEL_ID).isin([row[MODEL_ID] for row in rows]))
        precisions = {bool(row[HALF_PRECISION]) for row in rows}
        if len(precisions) > 1:
            raise ValueError(
                "models of full and of half precision cannot score the same rows"
            )
        models = tuple(
            FoldModel(*(row[field.name] for field in fields(FoldModel))) for row in rows
        )
        return cls(models, nodes, tuple(features), any(precisions))

    def staged_predictions(
        self, df: DataFrame, stops: Sequence[ModelCheckpoint]
    ) -> DataFrame:
        """Return a row per input row and checkpoint, with ``model_id``, ``trees``, ``margin`` and ``prediction``."""
        return unstack_predictions(self.with_leaf_sums(df, stops), stops)

    def predictions(self, df: DataFrame) -> DataFrame:
        """Return :meth:`staged_predictions` for each model at its ``tree_limit``."""
        return self.staged_predictions(
            df, [(model, model.tree_limit) for model in self.models]
        )

    def mean_predictions(self, df: DataFrame) -> DataFrame:
        """Return a row per input row and ``model_kind``, with the number of ``models`` and their mean probability."""
        kind_structs = []
        for kind in sorted({model.model_kind for model in self.models}):
            probabilities = [
                probability(col(LEAF_SUMS)[i] + model.base_margin)
                for i, model in enumerate(self.models)
                if model.model_kind == kind
            ]
            mean = aggregate(
                array(*probabilities), lit(0.0), lambda acc, x: acc + x
            ) / len(probabilities)
            kind_structs.append(struct(lit(kind), lit(len(probabilities)), mean))
        per_kind = array(*kind_structs).cast(
            f"array<struct<{MODEL_KIND}: string, models: int, {PREDICTION}: double>>"
        )
        leaf_sums_df = self.with_leaf_sums(
            df, [(model, model.tree_limit) for model in self.models]
        )
        return leaf_sums_df.select("*", inline(per_kind)).drop(LEAF_SUMS)

    def own_predictions(self, df: DataFrame, model_id_col: str) -> DataFrame:
        """Score each row with the model identified by ``model_id_col``, adding ``trees`` and ``prediction``."""
        metadata = array_literal(
            map(asdict, self.models), "struct<tree_limit int, base_margin double>"
        )
        model_idx = (
            array_position(
                array_literal((m.model_id for m in self.models), "bigint"),
                col(model_id_col),
            )
            - 1
        )
        row_model = metadata[model_idx.cast("int")]
        leaf_sums_df = self.with_leaf_sums(
            df, [(model, model.tree_limit) for model in self.models], model_id_col
        )
        output_cols = {
            TREES: row_model["tree_limit"],
            PREDICTION: probability(row_model["base_margin"] + col(LEAF_SUMS)[0]),
        }
        return leaf_sums_df.withColumns(output_cols).drop(LEAF_SUMS)

    def with_leaf_sums(
        self,
        df: DataFrame,
        stops: Sequence[ModelCheckpoint],
        own_model: str | None = None,
    ) -> DataFrame:
        """Replace ``features`` with a ``leaf_sums`` array holding one sum per checkpoint in ``stops``.

        Each tree is traversed once for all checkpoints. If ``own_model`` names a column of model IDs, the array holds
        only the sum for that row's model. Models that fit in one broadcast need no shuffle. Larger ones are evaluated
        shard by shard, and the partial sums are added.
        """
        key_schema = df.drop(FEATURES).schema
        schema = StructType(
            [*key_schema, StructField(LEAF_SUMS, ArrayType(DoubleType()))]
        )
        checkpoints = np.array(
            [(model.model_id, num_trees) for model, num_trees in stops], np.int64
        ).reshape(-1, 2)
        input_df = df.select(*key_schema.names, FEATURES)
        if self._share_count > 1:
            input_df = checkpoint_dataframe(input_df)
        score_batches = partial(add_leaf_sums, stops=checkpoints, own_model=own_model)
        shard_dfs = self.for_each_share(
            lambda shard: input_df.mapInArrow(
                partial(score_batches, forest=shard), schema
            )
        )
        if len(shard_dfs) == 1:
            return shard_dfs[0]
        zeros = f"array_repeat(0D, {1 if own_model else len(stops)})"
        sum_expr = f"aggregate(collect_list({LEAF_SUMS}), {zeros}, (sums, part) -> zip_with(sums, part, (a, b) -> a + b))"
        return (
            reduce(DataFrame.union, shard_dfs)
            .groupBy(*key_schema.names)
            .agg(expr(sum_expr).alias(LEAF_SUMS))
        )

    def split_counts(self) -> DataFrame:
        """Return ``split_count``, ``model_trees`` and ``model_leaves`` per model and feature, including unused ones."""
        model_sizes = self.nodes.groupBy(MODEL_ID).agg(
            expr("count_if(node_no = 0) AS model_trees"),
            expr(f"count_if(NOT {_IS_SPLIT}) AS model_leaves"),
        )
        all_features = model_sizes.withColumn(
            "feature", explode(array_literal(self.features, "string"))
        )
        used_features = (
            self.nodes.filter(_IS_SPLIT)
            .groupBy(MODEL_ID, "feature")
            .agg(count("*").alias("split_count"))
        )
        counts = all_features.join(used_features, [MODEL_ID, "feature"], "left").fillna(
            0, "split_count"
        )
        return counts.select(
            MODEL_ID, "feature", "split_count", "model_trees", "model_leaves"
        )

    def trimmed(self) -> Ensembles:
        """Return a copy without the trees beyond each model's ``tree_limit``."""
        tree_limits = map_from_arrays(
            array_literal((model.model_id for model in self.models), "bigint"),
            array_literal((model.tree_limit for model in self.models), "int"),
        )
        return replace(
            self, nodes=self.nodes.filter(col("tree_no") < tree_limits[col(MODEL_ID)])
        )

    def narrowed(self) -> Ensembles:
        """Return a trimmed copy whose feature list is pruned to the features that the remaining trees split on."""
        used = {
            row["feature"]
            for row in self.trimmed()
            .nodes.filter(_IS_SPLIT)
            .select("feature")
            .distinct()
            .collect()
        }
        return replace(
            self.trimmed(),
            features=tuple(filter(used.__contains__, self.features))
            or self.features[:1],
        )

    def for_each_share(self, func: Callable[[Forest], DataFrame]) -> list[DataFrame]:
        """Hash-partition the trees into shards small enough to broadcast, and apply ``func`` to each shard.

        With multiple shards, each result is checkpointed before the next shard loads, so only one is ever in memory.
        """
        shard_id = pmod(F.hash(MODEL_ID, "tree_no"), lit(self._share_count))

        def run_shard(i: int) -> DataFrame:
            return func(
                Forest(
                    self.nodes.filter(shard_id == i).drop("gain").toArrow(),
                    self.features,
                )
            )

        return (
            [run_shard(0)]
            if self._share_count == 1
            else [checkpoint_dataframe(run_shard(i)) for i in range(self._share_count)]
        )

    @property
    def _share_count(self) -> int:
        return max(
            1,
            math.ceil(
                sum(model.nodes for model in self.models) / self.max_broadcast_nodes
            ),
        )


def unstack_predictions(
    leaf_sums_df: DataFrame, stops: Sequence[ModelCheckpoint]
) -> DataFrame:
    """Explode the output of :meth:`Ensembles.with_leaf_sums` into one prediction row per checkpoint."""
    metadata = array_literal(
        (
            {
                MODEL_ID: model.model_id,
                TREES: num_trees,
                "base_margin": model.base_margin,
            }
            for model, num_trees in stops
        ),
        f"struct<{MODEL_ID} bigint, {TREES} int, base_margin double>",
    )
    checkpoint = metadata[col("stop_no")]
    margin = checkpoint["base_margin"] + col("leaf_sum")
    return leaf_sums_df.selectExpr(
        "*", f"posexplode({LEAF_SUMS}) AS (stop_no, leaf_sum)"
    ).select(
        *leaf_sums_df.drop(LEAF_SUMS).columns,
        checkpoint[MODEL_ID].alias(MODEL_ID),
        checkpoint[TREES].alias(TREES),
        margin.alias(MARGIN),
        probability(margin).alias(PREDICTION),
    )


def compute_split_importance(
    fold_models: DataFrame, tree_nodes: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return per-fold and total split counts, total gain and rank by split count, per model kind and used feature."""
    splits = tree_nodes.filter(_IS_SPLIT).join(
        fold_models.select(MODEL_ID, MODEL_KIND, FOLD), MODEL_ID
    )
    totals = splits.groupBy(MODEL_KIND, "feature").agg(
        *(
            count_if(col(FOLD) == fold).alias(f"splits_fold{fold}")
            for fold in range(num_folds)
        ),
        count("*").alias("total_splits"),
        F.sum("gain").alias("total_gain"),
    )
    rank_window = Window.partitionBy(MODEL_KIND).orderBy(
        desc("total_splits"), "feature"
    )
    return totals.withColumn("importance_rank", row_number().over(rank_window))
