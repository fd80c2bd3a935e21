"""Per-customer feature attributions based on the decision path through each tree."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.models.ensembles import MODEL_KIND, Ensembles
from riskpanel.models.forest import Forest, count_visits, credit_features
from riskpanel.operators.matrix import FEATURES
from riskpanel.spec import CUSTOMER
from riskpanel.workspace import checkpoint_dataframe

_KEY_COLUMNS = [CUSTOMER, MODEL_KIND, "feature", "feature_value"]
_SCHEMA = f"{CUSTOMER} string, {MODEL_KIND} string, feature string, feature_value double, contribution double"


def compute_feature_contributions(ensembles: Ensembles, df: DataFrame) -> DataFrame:
    """Return the value and ``contribution`` of each ``feature`` on a customer's decision paths, per ``model_kind``.

    A node's expected value is the mean leaf value of the input customers that pass through it. Each split on a path
    attributes the change in expected value to its feature. Contributions are in log odds, are averaged over the models
    of a kind, and sum to the customer's margin minus the mean margin. The first pass counts node visits and the second
    computes the contributions; the customer rows are not shuffled.
    """
    customers = checkpoint_dataframe(df.select(CUSTOMER, FEATURES))
    kind_by_model_id = {model.model_id: model.model_kind for model in ensembles.models}

    def explain_shard(forest: Forest) -> DataFrame:
        partial_counts = customers.mapInArrow(
            partial(count_visits, forest=forest), "node long, visits long"
        )
        node_counts = (
            partial_counts.groupBy("node")
            .agg(F.sum("visits").alias("visits"))
            .toArrow()
        )
        visits = np.bincount(
            node_counts["node"].to_numpy(),
            node_counts["visits"].to_numpy(),
            len(forest.is_split),
        )
        explain_batches = partial(
            credit_features,
            forest=forest,
            credits=forest.step_credits(visits),
            kinds=kind_by_model_id,
        )
        return customers.mapInArrow(explain_batches, _SCHEMA)

    shard_dfs = ensembles.trimmed().for_each_share(explain_shard)
    if len(shard_dfs) == 1:
        return shard_dfs[0]
    return (
        reduce(DataFrame.union, shard_dfs)
        .groupBy(_KEY_COLUMNS)
        .agg(F.sum("contribution").alias("contribution"))
    )
