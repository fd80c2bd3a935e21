"""Customer coverage across the input datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from riskpanel.spec import CUSTOMER


def compute_input_coverage(
    train: DataFrame, labels: DataFrame, test: DataFrame, template: DataFrame
) -> DataFrame:
    """For each combination of inputs, count the ``customers`` present in exactly those and their valid ``statements``.

    A single union and aggregation by customer replaces three outer joins.
    """
    inputs = {
        "in_train": (train, 1),
        "in_labels": (labels, 0),
        "in_test": (test, 1),
        "in_template": (template, 0),
    }
    tagged_dfs = (
        df.select(
            CUSTOMER,
            lit(flag).alias("input"),
            lit(statements_per_row).alias("statements"),
        )
        for flag, (df, statements_per_row) in inputs.items()
    )
    presence_flags = (bool_or(col("input") == flag).alias(flag) for flag in inputs)
    statement_total = F.sum("statements").alias("statements")
    customers = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(CUSTOMER)
        .agg(*presence_flags, statement_total)
    )
    return customers.groupBy(*inputs).agg(
        count("*").alias("customers"), statement_total
    )
