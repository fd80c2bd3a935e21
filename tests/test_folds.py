"""Tests that folds and samples are balanced, deterministic and independent of partitioning."""

from collections import Counter

import pytest

from riskpanel.operators.folds import sample_customers, assign_stratified_folds
from riskpanel.queries import customers, customers_sql
from tests.comparison import assert_same_table, run_sql


def _assert_folds_balanced(assignments):
    for targets in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(row.fold for row in assignments if row.target in targets)
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def _create_labels_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "format_string('%05d', id) AS customer_id", "int(id % 7 < 2) AS target"
    )


def test_assigns_each_labelled_customer_to_one_balanced_fold(scattered_spark, odd_dir):
    folds_df = customers.stratified_folds(scattered_spark, odd_dir)
    labels = run_sql(
        "SELECT customer_id, target::TINYINT AS target FROM train_labels", odd_dir
    )
    assert_same_table(folds_df.drop("fold").toArrow(), labels)
    _assert_folds_balanced(folds_df.collect())


def test_folds_depend_only_on_seed(spark, scattered_spark):
    baseline = sorted(assign_stratified_folds(_create_labels_df(spark, 1003)).collect())
    assert baseline == sorted(
        assign_stratified_folds(
            _create_labels_df(scattered_spark, 1003).repartition(7)
        ).collect()
    )
    reseeded = sorted(
        assign_stratified_folds(_create_labels_df(spark, 1003), seed=43).collect()
    )
    assert sum(a == b for a, b in zip(baseline, reseeded)) / 1003 == pytest.approx(
        0.2, abs=0.06
    )
    assert sum(
        a.fold == b.fold for a, b in zip(baseline, baseline[1:])
    ) / 1003 == pytest.approx(0.2, abs=0.06)


def test_each_customer_is_in_one_validation_and_four_training_splits(spark, odd_dir):
    splits = customers.fold_splits(spark, odd_dir).collect()
    labelled_rows = run_sql(
        f"FROM ({customers_sql.ATTACH_LABELS}) WHERE target IS NOT NULL", odd_dir
    ).to_pylist()
    expected = [
        (fold, row["customer_id"], row["target"])
        for row in labelled_rows
        for fold in range(5)
    ]
    assert sorted(row[:3] for row in splits) == sorted(expected)
    holdout_rows = [row for row in splits if row.data_split == "valid"]
    assert sorted(row.customer_id for row in holdout_rows) == sorted(
        row["customer_id"] for row in labelled_rows
    )
    _assert_folds_balanced(holdout_rows)


def test_debug_sample_returns_all_customers_when_input_is_small(spark, odd_dir):
    all_customers = run_sql(
        f"SELECT * EXCLUDE (s_2) FROM ({customers_sql.ATTACH_LABELS})", odd_dir
    )
    assert_same_table(customers.debug_sample(spark, odd_dir).toArrow(), all_customers)


def test_sample_has_exact_size_and_is_deterministic_and_unbiased(spark):
    sample = sample_customers(_create_labels_df(spark, 30_000), 2000).collect()
    assert len(set(sample)) == 2000
    assert set(sample) == set(
        sample_customers(
            _create_labels_df(spark, 30_000).repartition(5), 2000
        ).collect()
    )
    assert sum(row.target for row in sample) / 2000 == pytest.approx(2 / 7, abs=0.04)
    assert sum(row.customer_id < "15000" for row in sample) / 2000 == pytest.approx(
        0.5, abs=0.04
    )
