"""Tests for feature values, the feature schema and the model matrix, using a small hand-computed panel."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from riskpanel.operators.bounded import create_local_df
from riskpanel.operators.features import FeatureSet, FeatureFlags, build_features
from riskpanel.operators.matrix import (
    build_imputation_report,
    build_model_matrix,
    require_same_features,
)
from riskpanel.operators.statements import filter_valid_statements
from riskpanel.spec import CARD_STATEMENTS, MissingColumnsError, PanelSpec

SPEC = PanelSpec(
    payment=("p",),
    spend=("x",),
    categorical=("cat",),
    averaged_codes=("cat",),
    after_pay_amounts=("x", "absent"),
    after_pay_payments=("p",),
    ratios=(("p_per_x", "p", "x"),),
)
COLUMNS = ("customer_id", "load_seq", "s_2", "x", "p", "cat")
PANEL_ROWS = [
    ("A", 1, "2018-01-07", None, 1, None),
    ("A", 2, "2018-02-04", 2, 1, 1),
    ("A", 30, "2018-03-05", 4, None, 1),
    ("A", 4, "2018-04-03", 1, 2, 3),
    ("A", 5, "2018-05-02", 5, 2.5, 3),
    ("B", 31, "2018-03-06", 0, 1, 0),
    ("C", 7, "2017-01-01", 3, 1, -1),
    ("C", 8, "2017-02-01", None, 0.5, 2),
    ("D", 9, "2018-10-31", 0, 1, 2),
    ("D", 10, "2018-11-30", -2, 1, 2),
    ("D", 11, "2018-12-31", 2.001, 1, 2),
    *(
        ("E", 12 + week, f"2018-01-{1 + 7 * week:02}", None, None, None)
        for week in range(4)
    ),
]
EXPECTED_FEATURES = {
    "s_2_count": [5, 1, 2, 3, 4],
    "s_2_sun_count": [2, None, 1, None, None],
    "s_2_wk_std": [6.804410, None, 33.234019, 26.057628, 1.290994],
    "x": [5, 0, None, 2, None],
    "x_mean": [3, 0, 3, 0, None],
    "x_std": [1.825742, None, None, 2, None],
    "x_first": [2, 0, 3, 0, None],
    "x_diff1": [4, None, None, 4, None],
    "x_diff2": [1, None, None, 2, None],
    "x_mid": [1, None, None, 2, None],
    "x_min_lag_sub": [-4, 0, None, -4, None],
    "x_min_lag_div": [0.2, None, None, -1, None],
    "x_max_lag_div": [1, None, None, 1, None],
    "x_minus_mean": [2, 0, None, 2, None],
    "x_div_mean": [1.666667, None, None, None, None],
    "x_min_div_max": [0.2, None, 1, -1, None],
    "x_min_minus_max": [-4, 0, 0, -4, None],
    "cat_count": [4, 1, 2, 3, 0],
    "cat_nunique": [2, 1, 2, 1, 0],
    "cat_std": [1.154701, None, 2.121320, 0, None],
    "cat_first": [1, 0, -1, 2, None],
    "cat_mean": [2, 0, 0.5, 2, None],
    "p_minus_s": [-2.5, 1, 0.5, -1, 0],
    "x_minus_p": [2.5, -1, None, 1, None],
    "p_per_x": [0.5, None, None, 0.5, None],
}


@pytest.fixture(scope="module")
def statements(spark):
    schema = "customer_id string, load_seq bigint, s_2 string, x double, p float, cat tinyint"
    return filter_valid_statements(
        create_local_df(spark, (dict(zip(COLUMNS, row)) for row in PANEL_ROWS), schema)
    )


@pytest.fixture(scope="module")
def table(spark, statements):
    return spark.createDataFrame(
        build_features(statements, FeatureSet.full(SPEC))
        .toArrow()
        .sort_by("customer_id")
    )


@pytest.mark.parametrize("feature", EXPECTED_FEATURES)
def test_feature_matches_expected_values(table, feature):
    assert [row[feature] for row in table.collect()] == pytest.approx(
        EXPECTED_FEATURES[feature], abs=1e-6
    )


@pytest.mark.parametrize(
    ("switches", "count"),
    [
        ({}, 1397),
        ({"category": False}, 1346),
        ({"lag": False}, 1141),
        ({"middle": False}, 1312),
    ],
)
def test_flags_disable_feature_groups(switches, count):
    assert (
        len(set(FeatureSet.full(CARD_STATEMENTS, FeatureFlags(**switches)).names))
        == count
    )


def test_custom_difference_periods_and_half_precision(statements):
    flags = FeatureFlags(difference_periods=(3,), half_precision=True)
    scaled_df = statements.withColumn("x", col("x") / 10)
    row = (
        build_features(scaled_df, FeatureSet.full(SPEC, flags))
        .filter("customer_id = 'A'")
        .first()
    )
    assert (row.s_2, row.x_min, row.x_diff3) == (
        dt.date(2018, 5, 2),
        0.0999755859375,
        0.5 - 0.199951171875,
    )


def test_extra_columns_are_numeric_and_missing_columns_raise():
    spec = replace(SPEC, redundant=("unused",))
    assert spec.fitted_to([*COLUMNS, "loaded_at", "unused", "r_1"]).numeric == (
        "p",
        "x",
        "r_1",
    )
    with pytest.raises(MissingColumnsError, match="cat"):
        spec.fitted_to(COLUMNS[:-1])
    with pytest.raises(MissingColumnsError, match="x_median"):
        FeatureSet.by_name(spec, ["x_mean", "x_median"])


def test_matrix_imputes_only_features_and_matches_report(table):
    labelled_df = table.withColumn("target", lit(None).cast("tinyint"))
    matrix_df = build_model_matrix(labelled_df)
    before = labelled_df.toArrow()
    after = matrix_df.toArrow()
    assert after["target"].null_count == 5
    report = build_imputation_report(labelled_df, matrix_df).collect()
    assert sorted(row.feature for row in report) == sorted(FeatureSet.full(SPEC).names)
    for name, *stats in report:
        values = after[name].to_pylist()
        assert stats == [
            dict(matrix_df.dtypes)[name],
            5,
            before[name].null_count,
            min(values),
            max(values),
        ]


def test_matrix_preserves_min_int_and_report_reflects_stored_values(spark):
    df = spark.sql("SELECT 'a' AS customer_id, -2147483648 AS code")
    assert build_model_matrix(df).first().code == -(2**31)
    corrupted_df = build_model_matrix(df.union(df)).withColumn("code", lit(7.0))
    assert build_imputation_report(df, corrupted_df).collect() == [
        ("code", "double", 2, 0, 7, 7)
    ]


@pytest.mark.parametrize(
    "names", [["x_diff2", "cat_nunique"], ["cat_nunique"], ["s_2_count"], ["p_per_x"]]
)
def test_features_selected_by_name_match_expected_values(statements, names):
    actual = (
        build_features(statements, FeatureSet.by_name(SPEC, names))
        .toArrow()
        .sort_by("customer_id")
    )
    assert actual.select(names).to_pydict() == {
        name: EXPECTED_FEATURES[name] for name in names
    }


def test_rejects_mismatched_features_or_column_order(table):
    with pytest.raises(ValueError, match="x_mid"):
        require_same_features(table, table.drop("x_mid"))
    with pytest.raises(ValueError, match="order"):
        require_same_features(table, table.select(table.columns[::-1]))
