"""Tests that compare scalar expressions with NumPy and known values."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa

from riskpanel.functions.arrays import array_literal
from riskpanel.functions.dates import extract_calendar_features, parse_iso_date
from riskpanel.functions.numbers import (
    denoised,
    denoised_half,
    half_precision,
    imputed,
    quoted,
)
from tests.made_up_tables import INVALID_DATES, EDGE_CASE_IDS


def _evaluate_sql_expr(spark, sql, values):
    df = spark.createDataFrame(pa.table({"no": range(len(values)), "x": values}))
    return (
        df.selectExpr("no", f"{sql} AS result")
        .toArrow()
        .sort_by("no")["result"]
        .to_numpy()
    )


def _generate_float_samples():
    rng = np.random.default_rng(0)
    random_values = rng.normal(size=20_000) * 10.0 ** rng.integers(-9, 7, 20_000)
    edge_cases = [
        0.125,
        0.015,
        2049,
        2051,
        65519.99,
        65520,
        -65520,
        3e38,
        1e-45,
        math.inf,
        -math.inf,
        math.nan,
    ]
    return np.concatenate(
        [
            random_values,
            np.arange(-2000, 2000) / 200,
            2.0 ** np.arange(-26, 17),
            edge_cases,
        ]
    ).astype(np.float32)


def _replace_inf_with_nan(values):
    return np.where(np.isfinite(values), values, np.nan)


def test_denoised_matches_float32_rounding(spark):
    with np.errstate(over="ignore"):
        expected = _replace_inf_with_nan(
            np.rint(_generate_float_samples() * np.float32(100)) / np.float32(100)
        )
    np.testing.assert_array_equal(
        _evaluate_sql_expr(spark, denoised("x"), _generate_float_samples()), expected
    )


def test_half_precision_matches_float16_cast(spark):
    with np.errstate(over="ignore"):
        expected = _replace_inf_with_nan(
            _generate_float_samples().astype(np.float16).astype(np.float32)
        )
    np.testing.assert_array_equal(
        _evaluate_sql_expr(spark, half_precision("x"), _generate_float_samples()),
        expected,
    )


def test_denoised_half_is_exact_without_log2_or_pow(spark):
    with np.errstate(over="ignore"):
        float16_values = (
            np.rint(_generate_float_samples() * np.float32(100)) / np.float32(100)
        ).astype(np.float16)
    sql = denoised_half("x")
    np.testing.assert_array_equal(
        _evaluate_sql_expr(spark, sql, _generate_float_samples()),
        _replace_inf_with_nan(float16_values.astype(np.float64)),
    )
    assert "log2" not in sql and "pow" not in sql


def test_imputation_replaces_null_and_non_finite_values(spark):
    filled = _evaluate_sql_expr(
        spark, imputed("x", "float"), [None, math.nan, math.inf, -math.inf, 0.0, 2.5]
    )
    assert filled.dtype == np.float32
    assert filled.tolist() == [-1, -1, -1, -1, 0, 2.5]


def test_parses_only_valid_iso_dates(spark):
    date_strings = pa.table(
        {
            "text": [
                "2020-02-29",
                "2021-02-29",
                "0000-01-01",
                "+021-01-01",
                *INVALID_DATES,
            ]
        }
    )
    parsed_df = spark.createDataFrame(date_strings).select(
        parse_iso_date("text").alias("date")
    )
    assert [row.date for row in parsed_df.dropna().collect()] == [dt.date(2020, 2, 29)]


def test_calendar_features_use_iso_week_at_year_boundary(spark):
    dates_df = spark.createDataFrame(
        pa.table({"day": [dt.date(2021, 1, 3), dt.date(2021, 1, 4)]})
    )
    assert dates_df.select(*extract_calendar_features("day")).collect() == [
        (6, 53, True),
        (0, 1, False),
    ]


def test_literals_and_identifiers_preserve_special_characters(spark):
    assert (
        spark.range(1).select(array_literal(EDGE_CASE_IDS, "string")).first()[0]
        == EDGE_CASE_IDS
    )
    assert spark.range(1).toDF("a`b.c").selectExpr(quoted("a`b.c")).first()[0] == 0
