"""Row-level operators on statements: validation, cleaning and payment comparisons."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from riskpanel.functions.dates import parse_iso_date
from riskpanel.functions.numbers import (
    array_of,
    finite,
    is_finite,
    quoted,
    row_sum,
    safe_divide,
)
from riskpanel.spec import CUSTOMER, DATE, PanelSpec

STATUS = "status"
VALID = "valid"

# Maps a quoted attribute name to the SQL expression for its value, e.g. ``finite_double``.
ValueExprFn = Callable[[str], str]


def statement_status() -> Column:
    """Return a raw statement's validation status: ``valid``, ``no_customer`` or ``bad_date``."""
    return (
        when(isnull(CUSTOMER), "no_customer")
        .when(parse_iso_date(DATE).isNull(), "bad_date")
        .otherwise(VALID)
    )


def filter_valid_statements(raw_df: DataFrame) -> DataFrame:
    """Return the statements with a customer ID and a valid date, with the date column parsed to a date type."""
    return raw_df.withColumn(DATE, parse_iso_date(DATE)).filter(
        f"{CUSTOMER} IS NOT NULL AND {DATE} IS NOT NULL"
    )


def filter_rejected_statements(raw_df: DataFrame) -> DataFrame:
    """Return the statements that fail validation, unchanged except for an added ``status`` column."""
    return raw_df.withColumn(STATUS, statement_status()).filter(col(STATUS) != VALID)


def clean_numeric_attributes(
    statements: DataFrame, spec: PanelSpec, clean_fn: ValueExprFn = finite
) -> DataFrame:
    """Apply ``clean_fn`` to every numeric attribute and drop the redundant columns."""
    numeric_cols = set(spec.numeric)
    output_cols = (name for name in statements.columns if name not in spec.redundant)
    return statements.selectExpr(
        *(
            (
                f"{clean_fn(quoted(name))} AS {quoted(name)}"
                if name in numeric_cols
                else quoted(name)
            )
            for name in output_cols
        )
    )


def missing_count_exprs(spec: PanelSpec) -> dict[str, str]:
    """Return expressions that count a statement's missing numeric and categorical values."""
    return {
        "missing_numerics": f"size(filter({array_of(spec.numeric)}, x -> ({is_finite('x')}) IS NOT TRUE))",
        "missing_categories": f"size(filter({array_of(spec.categorical)}, x -> x IS NULL))",
    }


def family_total_exprs(spec: PanelSpec, value_fn: ValueExprFn) -> dict[str, str]:
    """Return expressions for the totals of a statement's payment, spend and balance attributes."""
    families = {
        "payment_total": spec.payment,
        "spend_total": spec.spend,
        "balance_total": spec.balance,
    }
    return {
        name: row_sum(value_fn(quoted(column)) for column in columns)
        for name, columns in families.items()
    }


def payment_gap_exprs(spec: PanelSpec, value_fn: ValueExprFn) -> dict[str, str]:
    """Return expressions for total payments minus total spend, and total payments minus total balance."""
    totals = family_total_exprs(spec, value_fn)
    return {
        "p_minus_s": f"{totals['payment_total']} - {totals['spend_total']}",
        "p_minus_b": f"{totals['payment_total']} - {totals['balance_total']}",
    }


def after_pay_difference_exprs(
    spec: PanelSpec, value_fn: ValueExprFn
) -> dict[str, str]:
    """Return expressions for each after-pay amount minus each payment, skipping amounts not in ``spec.numeric``."""
    return {
        f"{amount}_minus_{payment}": f"{value_fn(quoted(amount))} - {value_fn(quoted(payment))}"
        for amount in spec.after_pay_amounts
        if amount in spec.numeric
        for payment in spec.after_pay_payments
    }


def payment_position_exprs(spec: PanelSpec, value_fn: ValueExprFn) -> dict[str, str]:
    """Return expressions for the payment gaps, the after-pay differences and the configured ratios."""
    ratios = {
        name: safe_divide(value_fn(quoted(numerator)), value_fn(quoted(denominator)))
        for name, numerator, denominator in spec.ratios
    }
    return (
        payment_gap_exprs(spec, value_fn)
        | after_pay_difference_exprs(spec, value_fn)
        | ratios
    )


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert named SQL expressions to aliased ``selectExpr`` arguments."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]
