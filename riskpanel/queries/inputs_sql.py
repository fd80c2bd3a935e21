"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference SQL favours simplicity over scalability, using whole-table windows, so that it serves as an
independent check on the Spark jobs. It reads views named after the tables in a data directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from riskpanel.spec import CARD_STATEMENTS as SPEC

# Maps a column name to the SQL expression for its cleaned value.
CleanFn = Callable[[str], str]

STATEMENT_DATE_EXPR = "CASE WHEN regexp_full_match(s_2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND s_2 >= '0001' THEN TRY_CAST(s_2 AS DATE) END"

# Raw statements, with a zero-based load_seq assigned in file and line order.
RAW_ROWS = """(
    SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS load_seq, customer_ID AS customer_id, S_2 AS s_2,
           * EXCLUDE (file_name, line_id, customer_ID, S_2)
    FROM raw_statements
)"""


def finite(value: str) -> str:
    """Build an expression that casts the value to double, or returns null if it is NaN or infinite."""
    return f"(CASE WHEN isfinite({value}) THEN {value}::DOUBLE END)"


def denoised(value: str) -> str:
    """Build an expression that rounds the value to two decimals in single precision and returns a double."""
    scaled = f"TRY_CAST({finite(value)} * 100 AS FLOAT)::DOUBLE"
    return f"(round_even({scaled}, 0) / 100)::FLOAT::DOUBLE"


def halved(value: str) -> str:
    """Build an expression that rounds the denoised value to half precision (float16) and returns a double."""
    step = "pow(2, greatest(floor(log2(greatest(abs(v), 1e-30))), -14) - 10)"
    return f"[CASE WHEN abs(v) < 65520 THEN round_even(v / {step}, 0) * {step} END FOR v IN [{denoised(value)}]][1]"


def valid(table: str) -> str:
    """Build a subquery of valid statements with the per-customer row number ``place`` and statement count ``n``."""
    return f"""(
        SELECT *,
               row_number() OVER (PARTITION BY customer_id ORDER BY s_2, load_seq) AS place,
               count(*) OVER (PARTITION BY customer_id) AS n
        FROM (SELECT * REPLACE ({STATEMENT_DATE_EXPR} AS s_2) FROM {table})
        WHERE customer_id IS NOT NULL AND s_2 IS NOT NULL
    )"""


def long_form_sql(
    relation: str, attributes: Sequence[str], clean_fn: CleanFn = finite
) -> str:
    """Build a subquery with one row per statement and ``attribute``, with its ``raw`` value and cleaned value ``x``."""
    quoted_names = ", ".join(f"'{name}'" for name in attributes)
    return f"""(
        SELECT *, {clean_fn("raw")} AS x
        FROM (SELECT *, unnest([{quoted_names}]) AS attribute, unnest([{", ".join(attributes)}]) AS raw FROM {relation})
    )"""


def unpivot_attributes_sql(
    relation: str, key_cols: str, exclude_cols: Sequence[str] = ()
) -> str:
    """Build a subquery that unpivots the non-key columns into a lowercase ``attribute`` name and its ``raw`` value."""
    return f"""(
        SELECT * REPLACE (lower(attribute) AS attribute)
        FROM (SELECT {key_cols}, COLUMNS(* EXCLUDE ({", ".join([key_cols, *exclude_cols])}))::DOUBLE FROM {relation})
        UNPIVOT INCLUDE NULLS (raw FOR attribute IN (COLUMNS(* EXCLUDE ({key_cols}))))
    )"""


def attribute_sum_sql(attributes: Sequence[str], clean_fn: CleanFn = finite) -> str:
    """Build an expression for the row-wise sum of the attributes, treating missing values as zero."""
    return (
        "(" + " + ".join(f"coalesce({clean_fn(name)}, 0)" for name in attributes) + ")"
    )


def payment_gaps_sql(clean_fn: CleanFn = finite) -> str:
    """Build the select expressions for ``p_minus_s`` and ``p_minus_b``."""
    payment_sum, spend_sum, balance_sum = (
        attribute_sum_sql(family, clean_fn)
        for family in (SPEC.payment, SPEC.spend, SPEC.balance)
    )
    return f"{payment_sum} - {spend_sum} AS p_minus_s, {payment_sum} - {balance_sum} AS p_minus_b"


def after_pay_sql(clean_fn: CleanFn = finite) -> str:
    """Build the select expressions for the fourteen after-pay (amount minus payment) columns."""
    return ", ".join(
        f"{clean_fn(amount)} - {clean_fn(payment)} AS {amount}_minus_{payment}"
        for amount in SPEC.after_pay_amounts
        for payment in SPEC.after_pay_payments
    )


def stddev_sql(value: str, over_clause: str = "") -> str:
    """Build a sample standard deviation expression that is exactly zero when all values are equal."""
    return f"stddev_samp({value}) {over_clause} * (min({value}) {over_clause} < max({value}) {over_clause})::INT"
