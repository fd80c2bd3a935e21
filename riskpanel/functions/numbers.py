"""SQL expression builders for numeric cleaning, rounding and division.

These helpers take and return SQL strings. They are applied to as many as 1,400 columns in one projection, which Spark
parses in milliseconds, whereas building the same expressions from ``Column`` objects takes seconds.
"""

from __future__ import annotations

from collections.abc import Iterable

MISSING_SENTINEL = -1

# IEEE 754 half precision: fraction bits, minimum normal exponent, and the smallest magnitude that rounds to infinity.
_HALF_FRACTION_BITS = 10
_HALF_MIN_EXPONENT = -14
_HALF_OVERFLOW_THRESHOLD = 65520
_DOUBLE_FRACTION_BITS = 52


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def array_of(columns: Iterable[str]) -> str:
    """Build an array expression from the given column names."""
    return f"array({', '.join(map(quoted, columns))})"


def is_finite(value: str) -> str:
    """Check whether the value is finite. NaN yields false, as Spark orders it above infinity; null yields null."""
    return f"abs(double({value})) < double('inf')"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def widened(value: str) -> str:
    """Cast the value to double."""
    return f"double({value})"


def finite_double(value: str) -> str:
    """Cast the value to double, replacing NaN and infinite values with null."""
    return widened(finite(value))


def denoised(value: str) -> str:
    """Round half to even at two decimals in single precision, returning null if the result is not finite.

    ``round`` and ``bround`` operate on a float's decimal representation and differ from this on about 2% of values.
    """
    scaled = f"float({value}) * 100F"
    return f"IF({is_finite(scaled)}, {_round_two_decimals(value)}, NULL)"


def denoised_double(value: str) -> str:
    """Denoise the value and cast it to double."""
    return widened(denoised(value))


def half_precision(value: str) -> str:
    """Round a float32 to the nearest float16 (ties to even), stored as float32. Returns null on overflow.

    Adding and then subtracting a double whose ULP equals one float16 ULP rounds the value without using logarithms.
    """
    abs_value = f"abs({value})"
    shift = f"greatest({abs_value}, {2.0**_HALF_MIN_EXPONENT}D) * {2 ** (_DOUBLE_FRACTION_BITS - _HALF_FRACTION_BITS)}D"
    return f"IF({abs_value} < {_HALF_OVERFLOW_THRESHOLD}, float(signum({value}) * ({abs_value} + {shift} - {shift})), NULL)"


def denoised_half(value: str) -> str:
    """Denoise the value, round it to half precision and cast it to double."""
    return widened(half_precision(_round_two_decimals(value)))


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def row_sum(values: Iterable[str]) -> str:
    """Sum the values row-wise, treating nulls as zero."""
    return (
        "(" + (" + ".join(f"coalesce({value}, 0D)" for value in values) or "0D") + ")"
    )


def imputed(value: str, target_type: str) -> str:
    """Replace null, NaN and infinite values with ``MISSING_SENTINEL`` and downcast to ``target_type``."""
    return f"CAST(IF({is_finite(value)}, {value}, {MISSING_SENTINEL}) AS {target_type})"


def _round_two_decimals(value: str) -> str:
    return f"float(rint(float({value}) * 100F) / 100D)"
