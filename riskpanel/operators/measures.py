"""Aggregate measures of a single attribute over a customer's history.

Each measure is a SQL aggregate over ``$value``, a double that is null when missing. Ordered measures also use the
statement's position in the history. Spark computes each aggregate only once, even if several measures reference it.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import Template

from riskpanel.functions.numbers import safe_divide
from riskpanel.spec import STATEMENT_COUNT

POSITION = "history_position"


@dataclass(frozen=True)
class Measure:
    """A named SQL aggregate. ``ordered`` indicates that it requires numbered statements."""

    name: str
    sql: str
    ordered: bool = False

    def of(self, column: str) -> str:
        """Return the aggregate SQL for the given column."""
        return Template(self.sql).substitute(value=column)

    def over(self, column: str) -> str:
        """Return the aggregate SQL for the given column, aliased to the measure's name."""
        return f"{self.of(column)} AS `{self.name}`"


def _value_at(position: str) -> str:
    return f"max(IF({POSITION} = {position}, $value, NULL))"


COUNT = Measure("count", "count($value)")
SUM = Measure("sum", "coalesce(sum($value), 0D)")
MIN = Measure("min", "min($value)")
MAX = Measure("max", "max($value)")

# Requires a four-phase aggregation; intended for categorical codes only.
COUNT_DISTINCT = Measure("nunique", "count(DISTINCT $value)")

# Merging partial aggregates introduces floating-point error, which must not make a constant series appear to vary.
_IS_CONSTANT = f"{MIN.sql} = {MAX.sql}"
MEAN = Measure("mean", f"IF({_IS_CONSTANT}, {MIN.sql}, avg($value))")
STD = Measure("std", f"stddev_samp($value) * IF({_IS_CONSTANT}, 0D, 1D)")

MIN_DIV_MAX = Measure("min_div_max", safe_divide(MIN.sql, MAX.sql))
MIN_MINUS_MAX = Measure("min_minus_max", f"{MIN.sql} - {MAX.sql}")

# The value on the latest statement, even if it is null.
LATEST = Measure("latest", _value_at(STATEMENT_COUNT), ordered=True)

# The position just past the midpoint of a history of at least three statements: the 3rd of 3 or 4, the 8th of 13.
MIDDLE_POSITION = f"greatest(shiftright({STATEMENT_COUNT} + 3, 1), 3)"
MIDDLE = Measure("mid", _value_at(MIDDLE_POSITION), ordered=True)

# The first and last non-null values.
FIRST = Measure(
    "first", f"min_by($value, IF($value IS NULL, NULL, {POSITION}))", ordered=True
)
LAST = Measure(
    "last", f"max_by($value, IF($value IS NULL, NULL, {POSITION}))", ordered=True
)


def _subtract_measures(name: str, left: Measure, right: Measure) -> Measure:
    return Measure(name, f"{left.sql} - {right.sql}", left.ordered or right.ordered)


def _divide_measures(name: str, left: Measure, right: Measure) -> Measure:
    return Measure(
        name, safe_divide(left.sql, right.sql), left.ordered or right.ordered
    )


def lag_difference(lag: int) -> Measure:
    """Return a measure of the latest value minus the value ``lag`` statements earlier; null if either is null."""
    lagged_value = _value_at(f"{STATEMENT_COUNT} - {lag}")
    return Measure(f"diff{lag}", f"{LATEST.sql} - {lagged_value}", ordered=True)


SUMMARY_MEASURES = (MEAN, MIN, MAX, STD)
RANGE_MEASURES = (MIN_DIV_MAX, MIN_MINUS_MAX)
FIRST_LAST_MEASURES = (
    FIRST,
    LAST,
    _subtract_measures("last_lag_sub", LAST, FIRST),
    _divide_measures("last_lag_div", LAST, FIRST),
)
LATEST_VS_MEAN_MEASURES = (
    _subtract_measures("minus_mean", LATEST, MEAN),
    _divide_measures("div_mean", LATEST, MEAN),
)
EXTREMES_VS_LATEST_MEASURES = (
    _subtract_measures("min_lag_sub", MIN, LATEST),
    _divide_measures("min_lag_div", MIN, LATEST),
    _subtract_measures("max_lag_sub", MAX, LATEST),
    _divide_measures("max_lag_div", MAX, LATEST),
)

# All measures that the standard feature table computes for numeric attributes.
NUMERIC_MEASURES = (
    *SUMMARY_MEASURES,
    FIRST,
    lag_difference(1),
    lag_difference(2),
    MIDDLE,
    *EXTREMES_VS_LATEST_MEASURES,
    *LATEST_VS_MEAN_MEASURES,
    *RANGE_MEASURES,
)
