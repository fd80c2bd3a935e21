"""Strict parsing of the ``id,score`` lines in external prediction files.

Spark's CSV reader is too permissive for input validation: it parses ``NaN``, ``Inf`` and ``1d`` as numbers and
silently repairs unescaped quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# Possessive quantifiers prevent backtracking, so matching takes linear time on lines of any length.
_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_SCORE_LINE_PATTERN = (
    rf'\A((?>{_QUOTED_FIELD_PATTERN}(?=,)|[^,]*+)),("?)({_NUMBER_PATTERN})\2\z'
)


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return."""
    return regexp_replace(line, r"\r\z", "")


def extract_id_field(line: Column) -> Column:
    """Extract the raw id field, including any quotes. Returns an empty string for a malformed line."""
    return regexp_extract(line, _SCORE_LINE_PATTERN, 1)


def extract_score_field(line: Column) -> Column:
    """Extract the score field as a double. Returns null for a malformed line."""
    return regexp_extract(line, _SCORE_LINE_PATTERN, 3).try_cast("double")


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes. Fields that are not fully quoted are left unchanged."""
    content = field.substr(lit(2), length(field) - 2)
    return when(
        field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"),
        replace(content, lit('""'), lit('"')),
    ).otherwise(field)
