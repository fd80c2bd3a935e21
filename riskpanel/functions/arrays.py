"""Array literals for embedding lookup lists in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM as one JSON string (``lit`` sends one element per call)."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
