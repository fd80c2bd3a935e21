"""Token counts and keyword-based topic labels for corpora without a topic column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    col,
    element_at,
    lit,
    lower,
    size,
    split,
    struct,
)

from riskpanel.llm.documents import WHITESPACE, doc_id, sanitized_text

DEFAULT_TOPIC = "general"

# Lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "business": (
        "market",
        "price",
        "customer",
        "revenue",
        "invoice",
        "bank",
        "preis",
        "marché",
        "precio",
    ),
    "health": (
        "patient",
        "doctor",
        "disease",
        "therapy",
        "symptom",
        "arzt",
        "maladie",
        "salud",
    ),
    "law": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "court",
        "contract",
        "gesetz",
        "droit",
        "derecho",
    ),
    "science": (
        "research",
        "experiment",
        "theory",
        "equation",
        "hypothesis",
        "forschung",
        "recherche",
        "ciencia",
    ),
    "technology": (
        "software",
        "server",
        "database",
        "password",
        "token",
        "compiler",
        "logiciel",
        "servidor",
    ),
}


def assign_topics(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = (),
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``passthrough_cols``, the word count as ``tokens``, and a ``topic`` for each row.

    The topic with the most distinct keyword matches in the full text is assigned. Ties go to the first topic listed,
    and documents with no matches get ``general``. Null or empty text has no tokens.
    """
    words = array_remove(split(lower(sanitized_text()), f"[{WHITESPACE}]+"), "")
    all_keywords = lit([word for terms in keywords.values() for word in terms]).cast(
        "array<string>"
    )
    words_df = docs.select(
        struct(doc_id(), *passthrough_cols).alias("row"), words.alias("words")
    )
    matches_df = words_df.select(
        "row",
        size("words").alias("tokens"),
        array_intersect("words", all_keywords).alias("found"),
    )

    hits = array(
        lit(0),
        *(
            size(array_intersect("found", lit(list(terms))))
            for terms in keywords.values()
        ),
    )
    topic = element_at(
        lit([DEFAULT_TOPIC, *keywords]),
        array_position(hits, array_max(hits)).cast("int"),
    )
    return matches_df.select("row.*", col("tokens").cast("long"), topic.alias("topic"))
