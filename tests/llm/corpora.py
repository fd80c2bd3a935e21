"""Small synthetic test corpora and the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\x0b\x0c", "one", "One  ", "a b c d", "12 34 !?"),
    *(
        "no\u00a0break\u2003space\x1c\x85here",
        "😀 é 漢字 İß",
        "nul\0inside",
        " leading and trailing \n",
    ),
]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block cell component count digest draw host kept key keep_id length node path place probability quality row run "
    "score site size spans tokens topic weight words _salt"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion".split(),
    "de": "en ch sch ung keit ö ü tz pf ge ver lich".split(),
    "fr": "eau é è ou oi aux ment ç ier elle que ai".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of a language."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with extra string columns and the conflicting columns. IDs default to row indices."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
