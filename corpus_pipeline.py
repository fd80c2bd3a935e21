"""Corpus pipeline from raw documents to token ids: quality filtering, exact and near dedup, mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last return a subset of the
input rows with the same schema. Filters are computed on narrow tables and joined back on ``doc_id``, so rows with a
null id are dropped, and rows that share an id are all kept if any of them passes. Deduplication keeps one row per
(id, text) pair. Empty input produces empty output. Other edge cases are defined by the individual operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.llm import settings
from riskpanel.llm.documents import filter_by_ids, deduplicate_documents
from riskpanel.llm.exact_dedup import find_exact_duplicates
from riskpanel.llm.jaccard_join import find_near_duplicate_groups
from riskpanel.llm.staging import scratch_tables, materialize
from riskpanel.llm.tokenization import encode_documents
from riskpanel.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``."""
    return filter_by_ids(
        docs, settings.score_quality_by_source(docs, sf_dir).filter("kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return deduplicate_documents(
        filter_by_ids(docs, find_exact_duplicates(docs).filter("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return deduplicate_documents(
        filter_by_ids(
            docs, find_near_duplicate_groups(docs).filter("doc_id = component_id")
        )
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count to match the target source, language and topic proportions."""
    return filter_by_ids(docs, settings.sample_default_mixture(docs).filter("kept"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and decode them to verify the round trip."""
    return encode_documents(docs, settings.load_default_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", draw_mixture),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as materializer:
        for _, stage in filter_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
