"""Queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, size, transform

from riskpanel.llm import settings
from riskpanel.llm.documents import DOC_ID, TEXT
from riskpanel.llm.embedding_dedup import near_duplicate_vectors
from riskpanel.llm.exact_dedup import find_exact_duplicates, sha256
from riskpanel.llm.jaccard_join import find_near_duplicate_groups
from riskpanel.llm.language_id import fit_language_model, identify_languages
from riskpanel.llm.personal_data import detect_pii
from riskpanel.llm.recognizers import HIGH_CONFIDENCE_RECOGNIZERS
from riskpanel.llm.substring_dedup import remove_repeated_passages
from riskpanel.llm.tokenization import encode_documents
from riskpanel.llm.url_filter import apply_url_rules, create_rules_df
from riskpanel.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode_documents(
        _documents(spark, data_dir), settings.load_default_vocabulary()
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII spans, plus all detected spans."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(_documents(spark, data_dir)).select(
        DOC_ID,
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha256(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document covered by a duplicated 35-gram, and a digest of the rest."""
    cleaned = remove_repeated_passages(_documents(spark, data_dir))
    return cleaned.select(
        DOC_ID, "n_words", "n_removed", sha256(col(TEXT)).alias("kept_sha256")
    )


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is in the balanced 50% sample."""
    return settings.sample_default_mixture(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents; the rest are marked ``held_out``."""
    docs = _documents(spark, data_dir)
    held_out = crc32(col(DOC_ID).cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    n_spans = size("spans").cast("long").alias("n_spans")
    return predictions.select(
        DOC_ID, held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good, given its text and source, and whether it is kept."""
    return settings.score_quality_by_source(_documents(spark, data_dir), data_dir)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking pairs with 5-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching URL rule for each page and whether the page is allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, settings.URL_RULES)
    )


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component, linking same-label pairs with cosine >= 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
