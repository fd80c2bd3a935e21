"""Default operator configuration shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskpanel.llm.mixing import MarginalTarget, sample_mixture
from riskpanel.llm.quality import score_quality
from riskpanel.llm.tokenization import load_vocabulary
from riskpanel.llm.topics import assign_topics
from riskpanel.llm.unigram import Vocabulary
from riskpanel.llm.url_filter import ALLOW, BLOCK
from riskpanel.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"

# Upweight rare topics slightly and rare languages more. Sources get equal weight and come last to take precedence.
MIXTURE_TARGETS = (
    MarginalTarget("topic", exponent=0.95),
    MarginalTarget("lang", exponent=0.8),
    MarginalTarget("source", exponent=0.0),
)
MIXTURE_FRACTION = 0.5

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary of the default SentencePiece model."""
    return load_vocabulary(get_vocabulary_path(tokenizer_dir))


def score_quality_by_source(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score the quality of documents that have no URL, using ``source`` as the host and ``lang`` as the path."""
    return score_quality(
        docs,
        read_table(docs.sparkSession, data_dir, "labels"),
        col("source"),
        col("lang"),
    )


def sample_default_mixture(docs: DataFrame) -> DataFrame:
    """Sample half of the corpus by word count, balanced by topic, language and source."""
    return sample_mixture(
        assign_topics(docs, ["source", "lang"]), MIXTURE_TARGETS, MIXTURE_FRACTION
    )
