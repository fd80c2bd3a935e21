"""Score document quality with a hierarchical empirical Bayes model.

A logistic regression converts a document's text signals into a log likelihood ratio. This is combined with a prior
from the document's site: the fraction of good documents under its path, shrunk towards the host mean, which is in turn
shrunk towards the corpus mean. The shrinkage strength at each level is estimated from the between-group variance, so a
site with a handful of documents has little influence on its prior while a site with thousands has much more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskpanel.llm.documents import DOC_ID, TEXT, doc_id, sanitized_text
from riskpanel.llm.staging import scratch_tables, materialize
from riskpanel.llm.text_signals import SIGNALS, text_signals
from riskpanel.llm.words import iter_text_slices
from riskpanel.operators.skew import lookup_join

# Prior strength as a pseudo-count of documents. The upper bound applies when groups differ only by sampling noise.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)
_EXAMPLES_PER_TASK = 500_000


@dataclass(frozen=True)
class DocumentClassifier:
    """Coefficients for :func:`_feature_terms`, the intercept, and the log odds of a good document in the training set."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    def log_odds(self) -> Column:
        """Return the log odds that a document is good based on its text signals alone, ignoring its site."""
        return sum(
            (weight * term for weight, term in zip(self.weights, _feature_terms())),
            lit(self.intercept),
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``quality`` and ``kept`` for each row.

    ``labels`` holds ``doc_id`` and ``quality`` (1 for good, 0 for bad) for a subset of ``docs``. ``host`` and ``path``
    identify a document's site; null is treated as a regular value. ``text_score`` is the classifier's probability,
    ``quality`` is the posterior, and a document is kept when ``quality >= threshold``. Labels are used only for
    training, so labelled and unlabelled documents are scored the same way.

    A text that is null or has no words gets quality 0 and does not contribute to the site priors. Duplicate rows are
    counted separately, and rows with a null id are scored but never matched to a label. Empty input returns no rows.
    """
    features = materialize(measure(docs, host, path), "text-signals")
    classifier = fit_classifier(features, labels)
    log_odds = when(col("n_words") > 0, classifier.log_odds())
    scored = features.select(
        DOC_ID,
        "site",
        log_odds.alias("log_odds"),
        _sigmoid(log_odds).alias("text_score"),
    )

    prior = greatest(least("path_prior", lit(1 - 1e-9)), lit(1e-9))
    posterior = _sigmoid(
        col("log_odds") - classifier.base_log_odds + F.log(prior / (1 - prior))
    )
    with_quality = (
        with_site_priors(scored)
        .withColumn("quality", posterior)
        .drop("site", "log_odds")
    )
    return with_quality.fillna(0.0, ["text_score", "quality"]).withColumn(
        "kept", col("quality") >= threshold
    )


def measure(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    """Return ``doc_id``, ``site`` (host and path), ``n_words`` and the signals of the full text for each row."""

    def compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            n_words, values = text_signals(batch[TEXT])
            columns = [
                batch[DOC_ID],
                batch["site"],
                n_words,
                *values.astype(np.float32).T,
            ]
            yield pa.record_batch(columns, [DOC_ID, "site", "n_words", *SIGNALS])

    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    signal_fields = ", ".join(f"{name} float" for name in SIGNALS)
    schema = f"{DOC_ID} long, site struct<host: string, path: string>, n_words long, {signal_fields}"
    return docs.select(doc_id(), site.alias("site"), sanitized_text()).mapInArrow(
        compute_signals, schema
    )


def fit_classifier(
    features: DataFrame, labels: DataFrame, l2_penalty: float = 1.0
) -> DocumentClassifier:
    """Fit a logistic regression on documents with words and a 0/1 label; ``l2_penalty`` is relative to the summed loss.

    If either class is missing, return an intercept-only model, which presumes documents are good unless the training
    set is non-empty and all bad.
    """
    valid_labels = (
        labels.select(doc_id(), col("quality").cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    with scratch_tables(features.sparkSession, "quality-examples") as store:
        examples = store(
            features.filter("n_words > 0")
            .join(valid_labels, DOC_ID)
            .select(DOC_ID, "label", *SIGNALS)
        )
        n_good, n_bad = examples.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        if not (n_good and n_bad):
            fallback_log_odds = log((n_good + 1.5) / (n_bad + 1))
            return DocumentClassifier((), fallback_log_odds, fallback_log_odds)
        coalesced = examples.coalesce(ceil((n_good + n_bad) / _EXAMPLES_PER_TASK))
        train_df = coalesced.select(
            "label", array_to_vector(array(*_feature_terms())).alias("features")
        )
        model = LogisticRegression(
            regParam=l2_penalty / (n_good + n_bad), tol=1e-5
        ).fit(train_df)
    return DocumentClassifier(
        tuple(model.coefficients.toArray().tolist()),
        model.intercept,
        log(n_good / n_bad),
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, the leave-one-out posterior means of ``text_score`` for the ``site``.

    Excluding the document itself avoids double-counting its evidence.
    """
    with scratch_tables(scored.sparkSession, "site-totals") as store:
        score = coalesce("text_score", lit(0.0))
        totals = scored.groupBy("site").agg(
            count("text_score").alias("path_n"), F.sum(score).alias("path_good")
        )
        paths = store(totals.withColumn("host", struct("site.host")))
        hosts = store(
            paths.groupBy("host").agg(
                F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
            )
        )
        global_mean = (
            hosts.agg((F.sum("host_good") + 0.5) / (F.sum("host_n") + 1)).first()[0]
            or 0.5
        )
        host_strength = _estimate_prior_strength(hosts, "host", lit(global_mean))
        sites = materialize(
            lookup_join(paths, hosts, ["host"], "site").drop("host"), "sites"
        )
    path_strength = _estimate_prior_strength(
        sites, "path", _posterior_mean("host", lit(global_mean), host_strength)
    )

    doc_score = col("text_score")
    joined = lookup_join(scored, sites, ["site"], DOC_ID)
    with_host_prior = joined.withColumn(
        "host_prior",
        _posterior_mean("host", lit(global_mean), host_strength, doc_score),
    )
    path_prior = _posterior_mean("path", col("host_prior"), path_strength, doc_score)
    return with_host_prior.select(
        *scored.columns, "host_prior", path_prior.alias("path_prior")
    )


def _posterior_mean(
    level: str,
    prior_mean: Column,
    strength: float,
    excluded_score: Column | None = None,
) -> Column:
    """Return the beta posterior mean for a prior with mean ``prior_mean`` and a pseudo-count of ``strength``."""
    n_good = col(f"{level}_good")
    n_docs = col(f"{level}_n")
    if excluded_score is not None:
        n_good = n_good - coalesce(excluded_score, lit(0.0))
        n_docs = n_docs - excluded_score.isNotNull().cast("long")
    return (n_good + strength * prior_mean) / (n_docs + strength)


def _estimate_prior_strength(
    groups: DataFrame, level: str, prior_mean: Column
) -> float:
    """Estimate the beta-binomial prior strength by the method of moments: intraclass correlation = 1 / (strength + 1)."""
    n_good = col(f"{level}_good")
    n_docs = col(f"{level}_n")
    variance = prior_mean * (1 - prior_mean)
    excess_variance = F.sum((n_good - n_docs * prior_mean) ** 2 / n_docs - variance)
    correlation = (
        groups.filter(n_docs > 1)
        .agg(try_divide(excess_variance, F.sum((n_docs - 1) * variance)))
        .first()[0]
    )
    lower, upper = _PRIOR_STRENGTH_BOUNDS
    return (
        min(upper, max(lower, 1 / correlation - 1))
        if correlation and correlation > 0
        else upper
    )


def _feature_terms() -> list[Column]:
    """Return each signal and its square root, which lets the classifier fit nonlinear effects."""
    return [term for name in SIGNALS for term in (col(name).cast("double"), sqrt(name))]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
