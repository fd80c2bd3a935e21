"""Word-level language identification with a linear-chain conditional random field (CRF).

Corpora are labelled per document rather than per word, so the CRF is trained on synthetic code-switched text spliced
from runs of words in the labelled documents. This also lets it learn how often a text switches language. Training uses
iterative parameter mixing (McDonald, Hall and Mann, 2010): each shard of the sample runs AdaGrad with forward-backward
gradients, and Spark averages the parameter updates after every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from riskpanel.llm.chain import LinearChainPosterior
from riskpanel.llm.documents import DOC_ID, TEXT, doc_id, sanitized_text
from riskpanel.llm.staging import scratch_tables
from riskpanel.llm.word_features import (
    FEATURE_BITS,
    SparseFeatures,
    NormalizedWords,
    Lexicon,
    extract_form_features,
)
from riskpanel.llm.words import (
    to_list_array,
    to_contiguous_array,
    find_runs,
    expand_ranges,
    iter_text_slices,
)
from riskpanel.operators.bounded import collect_at_most

LANG = "lang"
UNDETERMINED = "und"
# The model takes 1 MB per language and is sent to every executor.
MAX_LANGUAGES = 256

_SPANS_TYPE = f"array<struct<start: long, end: long, {LANG}: string>>"
_DOCUMENTS_PER_SHARD = 250
_MIN_LEXICON_DOCUMENTS = 3
_WORDS_PER_STEP = 2000
_MIN_STEPS = 20
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """CRF model. ``parameters`` has one row per language: feature weights, then transition scores to each language."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    parameters: np.ndarray

    def posterior(
        self, features: SparseFeatures, form_ids: np.ndarray, is_first: np.ndarray
    ) -> LinearChainPosterior:
        """Compute the posterior for word sequences, given their form ids and :func:`extract_form_features` output."""
        form_idx, feature_idx = features
        scores = np.stack(
            [
                np.bincount(form_idx, weights.take(feature_idx))
                for weights in self.parameters
            ]
        )
        transitions = self.parameters[:, 1 << FEATURE_BITS :].astype(np.float64)
        return LinearChainPosterior(
            scores.take(form_ids, axis=1), transitions, is_first
        )


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = 500,
    lexicon_size: int = 5000,
    mean_run_length: int = 40,
    epochs: int = 2,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``documents_per_language`` whole documents per language by hash.

    Each language's lexicon contains the ``lexicon_size`` word forms with the highest document frequency in its sample.
    The synthetic training text switches source every ``mean_run_length`` words on average. Rows with a null language or
    no letters are dropped; if no rows remain, the model has no languages.
    """
    with scratch_tables(docs.sparkSession, "language-model") as store:
        sample = store(_sample_per_language(docs, documents_per_language, seed))
        doc_counts = dict(sample.groupBy(LANG).count().collect())
        languages = tuple(sorted(doc_counts))
        initial_parameters = np.zeros(
            (len(languages), (1 << FEATURE_BITS) + len(languages)), np.float32
        )
        model = LanguageModel(
            languages,
            _build_lexicon(sample, languages, lexicon_size),
            initial_parameters,
        )
        num_shards = ceil(sum(doc_counts.values()) / _DOCUMENTS_PER_SHARD)
        for epoch in range(epochs if languages else 0):
            model = _train_epoch(
                model,
                sample,
                min(num_shards, max(doc_counts.values())),
                mean_run_length,
                (seed, epoch),
            )
        return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and the monolingual word ``spans`` for each row of ``docs``.

    The prediction is the language with the highest expected word count, with ties broken alphabetically, and the score
    is its expected share of the words. Spans are zero-based, end-exclusive word offsets; words with no letters are
    excluded from the CRF sequence.

    Predictions use only the text, without truncation. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model has no languages. Duplicate rows and null ids need no special handling, and empty
    input returns no rows.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_predict_batch(batch, model) for batch in iter_text_slices(batches))

    schema = f"{DOC_ID} long, lang_pred string, score double, spans {_SPANS_TYPE}"
    return docs.select(doc_id(), sanitized_text()).mapInArrow(predict_partition, schema)


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    words = NormalizedWords(batch[TEXT])
    language_codes = pa.array([UNDETERMINED, *model.languages])
    marginals = np.zeros((len(language_codes), len(words.owner)))
    if model.languages and len(words.owner):
        is_first = np.diff(words.owner, prepend=-1) > 0
        marginals[1:] = model.posterior(
            extract_form_features(words.forms, model.lexicon), words.form_no, is_first
        ).marginals

    expected_counts = np.stack(
        [np.bincount(words.owner, row, len(batch)) for row in marginals]
    )
    labels = marginals.argmax(axis=0)
    starts, stops = find_runs(labels, words.owner)
    fields = [
        words.place[starts],
        words.place[stops - 1] + 1,
        language_codes.take(labels[starts]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", LANG])
    return pa.record_batch(
        {
            DOC_ID: batch[DOC_ID],
            "lang_pred": language_codes.take(expected_counts.argmax(axis=0)),
            "score": expected_counts.max(axis=0)
            / np.maximum(expected_counts.sum(axis=0), 1),
            "spans": to_list_array(
                spans, np.bincount(words.owner[starts], minlength=len(batch))
            ),
        }
    )


def _sample_per_language(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample each language's documents with the smallest hashes, ranked in ``draw``. Prefiltering limits the shuffle."""
    labelled = docs.select(col(LANG).cast("string"), doc_id(), sanitized_text()).dropna(
        subset=LANG
    )
    valid_docs = labelled.filter(col(TEXT).rlike(r"\p{L}"))
    counts = collect_at_most(
        valid_docs.groupBy(LANG).count(), MAX_LANGUAGES, "languages"
    )
    sample_rate = coalesce(
        *(
            when(col(LANG) == language, (2 * sample_size + 20) / count)
            for language, count in counts
        ),
        lit(0.0),
    )
    uniform_hash = pmod(xxhash64(lit(seed), DOC_ID, TEXT), lit(1 << 53)) / (1 << 53)
    rank = row_number().over(Window.partitionBy(LANG).orderBy(uniform_hash))
    return (
        valid_docs.filter(uniform_hash < sample_rate)
        .select(LANG, TEXT, rank.alias("draw"))
        .filter(col("draw") <= sample_size)
    )


def _build_lexicon(
    sample: DataFrame, languages: tuple[str, ...], lexicon_size: int
) -> Lexicon:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = NormalizedWords(batch[TEXT])
            occurrences = pa.table(
                {
                    LANG: batch[LANG].take(words.owner),
                    "form": words.form_no,
                    "owner": words.owner,
                }
            )
            doc_freqs = occurrences.group_by(
                [LANG, "form"], use_threads=False
            ).aggregate([("owner", "count_distinct")])
            columns = [
                doc_freqs[LANG],
                words.forms.take(doc_freqs["form"]),
                doc_freqs["owner_count_distinct"],
            ]
            yield from pa.table(columns, [LANG, "form", "documents"]).to_batches()

    partial_counts = sample.mapInArrow(
        count_document_frequencies, f"{LANG} string, form string, documents long"
    )
    counts = partial_counts.groupBy(LANG, "form").agg(
        F.sum("documents").alias("documents")
    )
    rank = row_number().over(
        Window.partitionBy(LANG).orderBy(desc("documents"), "form")
    )
    ranked = counts.filter(col("documents") >= _MIN_LEXICON_DOCUMENTS).withColumn(
        "place", rank
    )
    entries = ranked.filter(col("place") <= lexicon_size).toArrow()

    forms = to_contiguous_array(entries["form"]).dictionary_encode()
    membership = np.zeros((len(forms.dictionary), len(languages)), bool)
    membership[
        forms.indices.to_numpy(), _encode_language_labels(entries[LANG], languages)
    ] = True
    return Lexicon(forms.dictionary, membership)


def _train_epoch(
    model: LanguageModel,
    sample: DataFrame,
    num_shards: int,
    mean_run_length: int,
    seed: tuple[int, int],
) -> LanguageModel:
    """Run one epoch, sharding each language's documents round-robin so that shards see as many languages as possible."""

    def compute_shard_update(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), (LANG, "ascending")])
        rng = np.random.default_rng([*seed, rows["shard"][0].as_py()])
        delta = (
            _train_shard(model, rows, mean_run_length, rng) - model.parameters
        ).ravel()
        param_indices = np.flatnonzero(delta)
        return pa.table({"slot": param_indices, "change": delta[param_indices]})

    sharded = sample.withColumn("shard", col("draw") % num_shards).repartition(
        num_shards, "shard"
    )
    updates = sharded.groupBy("shard").applyInArrow(
        compute_shard_update, "slot long, change float"
    )
    mean_update = (
        updates.groupBy("slot")
        .agg((F.sum("change") / num_shards).alias("change"))
        .toArrow()
    )
    parameters = model.parameters.copy()
    parameters.flat[mean_update["slot"].to_numpy()] += mean_update["change"].to_numpy()
    return replace(model, parameters=parameters)


def _train_shard(
    model: LanguageModel, rows: pa.Table, mean_run_length: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the parameters after one AdaGrad pass over the shard, or several passes if it has very few words."""
    model = replace(model, parameters=model.parameters.copy())
    grad_sq_sum = np.zeros_like(model.parameters)
    words = NormalizedWords(rows[TEXT])
    labels = _encode_language_labels(rows[LANG], model.languages)[words.owner]
    steps_per_pass = ceil(len(labels) / _WORDS_PER_STEP)
    for _ in range(ceil(_MIN_STEPS / steps_per_pass) if steps_per_pass else 0):
        starts, stops = find_runs(
            np.cumsum(rng.random(len(labels)) < 1 / mean_run_length), words.owner
        )
        order = rng.permutation(len(starts))
        for batch_indices in np.array_split(
            expand_ranges(starts[order], (stops - starts)[order]), steps_per_pass
        ):
            unique_forms, form_ids = np.unique(
                words.form_no[batch_indices], return_inverse=True
            )
            param_indices, gradient = log_likelihood_gradient(
                model, words.forms.take(unique_forms), form_ids, labels[batch_indices]
            )
            grad_sq_sum[:, param_indices] += gradient**2
            model.parameters[:, param_indices] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, param_indices] + 1)
            )
    return model.parameters


def log_likelihood_gradient(
    model: LanguageModel, forms: pa.Array, form_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active parameter columns for one labelled sequence, and its log-likelihood gradient for them."""
    num_languages = len(model.languages)
    form_idx, feature_idx = extract_form_features(forms, model.lexicon)
    posterior = model.posterior(
        (form_idx, feature_idx), form_ids, np.arange(len(labels)) == 0
    )
    one_hot = np.eye(num_languages)[:, labels]
    active_features, inverse_idx = np.unique(feature_idx, return_inverse=True)
    residuals = (
        np.bincount(form_ids, row)[form_idx] for row in one_hot - posterior.marginals
    )
    feature_grad = np.stack([np.bincount(inverse_idx, row) for row in residuals])
    transition_grad = (
        one_hot[:, :-1] @ one_hot[:, 1:].T - posterior.expected_transitions()
    )
    return np.append(
        active_features, (1 << FEATURE_BITS) + np.arange(num_languages)
    ), np.hstack([feature_grad, transition_grad])


def _encode_language_labels(
    language_codes: pa.ChunkedArray, languages: tuple[str, ...]
) -> np.ndarray:
    return pc.index_in(
        language_codes, pa.array(languages, language_codes.type)
    ).to_numpy()
