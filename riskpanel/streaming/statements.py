"""Streaming jobs for incoming statements, covering all their attributes. Each job starts and returns its queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from riskpanel.functions.numbers import denoised, widened
from riskpanel.models.ensembles import MODEL_KIND, Ensembles
from riskpanel.operators import measures
from riskpanel.operators.features import (
    DEFAULT_FEATURE_FLAGS,
    FeatureSet,
    FeatureFlags,
    build_features,
)
from riskpanel.operators.latest import collect_recent_statements
from riskpanel.operators.layouts import CODES, NUMBERS, pack
from riskpanel.operators.matrix import feature_array_expr
from riskpanel.operators.measures import Measure
from riskpanel.operators.running import compute_running_statistics
from riskpanel.operators.statements import (
    after_pay_difference_exprs,
    clean_numeric_attributes,
    to_select_exprs,
    payment_gap_exprs,
    filter_rejected_statements,
    filter_valid_statements,
)
from riskpanel.operators.summaries import CALENDAR_FEATURES
from riskpanel.sources.keyed_table import KeyedTable
from riskpanel.sources.tables import write_table
from riskpanel.spec import (
    CARD_STATEMENTS,
    CUSTOMER,
    DATE,
    LOAD_SEQ,
    STATEMENT_COUNT,
    PanelSpec,
)
from riskpanel.streaming.inbox import StatementInbox
from riskpanel.streaming.runtime import StreamConfig
from riskpanel.workspace import checkpoint_dataframe

# Encode (date, load sequence) as a single numeric sort key. A struct would force a sort-based aggregation.
_HISTORY_ORDER = f"CAST(unix_date({DATE}) * {2**64}BD + {LOAD_SEQ} AS decimal(30, 0)) AS history_order"

# Latest date, statement count and latest value. Streams don't support row_number, so max_by uses the sort key above.
_PROGRESS = (
    Measure(DATE, f"max({DATE})"),
    Measure(STATEMENT_COUNT, "count(*)"),
    Measure(measures.LATEST.name, "max_by($value, history_order)"),
)


def take_in_statements(
    spark: SparkSession, setup: StreamConfig, spec: PanelSpec = CARD_STATEMENTS
) -> list[StreamingQuery]:
    """Ingest each statement exactly once, appending valid rows to ``statements`` and rejected rows to ``quarantine``.

    Valid rows are denoised and enriched with payment comparisons. File schemas are validated on every start. When the
    job runs with a trigger interval, the first returned query fails on a schema mismatch.
    """
    inbox = StatementInbox(spark, setup, spec)
    statements_df, spec = inbox.statements, inbox.spec
    comparison_exprs = payment_gap_exprs(spec, widened) | after_pay_difference_exprs(
        spec, widened
    )
    outputs = {
        "statements": clean_numeric_attributes(
            filter_valid_statements(statements_df), spec, denoised
        ).selectExpr("*", *to_select_exprs(comparison_exprs)),
        "quarantine": filter_rejected_statements(statements_df),
    }
    schema_check_writer = setup.writer(statements_df, "watch").foreachBatch(
        lambda batch_df, batch_id: inbox.check_new_files()
    )
    sink_queries = (
        setup.writer(df, name).start(f"{setup.output}/{name}", "parquet")
        for name, df in outputs.items()
    )
    return (
        [schema_check_writer.start(), *sink_queries]
        if setup.interval
        else list(sink_queries)
    )


def track_feature_table(
    spark: SparkSession,
    setup: StreamConfig,
    spec: PanelSpec = CARD_STATEMENTS,
    switches: FeatureFlags = DEFAULT_FEATURE_FLAGS,
) -> list[StreamingQuery]:
    """Incrementally maintain the feature table so that it matches a full rebuild from all valid statements.

    Rejected statements go to ``quarantine``. A late statement can change the middle-value and difference features, so
    the job also stores ``statements`` bucketed by customer and recomputes each micro-batch's customers from their full
    history. Every step of a micro-batch is idempotent.
    """
    inbox = StatementInbox(spark, setup, spec)
    feature_set = FeatureSet.full(inbox.spec, switches)
    feature_table = setup.table(spark, [CUSTOMER])
    history_table = KeyedTable(
        spark, f"{setup.output}/statements", [CUSTOMER, LOAD_SEQ], bucket_by=[CUSTOMER]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if feature_table.has_applied("batch", batch_id):
            return
        inbox.check_new_files()
        write_table(
            filter_rejected_statements(batch_df),
            f"{setup.output}/quarantine/batch={batch_id}",
        )
        history_table.upsert(filter_valid_statements(batch_df), "batch", batch_id)
        affected_history_df = checkpoint_dataframe(
            history_table.rows_for(filter_valid_statements(batch_df))
        )
        feature_table.upsert(
            build_features(affected_history_df, feature_set), "batch", batch_id
        )

    return [
        setup.writer(inbox.statements, "current").foreachBatch(process_batch).start()
    ]


def track_latest_statements(
    spark: SparkSession, setup: StreamConfig, spec: PanelSpec = CARD_STATEMENTS
) -> list[StreamingQuery]:
    """Maintain each customer's latest statement in packed form. A late, older statement never overwrites it."""
    inbox = StatementInbox(spark, setup, spec)
    packed_df = pack(inbox.valid(), inbox.spec.numeric, inbox.spec.categorical)
    latest = max_by(
        struct(DATE, LOAD_SEQ, NUMBERS, CODES), struct(DATE, LOAD_SEQ)
    ).alias("latest")
    return [
        inbox.upsert(
            packed_df.groupBy(CUSTOMER).agg(latest).select(CUSTOMER, "latest.*"),
            [CUSTOMER],
        )
    ]


def track_history_statistics(
    spark: SparkSession, setup: StreamConfig, spec: PanelSpec = CARD_STATEMENTS
) -> list[StreamingQuery]:
    """Maintain the count, mean, min, max and standard deviation of each numeric attribute, one packed row per customer.

    Each micro-batch is merged with the output table, which avoids duplicating the statistics in the state store.
    """

    def merge_with_stored(batch_df: DataFrame) -> DataFrame:
        table = setup.table(batch_df.sparkSession, [CUSTOMER])
        return compute_running_statistics(
            batch_df,
            inbox.spec.numeric,
            table.rows_for(batch_df) if table.exists() else None,
        )

    inbox = StatementInbox(spark, setup, spec)
    return [
        inbox.upsert(
            pack(inbox.valid(), inbox.spec.numeric),
            [CUSTOMER],
            merge_with_stored,
            in_place=True,
        )
    ]


def track_recent_statements(
    spark: SparkSession,
    setup: StreamConfig,
    periods: Sequence[int] = (1, 2),
    spec: PanelSpec = CARD_STATEMENTS,
) -> list[StreamingQuery]:
    """Maintain each customer's most recent statements, as many as needed to compute differences over ``periods``.

    Spark has no top-N aggregate, so the output table serves as the state that each micro-batch is merged with.
    """

    def merge_with_stored(batch_df: DataFrame) -> DataFrame:
        table = setup.table(batch_df.sparkSession, [CUSTOMER])
        if table.exists():
            batch_df = batch_df.unionByName(
                table.rows_for(batch_df).select(CUSTOMER, inline("recent"))
            )
        return collect_recent_statements(batch_df, max(periods) + 1)

    inbox = StatementInbox(spark, setup, spec)
    return [
        inbox.upsert(
            pack(inbox.valid(), spec.families).drop(CODES),
            [CUSTOMER],
            merge_with_stored,
        )
    ]


def rescore_customers(
    spark: SparkSession,
    setup: StreamConfig,
    ensembles: Ensembles,
    spec: PanelSpec = CARD_STATEMENTS,
) -> list[StreamingQuery]:
    """Maintain a score per customer and model kind, recomputed whenever a statement arrives for that customer.

    The streaming state holds running aggregates, so history is never reread. Models may use latest values, counts,
    means, minimums, maximums and standard deviations. Features that need more of the history raise ``ValueError``.
    """
    inbox = StatementInbox(spark, setup, spec)
    feature_set = FeatureSet.by_name(
        inbox.spec, ensembles.features, ensembles.half_precision
    )
    running_measures = [
        m
        for m in feature_set.measures
        if not m.ordered and m != measures.COUNT_DISTINCT
    ]
    unsupported = [
        feature.name
        for feature in feature_set.features
        if feature.measure not in (None, measures.LATEST, *running_measures)
        or feature.name in CALENDAR_FEATURES[1:]
    ]
    if unsupported:
        raise ValueError(
            f"these features cannot be kept up incrementally: {', '.join(unsupported)}"
        )

    packed_df = feature_set.pack(inbox.valid())
    aggregates_df = feature_set.measure(
        packed_df.selectExpr("*", _HISTORY_ORDER), [*_PROGRESS, *running_measures]
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # A statement updates every attribute, so a micro-batch contains all aggregates for each affected customer.
        profiles_df = feature_set.gather(batch_df, keep=[DATE, STATEMENT_COUNT])
        features_expr = feature_array_expr(feature_set.expressions().values(), "double")
        return ensembles.mean_predictions(
            profiles_df.selectExpr(CUSTOMER, DATE, STATEMENT_COUNT, features_expr)
        )

    return [inbox.upsert(aggregates_df, [CUSTOMER, MODEL_KIND], score_batch)]
