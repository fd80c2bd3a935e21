"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from riskpanel.operators import histories
from riskpanel.operators.features import FeatureSet
from riskpanel.operators.histories import Histories, SizeEstimate
from riskpanel.queries import evaluation, inputs, statements
from riskpanel.queries import histories as history_queries
from riskpanel.spec import CARD_STATEMENTS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def _create_skewed_statements(spark, num_rows):
    """Create statements on a single date, with every third row belonging to the same account."""
    customer_id_expr = "IF(id % 3 = 0, 'pooled', string(id div 15)) AS customer_id"
    return spark.range(num_rows).selectExpr(
        customer_id_expr, "DATE '2021-01-01' AS s_2", "id AS load_seq"
    )


def test_row_level_queries_avoid_shuffle_and_prune_columns(spark, sample_dir, plan_of):
    plan = plan_of(statements.statement_calendar(spark, sample_dir))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "ReadSchema: struct<load_seq:bigint,customer_id:string,s_2:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        history_queries.numeric_history_stats,
        history_queries.latest_vs_mean,
        history_queries.category_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_history_summaries_shuffle_once_without_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Expand|SortAggregate", plan)


def test_full_feature_set_shuffles_attributes_once(spark, sample_dir, plan_of):
    plan = plan_of(
        FeatureSet.full(CARD_STATEMENTS).profiles(
            inputs.valid(spark, sample_dir, "train")
        )
    )
    assert plan.count("Exchange") == 2
    assert "ReadSchema: struct<customer_id:string,s_2:string," in plan
    assert not re.search("Python|Arrow|Expand|SinglePartition|distinct", plan)


@pytest.mark.parametrize("job", ["features", "statistics"])
def test_skew_handling_reuses_exchange_to_avoid_second_wide_scan(
    scattered_spark, odd_dir, plan_of, job
):
    if job == "features":
        result_df = FeatureSet.full(CARD_STATEMENTS).profiles(
            inputs.valid(scattered_spark, odd_dir, "test")
        )
    else:
        result_df = history_queries.numeric_history_stats(scattered_spark, odd_dir)
    result_df.toArrow()
    final_plan = plan_of(result_df).partition("Initial Plan")[0]
    assert "Union" in final_plan and "ReusedExchange" in final_plan
    assert len(re.findall(r"FileScan parquet \[[^\]]* more fields", final_plan)) == 1


def test_feature_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    FeatureSet.full(CARD_STATEMENTS).profiles(
        inputs.valid(session, odd_dir, "test")
    ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_profiles_aggregate_without_exploding_attributes(spark, odd_dir, plan_of):
    plan = plan_of(
        FeatureSet.full(CARD_STATEMENTS).profiles(inputs.valid(spark, odd_dir, "test"))
    )
    assert "collect_list" in plan and "inline" not in plan


def test_single_feature_reads_only_key_and_source_columns(spark, sample_dir, plan_of):
    features = FeatureSet.by_name(CARD_STATEMENTS, ["p_2_mean"])
    plan = plan_of(features.profiles(inputs.valid(spark, sample_dir, "test")))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<load_seq:bigint,customer_id:string,s_2:string,p_2:float>"
    ]


def test_running_totals_avoid_shuffle_after_sort(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange (hash|range)|Window",
        plan_of(evaluation.gains_curve(spark, sample_dir)),
    )


def test_latest_statement_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(history_queries.latest_statement(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_skewed_account_is_detected_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    statements_df = _create_skewed_statements(session, 120_000)
    estimate = SizeEstimate.of(statements_df)
    assert estimate.pooled_accounts == ["pooled"]
    assert estimate.ordinary_statements == pytest.approx(80_000, rel=0.15)

    skewed_df = Histories.of(statements_df).numbered().pooled
    assert skewed_df.filter(
        "history_position != load_seq / 3 + 1 OR s_2_count != 40000"
    ).isEmpty()
    partition_sizes = [
        row["count"]
        for row in skewed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 12_000


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(histories, "STATEMENTS_PER_TASK", 2000)
    non_skewed_df = Histories.of(_create_skewed_statements(spark, 120_000)).ordinary
    assert non_skewed_df.rdd.getNumPartitions() == pytest.approx(40, rel=0.15)
