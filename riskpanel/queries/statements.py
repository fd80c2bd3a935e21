"""Statement-level queries. A statement is valid if it has a customer ID and a valid ``yyyy-MM-dd`` date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskpanel.functions.dates import extract_calendar_features, parse_iso_date
from riskpanel.functions.numbers import (
    denoised,
    finite_double,
    half_precision,
    is_finite,
)
from riskpanel.operators import statements, summaries
from riskpanel.operators.layouts import (
    VALUE,
    lookup_attribute_name,
    unpivot_attributes,
    pack,
    unpack_statements,
)
from riskpanel.operators.measures import POSITION
from riskpanel.operators.statements import STATUS, VALID, to_select_exprs
from riskpanel.plans import intake
from riskpanel.plans.feature_tables import DATASETS
from riskpanel.queries import inputs
from riskpanel.session import run_concurrently
from riskpanel.sources.deliveries import write_statement_files
from riskpanel.sources.tables import read_table
from riskpanel.spec import CUSTOMER, DATASET, DATE, LOAD_SEQ, STATEMENT_COUNT
from riskpanel.spec import CARD_STATEMENTS as SPEC
from riskpanel.workspace import new_scratch_path


def import_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files listed in ``raw_statements`` and return the stored table unpivoted to one row per attribute."""
    scratch_dir = new_scratch_path(spark, "import")
    write_statement_files(
        read_table(spark, data_dir, "raw_statements"), f"{scratch_dir}/delivered"
    )
    imported_df = intake.import_statements(
        spark, f"{scratch_dir}/delivered", f"{scratch_dir}/statements"
    )
    spec = SPEC.fitted_to(imported_df.columns)
    long_df = unpack_statements(
        pack(imported_df, spec.numeric, spec.categorical), len(spec.numeric)
    )
    numeric_value = col(VALUE).cast("float").alias("numeric_value")
    return long_df.select(
        LOAD_SEQ,
        lookup_attribute_name(spec.attributes),
        CUSTOMER,
        DATE,
        numeric_value,
        "code",
    )


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid statements, quarantine rejected ones, and return each statement's status and missing value counts."""
    scratch_dir = new_scratch_path(spark, "statements")

    def load_dataset(dataset: str) -> DataFrame:
        source_path = inputs.statements_path(data_dir, dataset)
        valid_df, rejected_df = intake.load_statements(
            spark,
            source_path,
            f"{scratch_dir}/{dataset}",
            f"{scratch_dir}/{dataset}-quarantine",
        )
        output_cols = [
            lit(dataset).alias(DATASET),
            LOAD_SEQ,
            CUSTOMER,
            parse_iso_date(DATE).alias("statement_date"),
            STATUS,
            *map(expr, to_select_exprs(statements.missing_count_exprs(SPEC))),
        ]
        return (
            valid_df.withColumn(STATUS, lit(VALID))
            .select(*output_cols)
            .union(rejected_df.select(*output_cols))
        )

    return reduce(DataFrame.union, run_concurrently(spark, load_dataset, DATASETS))


def denoise_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every numeric attribute of every training statement to two decimals in single precision."""
    long_df = unpivot_attributes(
        inputs.read_raw_statements(spark, data_dir, "train"),
        SPEC.numeric,
        [LOAD_SEQ, CUSTOMER],
    )
    rounded_value = expr(denoised(VALUE)).alias("rounded_value")
    return long_df.select(
        LOAD_SEQ, lookup_attribute_name(SPEC.numeric), CUSTOMER, rounded_value
    )


def denoise_half_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise every numeric attribute of every test statement and round it to half precision, flagging overflows."""
    long_df = unpivot_attributes(
        inputs.read_raw_statements(spark, data_dir, "test"), SPEC.numeric, [LOAD_SEQ]
    )
    rounded_df = long_df.selectExpr("*", f"{denoised(VALUE)} AS denoised").selectExpr(
        "*", f"{half_precision('denoised')} AS rounded_value"
    )
    overflowed = expr(
        f"({is_finite(VALUE)}) IS TRUE AND rounded_value IS NULL AS overflowed"
    )
    return rounded_df.select(
        LOAD_SEQ, lookup_attribute_name(SPEC.numeric), "rounded_value", overflowed
    )


def family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training statement's payment, spend and balance totals, and payments minus the other two."""
    total_exprs = statements.family_total_exprs(
        SPEC, finite_double
    ) | statements.payment_gap_exprs(SPEC, finite_double)
    return inputs.read_raw_statements(spark, data_dir, "train").selectExpr(
        LOAD_SEQ, CUSTOMER, *to_select_exprs(total_exprs)
    )


def after_pay_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract payments from seven balance, delinquency and spend attributes of each test statement."""
    difference_exprs = statements.after_pay_difference_exprs(SPEC, finite_double)
    return inputs.read_raw_statements(spark, data_dir, "test").selectExpr(
        LOAD_SEQ, CUSTOMER, *to_select_exprs(difference_exprs)
    )


def statement_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, weekday, ISO week and Sunday flag of each valid training statement."""
    return inputs.valid(spark, data_dir, "train").select(
        LOAD_SEQ, CUSTOMER, DATE, *extract_calendar_features(DATE)
    )


def established_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements of training customers with more than two, each with its history length and position."""
    keys_df = inputs.valid(spark, data_dir, "train").select(LOAD_SEQ, CUSTOMER, DATE)
    return summaries.filter_by_history_length(keys_df).select(
        *keys_df.columns, STATEMENT_COUNT, POSITION
    )


def statement_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all training statements in arrival order, and write them in that order."""
    return intake.write_in_arrival_order(
        inputs.read_raw_statements(spark, data_dir, "train"),
        new_scratch_path(spark, "arrivals"),
    )
