"""Tests for the imputation report across multiple partitions and every kind of missing value."""

from riskpanel.operators.matrix import build_imputation_report, build_model_matrix


def test_report_aggregates_across_partitions_without_explode(spark, capsys):
    missing_values_expr = "array(NULL, double('nan'), double('inf'), double('-inf'), -1D, 2.5D)[int(id)] AS gappy"
    df = spark.range(0, 6, 1, 8).selectExpr(
        "string(id) AS customer_id", missing_values_expr, "bigint(NULL) AS absent"
    )
    report_df = build_imputation_report(df, build_model_matrix(df))
    assert sorted(report_df.collect()) == [
        ("absent", "int", 6, 6, -1, -1),
        ("gappy", "float", 6, 4, -1, 2.5),
    ]
    report_df.explain()
    assert "Generate" not in capsys.readouterr().out
