"""Tests that files round-trip unchanged and that table writes tolerate reruns and failures."""

import csv
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from riskpanel.plans import intake
from riskpanel.queries.prediction_files_sql import UPSERT_MODEL_SCORES
from riskpanel.sources.raw_lines import read_body_lines
from riskpanel.sources.storage import SUPERSEDED, exists
from riskpanel.sources.tables import read_table, write_table, table_path
from riskpanel.spec import CARD_STATEMENTS, MissingColumnsError, PanelSpec
from riskpanel.workspace import new_scratch_path, scratch_folder, get_shared_folder
from tests.comparison import assert_same_table, run_sql


def _read_csv_parts(folder):
    """Return the rows of each CSV part file, read without Spark."""
    parts = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return parts


def _rows(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_skips_only_headers_when_parallelism_changes_before_collect(spark, tmp_path):
    for i in range(8):
        (tmp_path / f"{i}.csv").write_text("header\n" + f"line of {i}\n" * 100)
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    lines_df = read_body_lines(session, str(tmp_path))
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    assert sorted(lines_df.collect()) == [
        (f"{i}.csv", f"line of {i}") for i in range(8) for _ in range(100)
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_holdout_files_are_sorted_by_id(
    scattered_spark, odd_dir, tmp_path, single_file
):
    intake.export_holdout_files(
        read_table(scattered_spark, odd_dir, "holdout_scores"),
        f"{tmp_path}/out",
        single_file,
    )
    parts = _read_csv_parts(tmp_path / "out" / "model_name=model_b")
    ids = [row[0].encode() for part in parts for row in part[1:]]
    assert ids == sorted(ids) and len(ids) > 300
    assert parts[0][0] == ["customer_ID", "target", "prediction"]
    assert len(parts) == 1 or not single_file


def test_load_statements_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    source_path = table_path(odd_dir, "test_statements")
    for _ in range(2):
        valid_df, rejected_df = intake.load_statements(
            spark, source_path, f"{tmp_path}/valid", f"{tmp_path}/rejected"
        )
    source_df = spark.read.parquet(source_path)
    assert valid_df.count() + rejected_df.count() == source_df.count()
    assert rejected_df.drop("status").exceptAll(source_df).isEmpty()
    assert dict(valid_df.dtypes)["s_2"] == "date" and not set(
        CARD_STATEMENTS.redundant
    ) & set(valid_df.columns)
    assert all(
        value is None or math.isfinite(value)
        for value in valid_df.toArrow()["b_1"].to_pylist()
    )


def test_load_rejects_missing_column_before_writing(spark, odd_dir, tmp_path):
    pq.write_table(
        pq.read_table(table_path(odd_dir, "test_statements")).drop_columns("b_38"),
        tmp_path / "in.parquet",
    )
    with pytest.raises(MissingColumnsError, match="b_38"):
        intake.load_statements(
            spark, f"{tmp_path}/in.parquet", f"{tmp_path}/valid", f"{tmp_path}/rejected"
        )
    assert not (tmp_path / "valid").exists()


def test_imported_statements_are_numbered_and_written_in_file_order(
    scattered_spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name, ids in {
        "1!.parquet": ["c", "a"],
        "1 %+[.parquet": ["z", "b", "y"],
    }.items():
        table = pa.table({"customer_ID": ids, "S_2": ids, "P_2": [0.5] * len(ids)})
        pq.write_table(table, tmp_path / "in" / name, row_group_size=2)
    imported_df = intake.import_statements(
        scattered_spark, f"{tmp_path}/in", f"{tmp_path}/imported", PanelSpec()
    )
    assert imported_df.columns == ["load_seq", "loaded_at", "customer_id", "s_2", "p_2"]
    assert sorted(imported_df.select("load_seq", "customer_id").collect()) == list(
        enumerate("zbyca")
    )
    intake.write_in_arrival_order(imported_df, f"{tmp_path}/ordered")
    stored = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "ordered").glob("part-*")))
    )
    assert stored["customer_id"].to_pylist() == ["z", "b", "y", "c", "a"]
    assert stored.column_names == imported_df.columns


@pytest.mark.parametrize("lacking", ["first", "second"])
def test_import_fails_if_any_file_lacks_required_column(spark, tmp_path, lacking):
    table = pa.table({"customer_ID": ["a"], "S_2": ["b"], "P_2": [0.5]})
    for name in ("first", "second"):
        pq.write_table(
            table.drop_columns(["P_2"] * (name == lacking)),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(MissingColumnsError, match="p_2"):
        intake.import_statements(
            spark, str(tmp_path), f"{tmp_path}/imported", PanelSpec(payment=("p_2",))
        )


def test_upsert_scores_handles_out_of_order_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    scores_df = read_table(spark, odd_dir, "test_scores")
    for batch in (2, 0, 2, 1, 0):
        table = intake.upsert_scores(
            scores_df.filter(f"line_id % 3 = {batch}"), str(tmp_path), f"part {batch}"
        )
    assert_same_table(table.read().toArrow(), run_sql(UPSERT_MODEL_SCORES, odd_dir))


def test_overwritten_output_is_archived_and_hidden_from_partition_discovery(
    spark, tmp_path
):
    write_table(spark.range(3), str(tmp_path / "batch=0"))
    write_table(spark.range(5, 7), f"{tmp_path}/batch=0/")
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [(5, 0), (6, 0)]
    (archived_path,) = (tmp_path / SUPERSEDED).iterdir()
    assert sorted(spark.read.parquet(str(archived_path)).collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(PySparkException, match="broken"):
        write_table(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('broken')) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3 and not list(
        (tmp_path / SUPERSEDED).iterdir()
    )


def test_write_table_can_overwrite_its_own_source(spark, tmp_path):
    path = str(tmp_path / "table")
    assert write_table(
        write_table(spark.range(3), path).filter("id = 1"), path
    ).collect() == [(1,)]


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "trial") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        assert exists(spark, folder)
    assert not exists(spark, folder) and exists(spark, get_shared_folder(spark))


def test_workspace_uses_configured_checkpoint_dir():
    def create_stub_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    cluster_session = create_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert new_scratch_path(cluster_session, "scores").startswith(
        "hdfs:/shared/riskpanel/scores-"
    )
    assert Path(get_shared_folder(create_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn", {}))
