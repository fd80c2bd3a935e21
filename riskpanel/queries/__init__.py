"""Named queries: functions of ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per input.

Each ``*_sql`` module holds the DuckDB reference SQL for the matching query module; the tests compare their results.
"""
