"""Partitioned tables keep text, types and added columns through writes, reads and loads."""

import pytest
from pyspark.sql import functions as F
from quayside.sinks.bronze import write_table
from quayside.sources.tables import read_target, saved_layout
from tests.conftest import rows_of_spark

ROWS = [("007", 1), ("", 2), (None, 3), ("~", 4), ("7", 5), ("~~", 6), ("2025-01-01", 7), ("a b/c=d", 8)]


def test_new_columns_are_known_without_reading_files(spark, tmp_path):
    path = f"{tmp_path}/t"
    write_table(spark.range(3), path)
    write_table(spark.range(3, 5).withColumn("added", F.lit("x")), path)
    assert rows_of_spark(read_target(spark, path)) == [(0, None), (1, None), (2, None), (3, "x"), (4, "x")]
    assert saved_layout(spark, path).columns.names == ["id", "added"]
    for file in tmp_path.glob("t/*.parquet"):
        file.write_bytes(b"not Parquet any more")
    assert read_target(spark, path).columns == ["id", "added"]


def test_ignored_writes_change_no_layout(spark, tmp_path):
    path = f"{tmp_path}/t"
    write_table(spark.range(3), path, mode="ignore")
    write_table(spark.range(3).withColumnRenamed("id", "other"), path, mode="ignore")
    assert read_target(spark, path).columns == ["id"]
    assert read_target(spark, f"{tmp_path}/nothing") is None
