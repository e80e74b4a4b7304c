"""Balanced reads of a database table, and marks from file footers. All rows are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quayside.operators.ledger import INITIAL_MARK, high_water_mark
from quayside.sinks.bronze import write_table
from quayside.sources.tables import read_target

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_mark_of_tables_without_values(spark, tmp_path):
    write_table(spark.range(3).select(F.lit(None).cast("timestamp").alias("changed")), f"{tmp_path}/nulls")
    write_table(spark.createDataFrame([], "changed timestamp"), f"{tmp_path}/empty")
    for name in ("nulls", "empty"):
        mark = high_water_mark(read_target(spark, f"{tmp_path}/{name}"), "changed", footers=True)
        assert (mark.value, mark.origin) == (INITIAL_MARK, "initial")
    # The change column may name the folders instead.
    times = spark.range(1, 3).select("id", F.timestamp_seconds(F.col("id") * 86400).alias("changed"))
    write_table(times, f"{tmp_path}/folders", partition_by=("changed",))
    mark = high_water_mark(read_target(spark, f"{tmp_path}/folders"), "changed", footers=True)
    assert mark.value == dt.datetime(1970, 1, 3, tzinfo=dt.timezone.utc)
