"""Regressions: target errors, quoting in DDL, filters over queries, partition pruning, ACL accumulation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.operators.ledger import high_water_mark, read_target
from quayside.sinks.bronze import write_table


def test_unreadable_target_fails_instead_of_restarting(spark):
    root = tempfile.mkdtemp(prefix="broken-")
    with open(os.path.join(root, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")  # deliberately corrupt file, made up for this test
    with pytest.raises(Exception):
        high_water_mark(read_target(spark, root))


def test_filter_on_a_query_source_with_its_own_where(spark, sf_dir):
    src = spark.read.parquet(f"{sf_dir}/ledger_entries.parquet")
    src.createOrReplaceTempView("ledger_src")
    q = spark.sql("SELECT entry_id, last_updated FROM ledger_src WHERE status = 'posted' GROUP BY entry_id, last_updated")
    got = q.where(F.col("last_updated") > F.lit("2025-05-01").cast("timestamp")).count()
    want = src.where("status = 'posted' AND last_updated > TIMESTAMP '2025-05-01 00:00:00'").count()
    assert got == want


def test_partition_filters_reach_the_scan(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    write_table(spark.read.parquet(f"{sf_dir}/ledger_bronze.parquet"), path, "parquet", "overwrite", ("entry_date",))
    df = spark.read.parquet(path).where(F.col("entry_date") == F.lit("2025-05-01").cast("date"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(entry_date" in plan


def test_change_filter_reaches_parquet_scan(spark, sf_dir):
    from quayside.operators.ledger import Mark, increment
    import datetime as dt

    inc = increment(spark.read.parquet(f"{sf_dir}/ledger_entries.parquet"), Mark(dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), "target"))
    plan = inc._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(last_updated), GreaterThan(last_updated" in plan


def test_days_and_marks_are_utc_whatever_the_session_zone(spark, sf_dir):
    from quayside.operators import messages as M
    from quayside.operators import runs as R
    from tests.conftest import assert_same_rows, duck

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        con = duck(sf_dir)
        got = M.approx_distinct_keys_job(spark, sf_dir).select("topic", F.col("day").cast("string"), "messages", "keys_approx")
        assert_same_rows(got, con, """
            SELECT topic, CAST(CAST("timestamp" AS DATE) AS VARCHAR), count(*), count(DISTINCT key)
            FROM messages GROUP BY ALL""", "days")
        regress = R.mark_regression_check_job(spark, sf_dir).select("job", "run_id", "mark", F.unix_micros("previous_max_mark"))
        assert_same_rows(regress, con, f"SELECT job, run_id, mark, epoch_us(previous_max_mark) FROM ({R.MARK_REGRESSION_CHECK_SQL})", "marks")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
