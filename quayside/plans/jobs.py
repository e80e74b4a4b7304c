"""Load jobs over the input tables, writing under the session's shared folder.

Each takes ``(spark, folder)`` — the folder holding the input tables — and
returns what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import utc_date
from quayside.operators import access as A
from quayside.operators.acl import acl_publish_job
from quayside.operators.ledger import change_feed, entry_history, high_water_mark, increment, latest_versions
from quayside.plans import loads
from quayside.plans.spec import FileSource, IncrementalSpec, LoadSpec, TargetSpec
from quayside.session import run_folder
from quayside.sinks.bronze import read_table_at, write_table
from quayside.sinks.catalog import register_table
from quayside.sources.tables import read_table


def backfill_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty target from ledger_entries one change-day at a time."""
    source = read_table(spark, folder, "ledger_entries")
    lo, hi = source.agg(F.min(utc_date("last_updated")), F.max(utc_date("last_updated"))).first()
    spec = LoadSpec(
        job="ledger_backfill",
        source=FileSource(path=f"{folder.rstrip('/')}/ledger_entries.parquet"),
        target=TargetSpec(path=run_folder(spark, "backfill_by_day") + "/bronze", stamp_column="ingested_at"),
        incremental=IncrementalSpec(),
    )
    return loads.backfill_by_day(spark, spec, lo, hi)


def upsert_current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current state: bronze's latest version per entry, merged with the source increment."""
    source = read_table(spark, folder, "ledger_entries")
    bronze = read_table(spark, folder, "ledger_bronze")
    path = run_folder(spark, "upsert_current_state") + "/current"
    history = latest_versions(bronze).drop("ingested_at").withColumn("channel", F.lit(None).cast("string"))
    loads.upsert_current_state(spark, path, history.select(*source.columns))
    return loads.upsert_current_state(spark, path, increment(source, high_water_mark(bronze)))


def ledger_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validity-time history of the ledger as a table, and read it back."""
    history = entry_history(read_table(spark, folder, "ledger_entries"), read_table(spark, folder, "ledger_bronze"))
    path = run_folder(spark, "ledger_history") + "/history"
    write_table(history, path, "parquet", "overwrite")
    return spark.read.schema(history.schema).parquet(path)


def table_changes(spark: SparkSession, table: str, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows that the bronze table at ``path`` took in from ``start`` to ``end``; its change feed is on from creation."""
    register_table(spark, table, path, change_feed=True)
    return change_feed(spark.table(table), start, end)


def null_change_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "null_change_quarantine") + "/bronze_quarantine"
    return loads.quarantine_null_changes(read_table(spark, folder, "ledger_entries"), path)


def access_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the access change plan as a table for the directory client, and read it back."""
    plan = A.access_plan(*(read_table(spark, folder, t) for t in ("desired_access", "directory_users", "directory_groups", "group_members")))
    path = run_folder(spark, "access_plan") + "/plan"
    write_table(plan, path, "parquet", "overwrite")
    return read_table_at(spark, path, "parquet", columns=["action", "email", "group_name"])


def acl_publish_run(spark: SparkSession, folder: str) -> DataFrame:
    return acl_publish_job(spark, folder, run_folder(spark, "acl_publish"))


BACKFILL_BY_DAY_SQL = """
WITH d AS (
  SELECT unnest(generate_series(min(last_updated)::DATE, max(last_updated)::DATE, INTERVAL 1 DAY))::DATE AS run_day
  FROM ledger_entries),
c AS (
  SELECT last_updated::DATE AS run_day, count(*) AS n, max(last_updated) AS m
  FROM ledger_entries WHERE last_updated IS NOT NULL GROUP BY 1)
SELECT d.run_day, coalesce(c.n, 0) AS rows_loaded, max(c.m) OVER (ORDER BY d.run_day) AS mark_after
FROM d LEFT JOIN c USING (run_day)
"""
