"""Load-run log analytics: latest state, freshness, failure streaks, mark regressions, durations.

The log is ``(run_id, job, started_at, finished_at, status, mark, rows_written,
error)``; a run may be logged twice identically, so every query first keeps one
row per ``run_id``. One job is much busier than the rest, so per-job ordered
work avoids a window over a whole job: it aggregates per job first and joins
the small per-job result back, or splits the job's order into day blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import iso_utc_timestamp, utc_date
from quayside.functions.joins import bounded_broadcast
from quayside.functions.ordering import running_max_before
from quayside.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def unique_runs(load_runs: DataFrame) -> DataFrame:
    """One row per run_id (repeated log lines are exact copies)."""
    return load_runs.dropDuplicates(["run_id"])


def load_state_latest(load_runs: DataFrame) -> DataFrame:
    """Per job, the mark and time of its latest successful run (ties: larger run_id)."""
    ok = unique_runs(load_runs).where((F.col("status") == "succeeded") & F.col("mark").isNotNull())
    latest = ok.groupBy("job").agg(F.max(F.struct("finished_at", "run_id", "mark", "rows_written")).alias("r"))
    return latest.select("job", "r.run_id", "r.finished_at", "r.mark", "r.rows_written")


def load_freshness(load_runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per job: last success, hours since it, runs started since, and the latest run's status."""
    runs = unique_runs(load_runs)
    per_job = runs.groupBy("job").agg(
        F.max(F.when(F.col("status") == "succeeded", F.col("finished_at"))).alias("last_success"),
        F.max(F.struct("started_at", "run_id", "status")).alias("last_run"),
    )
    marks = bounded_broadcast(per_job.select("job", "last_success"))
    since = (
        runs.join(marks, "job")
        .groupBy("job")
        .agg(
            F.count(
                F.when(F.col("last_success").isNull() | (F.col("started_at") > F.col("last_success")), 1)
            ).alias("runs_since_success")
        )
    )
    as_of_lit = F.lit(as_of).cast("timestamp")
    return per_job.join(since, "job").select(
        "job",
        "last_success",
        ((F.unix_micros(as_of_lit) - F.unix_micros("last_success")) / 3.6e9).alias("hours_since"),
        "runs_since_success",
        F.col("last_run.status").alias("last_status"),
    )


def failed_runs_report(load_runs: DataFrame) -> DataFrame:
    """Jobs whose latest runs failed: streak length, when the streak began, and its last error."""
    runs = unique_runs(load_runs).where(F.col("status") != "running")
    order = F.struct("started_at", "run_id")
    boundary = bounded_broadcast(
        runs.groupBy("job").agg(F.max(F.when(F.col("status") != "failed", order)).alias("last_ok"))
    )
    streak = runs.where(F.col("status") == "failed").join(boundary, "job").where(
        F.col("last_ok").isNull() | (order > F.col("last_ok"))
    )
    return streak.groupBy("job").agg(
        F.count(F.lit(1)).alias("failed_streak"),
        F.min("started_at").alias("first_failed_at"),
        F.max(F.struct("started_at", "run_id", "error")).alias("last"),
    ).select("job", "failed_streak", "first_failed_at", F.col("last.error").alias("last_error"))


def mark_regression_check(load_runs: DataFrame) -> DataFrame:
    """Successful runs whose mark is below a mark an earlier successful run of the job reached."""
    ok = (
        unique_runs(load_runs)
        .where(F.col("status") == "succeeded")
        .withColumn("mark_ts", iso_utc_timestamp("mark"))
        .where(F.col("mark_ts").isNotNull())
        .select("job", "run_id", "started_at", "mark", "mark_ts")
    )
    with_prev = running_max_before(
        ok, ["job"], ["started_at", "run_id"], "mark_ts", block=utc_date("started_at"), out_col="previous_max_mark"
    )
    return with_prev.where(F.col("mark_ts") < F.col("previous_max_mark")).select(
        "job", "run_id", "mark", "previous_max_mark"
    )


def run_duration_quantiles(load_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: successful run count and p50/p95 run duration in seconds."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    q = (
        unique_runs(load_runs)
        .where((F.col("status") == "succeeded") & F.col("finished_at").isNotNull())
        .groupBy("job")
        .agg(F.count(F.lit(1)).alias("runs"), F.percentile_approx(seconds, [0.5, 0.95], accuracy).alias("q"))
    )
    return q.select("job", "runs", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))


def load_run_gaps(load_runs: DataFrame, factor: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Gaps between consecutive run starts of a job that exceed ``factor`` times its median gap.

    The previous start of each run is the running maximum of earlier starts,
    computed in day blocks so a busy job is not ordered in one task; the
    median gap per job comes from ``percentile_approx``. Silent stops of a
    scheduled load show up as one long gap.
    """
    runs = unique_runs(load_runs).select("job", "run_id", "started_at")
    with_prev = running_max_before(
        runs, ["job"], ["started_at", "run_id"], "started_at", block=utc_date("started_at"), out_col="previous_start"
    ).where(F.col("previous_start").isNotNull())
    gap_hours = (F.unix_micros("started_at") - F.unix_micros("previous_start")) / 3.6e9
    gaps = with_prev.select("job", "run_id", "previous_start", "started_at", gap_hours.alias("gap_hours"))
    typical = gaps.groupBy("job").agg(F.percentile_approx("gap_hours", 0.5, accuracy).alias("median_gap_hours"))
    return (
        gaps.join(bounded_broadcast(typical), "job")
        .where((F.col("median_gap_hours") > 0) & (F.col("gap_hours") > F.lit(factor) * F.col("median_gap_hours")))
        .select("job", "run_id", F.col("previous_start").alias("gap_start"), F.col("started_at").alias("gap_end"),
                "gap_hours", "median_gap_hours")
    )


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")


def load_state_latest_job(spark, folder):
    return load_state_latest(_runs(spark, folder))


def load_freshness_job(spark, folder):
    return load_freshness(_runs(spark, folder))


def failed_runs_report_job(spark, folder):
    return failed_runs_report(_runs(spark, folder))


def mark_regression_check_job(spark, folder):
    return mark_regression_check(_runs(spark, folder))


def run_duration_quantiles_job(spark, folder):
    return run_duration_quantiles(_runs(spark, folder))


_RUNS_SQL = "(SELECT DISTINCT * FROM load_runs)"

LOAD_STATE_LATEST_SQL = f"""
SELECT job, run_id, finished_at, mark, rows_written FROM (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS rn
  FROM {_RUNS_SQL} WHERE status = 'succeeded' AND mark IS NOT NULL)
WHERE rn = 1
"""

LOAD_FRESHNESS_SQL = f"""
WITH r AS {_RUNS_SQL},
s AS (SELECT job, max(finished_at) FILTER (WHERE status = 'succeeded') AS last_success FROM r GROUP BY job),
l AS (SELECT job, status AS last_status FROM (
        SELECT *, row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC) AS rn FROM r) WHERE rn = 1)
SELECT s.job, s.last_success,
       (epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00') - epoch_us(s.last_success)) / 3.6e9 AS hours_since,
       (SELECT count(*) FROM r WHERE r.job = s.job AND (s.last_success IS NULL OR r.started_at > s.last_success)) AS runs_since_success,
       l.last_status
FROM s JOIN l USING (job)
"""

FAILED_RUNS_REPORT_SQL = f"""
WITH r AS (SELECT * FROM {_RUNS_SQL} WHERE status <> 'running'),
o AS (SELECT *, row_number() OVER (PARTITION BY job ORDER BY started_at, run_id) AS pos FROM r),
b AS (SELECT job, max(pos) FILTER (WHERE status <> 'failed') AS last_ok FROM o GROUP BY job),
t AS (SELECT o.* FROM o JOIN b USING (job) WHERE o.status = 'failed' AND (b.last_ok IS NULL OR o.pos > b.last_ok))
SELECT job, count(*) AS failed_streak, min(started_at) AS first_failed_at, arg_max(error, pos) AS last_error
FROM t GROUP BY job
"""

MARK_REGRESSION_CHECK_SQL = f"""
WITH r AS (
  SELECT job, run_id, started_at, mark, TRY_CAST(mark AS TIMESTAMP) AS m FROM {_RUNS_SQL}
  WHERE status = 'succeeded'),
w AS (
  SELECT *, max(m) OVER (PARTITION BY job ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM r WHERE m IS NOT NULL)
SELECT job, run_id, mark, prev AS previous_max_mark FROM w WHERE m < prev
"""


def load_run_gaps_job(spark, folder):
    return load_run_gaps(_runs(spark, folder))
