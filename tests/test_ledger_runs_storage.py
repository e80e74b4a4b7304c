"""Ledger, run-log and storage queries against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import ledger as L
from quayside.operators import runs as R


def test_duration_quantiles_are_within_one_percent_rank(spark, sf_dir):
    runs = R.unique_runs(spark.read.parquet(f"{sf_dir}/load_runs.parquet"))
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    durations = {}
    for r in runs.where("status = 'succeeded' AND finished_at IS NOT NULL").select("job", secs.alias("d")).collect():
        durations.setdefault(r.job, []).append(r.d)
    for r in R.run_duration_quantiles(runs).collect():
        ds = sorted(durations[r.job])
        assert r.runs == len(ds)
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            exact_rank = q * len(ds)
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(ds)) + 1


def test_column_profile_counts_and_ranges(spark, sf_dir):
    src = spark.read.parquet(f"{sf_dir}/ledger_entries.parquet")
    prof = {r.column: r for r in L.column_profile(src).collect()}
    assert list(prof) == src.columns
    for c in src.columns:
        exact = src.agg(F.count_distinct(F.col(c)), F.count(F.col(c)), F.min(c).cast("string"), F.max(c).cast("string")).first()
        p = prof[c]
        assert p.non_nulls == exact[1] and p.nulls == src.count() - exact[1]
        assert abs(p.distinct_approx - exact[0]) <= 0.05 * exact[0]
        assert (p.min_value, p.max_value) == (exact[2], exact[3])


def test_missing_target_gives_initial_mark(spark, tmp_path):
    assert L.read_target(spark, str(tmp_path / "nothing")) is None
    assert L.high_water_mark(None).origin == "initial"
    empty = spark.createDataFrame([(None,)], "last_updated timestamp")
    assert L.high_water_mark(empty) == L.Mark(L.INITIAL_MARK, "initial")


def test_schema_changes(spark, sf_dir):
    got = {r.column: (r.source_type, r.target_type, r.change) for r in L.schema_evolution_check_job(spark, sf_dir).collect()}
    assert got["channel"] == ("string", None, "added")
    assert got["ingested_at"] == (None, "timestamp", "missing")
    assert got["amount"] == ("decimal(18,2)", "decimal(18,2)", "same")


def test_load_run_gaps_brute_force(spark, sf_dir):
    runs = R.unique_runs(spark.read.parquet(f"{sf_dir}/load_runs.parquet")).select("job", "run_id", "started_at").collect()
    by_job = {}
    for r in runs:
        by_job.setdefault(r.job, []).append((r.started_at, r.run_id))
    got = {(r.job, r.run_id): r for r in R.load_run_gaps(spark.read.parquet(f"{sf_dir}/load_runs.parquet")).collect()}
    want = {}
    for job, rs in by_job.items():
        rs.sort()
        gaps = [((b[0] - a[0]).total_seconds() / 3600, b[1]) for a, b in zip(rs, rs[1:])]
        median = sorted(hours for hours, _ in gaps)[(len(gaps) - 1) // 2] if gaps else 0
        want |= {(job, run_id): hours for hours, run_id in gaps if median > 0 and hours > 3 * median}
    assert want and {k: r.gap_hours for k, r in got.items()} == pytest.approx(want)
