"""Totals from a change feed, mirrored tables, erasure and valuation: laws and plain-Python versions."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from quayside.operators.ledger import high_water_mark
from quayside.operators.messages import JSON_TOPIC
from quayside.operators.valuation import activity_in_usd
from quayside.plans import erasure
from quayside.plans.mirror import MIRROR_CHANGES_SQL, mirror, mirror_source_table_job
from quayside.plans.totals import refresh_totals
from quayside.sinks.bronze import write_table
from quayside.sources.tables import read_target
from tests.conftest import assert_same_rows, duck, rows_of_spark


def test_totals_do_not_depend_on_how_rows_arrive(spark, sf_dir, tmp_path):
    bronze = spark.read.parquet(f"{sf_dir}/ledger_bronze.parquet").withColumn("part", F.pmod(F.xxhash64("entry_id", "last_updated"), F.lit(4)))
    results = []
    for name, steps in (("steps", [[0], [1, 2], [], [3], [0]]), ("once", [[0, 1, 2, 3]])):
        path = f"{tmp_path}/{name}"
        for parts in steps:
            if parts:
                write_table(bronze.where(F.col("part").isin(parts)).drop("part"), path, partition_by=("entry_date",))
            table = refresh_totals(spark, path, f"{path}_totals", f"{path}_state")
        results.append(rows_of_spark(table))
    assert results[0] == results[1] and len(results[0]) > 100


def test_mirror_matches_reference_sql(spark, sf_dir):
    assert_same_rows(mirror_source_table_job(spark, sf_dir), duck(sf_dir), MIRROR_CHANGES_SQL, "mirror")


def test_mirror_equals_its_source_and_then_rests(spark, sf_dir, tmp_path):
    source = spark.read.parquet(f"{sf_dir}/ledger_entries.parquet")
    path, log = f"{tmp_path}/copy", f"{tmp_path}/log"
    write_table(source.where("hash(entry_id) % 3 <> 0").withColumn("memo", F.when(F.col("amount") > 100, F.col("memo"))).drop("channel"), path)
    first = mirror(spark, source, path, log)
    assert {r.change for r in first.select("change").distinct().collect()} == {"insert", "update"}
    assert rows_of_spark(read_target(spark, path)) == rows_of_spark(source)
    assert mirror(spark, source, path, log).count() == 0
    assert mirror(spark, source.limit(0), path, log).where("change = 'delete'").count() == source.count()
    assert read_target(spark, path).count() == 0 and read_target(spark, log).count() == first.count() + source.count()


def test_erased_rows_are_gone_and_other_days_keep_their_files(spark, tmp_path):
    path = f"{tmp_path}/t"
    day = [dt.date(2025, 3, d) for d in (1, 2, 3)]
    rows = [(day[0], "a", 1), (day[0], "b", 2), (day[0], "b", 2), (day[1], "a", 3), (day[2], "b", 4), (None, "a", 5), (None, None, 6)]
    write_table(spark.createDataFrame(rows, "day date, who string, n long"), path, partition_by=("day",))
    untouched = {f: f.stat().st_mtime_ns for f in tmp_path.glob("t/day=2025-03-03/*.parquet")}
    found = erasure.erase(spark, path, "day", F.col("who") == "a")
    assert {tuple(r) for r in found.collect()} == {(day[0], 1, 2), (day[1], 1, 0), (day[2], 0, 1), (None, 1, 1)}
    assert rows_of_spark(spark.read.parquet(path).select("n")) == [(2,), (2,), (4,), (6,)]
    assert {f: f.stat().st_mtime_ns for f in tmp_path.glob("t/day=2025-03-03/*.parquet")} == untouched
    assert erasure.erase(spark, path, "day", F.col("who") == "a").agg(F.sum("removed")).first()[0] == 0


def _utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_activity_in_usd_matches_plain_python(spark, sf_dir):
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    quotes = {}
    for r in read("quote_messages").where("topic = 'fx.quotes' AND value IS NOT NULL").collect():
        found = re.search(rb'"pair": ?"([^"]*)".*"bid": ?([0-9.]+),.*"ask": ?([0-9.]+),', r.value)
        if found and _is_quote(r.value):
            pair, middle = found[1].decode(), (float(found[2]) + float(found[3])) / 2
            if "USD" in pair:
                rate = middle if pair.endswith("/USD") else 1 / middle
                quotes.setdefault(pair.replace("USD", "").strip("/"), []).append((r.timestamp, r.partition, r.offset, rate))
    got = activity_in_usd(read("messages"), read("quote_messages"))
    times = {(r.partition, r.offset): r.value for r in read("messages").where(F.col("topic") == JSON_TOPIC).collect()}
    rows = got.collect()
    assert len(rows) > 1000
    for r in rows:
        text = json.loads(times[r.partition, r.offset]).get("occurred_at")
        valid = text and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", text)
        at = dt.datetime.fromisoformat(text).astimezone().replace(tzinfo=None) if valid else None
        before = [q for q in quotes.get(r.currency, ()) if at and q[0] <= at]
        want = 1.0 if r.currency == "USD" else max(before)[3] if before else None
        assert r.usd_rate == (want if want is None else pytest.approx(want)), r


def _is_quote(value):
    """Whether a message value is a well-formed quote with positive prices."""
    try:
        q = json.loads(value.decode())
    except ValueError:
        return False
    number = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    levels = q.get("levels") if isinstance(q, dict) else None
    return isinstance(q, dict) and isinstance(q.get("pair"), str) and number(q.get("bid")) and number(q.get("ask")) and min(q["bid"], q["ask"]) > 0 and (
        q.get("seq") is None or isinstance(q["seq"], int)) and isinstance(q.get("firm"), (bool, type(None))) and (levels is None or isinstance(levels, list) and all(
            x is None or isinstance(x, dict) and (x.get("price") is None or number(x["price"])) and isinstance(x.get("size"), (int, type(None))) for x in levels))
