"""Streams from a spec, current state, quarantine replay, compaction and loads of many tables."""

import json
import struct
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.operators import acl, ledger
from quayside.operators.messages import AVRO_SUBJECT, AVRO_TOPIC, decode_avro_messages, decode_json
from quayside.operators.registry import newest_schema, registry_schemas
from quayside.plans import compaction, jobs, quarantine
from quayside.plans.compaction import compact
from quayside.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck, rows_of_spark


def test_acl_drift_and_history(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(acl.acl_drift_job(spark, folder), duck(folder), acl.ACL_DRIFT_SQL, "drift")
        assert_same_rows(jobs.ledger_history_job(spark, folder), duck(folder), ledger.LEDGER_HISTORY_SQL, "history")


def quote(value: bytes | None) -> tuple:
    """What the quote stream should keep of a value."""
    if value is None:
        return (None,) * 7
    try:
        found = json.loads(value.decode("utf-8"))
    except ValueError:
        found = None
    kinds = {"pair": str, "seq": int, "bid": (int, float), "ask": (int, float), "firm": bool, "levels": list}

    def fits(x, kind):
        return x is None or isinstance(x, kind) and (kind is bool or not isinstance(x, bool))

    good = isinstance(found, dict) and all(fits(found.get(k), t) for k, t in kinds.items()) and all(
        i is None or isinstance(i, dict) and fits(i.get("price"), (int, float)) and fits(i.get("size"), int) for i in found.get("levels") or [])
    if not good:
        return (None,) * 6 + (value.decode("utf-8", "replace"),)
    levels = found.get("levels")
    if levels is not None:
        levels = tuple(i and (i.get("price"), i.get("size")) for i in levels)
    return *(found.get(k) for k in ("pair", "seq", "bid", "ask", "firm")), levels, None


def test_current_state_has_each_ids_latest_message(spark, sf_dir):
    got = streams.stream_bronze_upsert_job(spark, sf_dir).drop("Ingested_At")
    latest = {}
    for r in decode_json(spark.read.parquet(f"{sf_dir}/messages.parquet")).where("id IS NOT NULL").collect():
        if r.id not in latest or (r.offset, r.partition) > (latest[r.id].offset, latest[r.id].partition):
            latest[r.id] = r
    assert {r.id: r for r in got.collect()} == {i: type(r)(**{c: r[c] for c in got.columns}) for i, r in latest.items()}
    assert got.count() == len(latest)


def test_replay_ends_like_one_load(spark, sf_dir):
    messages, schemas = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("messages", "schema_versions"))
    reader = newest_schema(schemas, AVRO_SUBJECT)
    root = tempfile.mkdtemp(prefix="replay-")
    paths = root + "/bronze", root + "/quarantine"
    quarantine.load_with_quarantine(messages, schemas.where("schema_id = 4101"), reader, *paths)
    held = spark.read.parquet(paths[1]).count()
    first = quarantine.replay_quarantine(spark, schemas, reader, *paths)
    assert first.count() == held and first.where("reason IS NULL").count() > 0
    again = quarantine.replay_quarantine(spark, schemas, reader, *paths)
    assert again.where("reason IS NULL").count() == 0 and again.count() == first.where("reason IS NOT NULL").count()
    bronze = spark.read.parquet(paths[0]).drop("Ingested_At")
    whole = decode_avro_messages(messages, registry_schemas(schemas), reader).where("_good").select(*bronze.columns)
    assert rows_of_spark(bronze) == rows_of_spark(whole)


def test_compaction_keeps_rows_and_settles(spark, sf_dir):
    bronze = spark.read.parquet(f"{sf_dir}/ledger_bronze.parquet")
    path = tempfile.mkdtemp(prefix="compaction-") + "/table"
    bronze.repartition(5, "entry_id").write.partitionBy("entry_date").parquet(path)
    first = compact(spark, path, bronze.schema, "entry_date").collect()
    assert sum(r.rows for r in first) == bronze.count() and max(r.files_before for r in first) > 1
    assert {r.files_after for r in first} == {1}
    assert rows_of_spark(spark.read.schema(bronze.schema).parquet(path).select(*bronze.columns)) == rows_of_spark(bronze)
    files = sorted(spark.read.parquet(path).inputFiles())
    compact(spark, path, bronze.schema, "entry_date")
    assert sorted(spark.read.parquet(path).inputFiles()) == files


def test_compaction_leaves_partitions_that_a_load_adds_to(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="compaction-") + "/table"
    rows = spark.range(200).select("id", (F.col("id") % 4).alias("part"))
    rows.repartition(3, "id").write.partitionBy("part").parquet(path)
    late = spark.createDataFrame([(999, 2)], "id long, part long")
    digest, loads_run = compaction.row_digest, []

    def load_meanwhile(*args):
        if not loads_run:
            late.write.mode("append").partitionBy("part").parquet(path)
            loads_run.append(1)
        return digest(*args)

    monkeypatch.setattr(compaction, "row_digest", load_meanwhile)
    report = {r.part: r.files_after for r in compact(spark, path, rows.schema, "part").collect()}
    assert {p: n == 1 for p, n in report.items()} == {0: True, 1: True, 2: False, 3: True}
    assert rows_of_spark(spark.read.schema(rows.schema).parquet(path)) == rows_of_spark(rows.union(late))


def test_avro_numbers_and_times(spark):
    """NaN is a number, milliseconds are scaled, and a time no clock shows does not fail the job."""
    schema = json.dumps({"type": "record", "name": "r", "fields": [
        {"name": "x", "type": "double"}, {"name": "at", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})

    def varint(n):
        n = (n << 1) ^ (n >> 63)
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    values = [b"\0\0\0\0\1" + struct.pack("<d", x) + varint(at) for x, at in [(float("nan"), 1500), (2.5, 2**62), (1.0, 0)]]
    rows = [(AVRO_TOPIC, 0, i, None, None, bytearray(v)) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = decode_avro_messages(messages, {1: schema}, schema).orderBy("offset").select(
        F.isnan("x"), "x", F.unix_millis("at"), "_reason").collect()
    assert (got[0][0], got[0][2]) == (True, 1500)
    assert tuple(got[1][1:]) == (None, None, "bad_avro_body")
    assert tuple(got[2][1:]) == (1.0, 0, None)
