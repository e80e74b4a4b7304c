"""Message decoding and topic analytics: reference SQL, brute force and known bytes."""

import json
import math

import pytest
from pyspark.sql import functions as F
from quayside.operators import messages as M
from quayside.operators import registry as R


DECLARED = {"id": "integer", "account": "string", "kind": "string", "amount": "number", "currency": "string",
            "occurred_at": "string", "channel": "string", "meta": "object", "note": "string"}


def _python_good(value: bytes):
    """Brute-force reading of the JSON rules with Python's json module."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def ok(v, t):
        if v is None:
            return True
        if t == "integer":
            return isinstance(v, int) and not isinstance(v, bool)
        if t == "number":
            return isinstance(v, (int, float)) and not isinstance(v, bool)
        if t == "string":
            return isinstance(v, str)
        return isinstance(v, dict) and ok(v.get("source"), "string") and ok(v.get("seq"), "integer")

    return obj if all(ok(obj.get(k), t) for k, t in DECLARED.items()) else None


def test_decode_json_matches_python(spark, sf_dir):
    msgs = spark.read.parquet(f"{sf_dir}/messages.parquet")
    got = {(r.partition, r.offset): r for r in M.decode_json(msgs).collect()}
    raw = msgs.where(F.col("topic") == M.JSON_TOPIC).select("partition", "offset", "value").collect()
    assert len(got) == len(raw)
    for r in raw:
        d = got[(r.partition, r.offset)]
        obj = _python_good(r.value)
        if obj is None:
            assert d.id is None and d.account is None and d.meta is None
            assert d._corrupt_record == (None if r.value is None else r.value.decode("utf-8", "replace"))
        else:
            assert d._corrupt_record is None
            assert d.id == obj.get("id") and d.account == obj.get("account") and d.note == obj.get("note")
            a = obj.get("amount")
            assert (d.amount is None and a is None) or math.isclose(d.amount, a)
            if isinstance(obj.get("meta"), dict):
                assert d.meta.source == obj["meta"].get("source") and d.meta.seq == obj["meta"].get("seq")


def test_avro_framing_and_reasons(spark):
    # Made-up registry and framed values, including deliberately broken headers and bodies.
    reg = spark.createDataFrame(
        [(7, "acct.activity.avro-value", 1,
          '{"type":"record","name":"r","fields":[{"name":"id","type":"long"},{"name":"account","type":"string"},'
          '{"name":"occurred_at","type":{"type":"long","logicalType":"timestamp-micros"}}]}', None)],
        "schema_id int, subject string, version int, schema string, registered_at timestamp")
    body = bytes.fromhex("02") + bytes([2]) + b"a" + bytes.fromhex("80897a")
    vals = [bytes.fromhex("0000000007") + body, bytes.fromhex("0100000007") + body,
            bytes.fromhex("0000000009") + body, bytes.fromhex("0000000007") + body[:-1], None]
    msgs = spark.createDataFrame(
        [(None, v, "acct.activity.avro", 0, i, None, 0) for i, v in enumerate(vals)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    q = {r.offset: r.reason for r in M.quarantine_bad_messages(spark, msgs, reg).collect()}
    assert q == {1: "bad_magic_byte", 2: "unknown_schema_id", 3: "bad_avro_body"}
    good = M.decode_avro(spark, msgs, reg).collect()
    assert [(r.offset, r.schema_id, r.id, r.account) for r in good] == [(0, 7, 1, "a")]
    assert good[0].occurred_at.year == 1970


def test_avro_topic_decodes_mostly(spark, sf_dir):
    msgs, reg = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("messages", "schema_versions"))
    dec = M.decode_avro_messages(msgs, R.registry_schemas(reg), R.newest_schema(reg, M.AVRO_SUBJECT))
    counts = {r._reason: r.n for r in dec.groupBy("_reason").agg(F.count("*").alias("n")).collect()}
    assert counts[None] > 0.9 * sum(counts.values())
    assert set(counts) <= {None, "bad_magic_byte", "unknown_schema_id", "bad_avro_body"}


def test_top_and_heavy_hitters_agree_with_exact_counts(spark, sf_dir):
    msgs = spark.read.parquet(f"{sf_dir}/messages.parquet")
    exact = {(r.topic, r.key): r.n for r in msgs.where("key IS NOT NULL").groupBy("topic", F.col("key").cast("string").alias("key")).agg(F.count("*").alias("n")).collect()}
    totals = {}
    for (t, _), n in exact.items():
        totals[t] = totals.get(t, 0) + n
    hh = {(r.topic, r.key): r.messages_approx for r in M.heavy_hitter_keys_approx(msgs).collect()}
    for (t, k), n in exact.items():
        if n >= 0.01 * totals[t]:
            assert (t, k) in hh
        if n < 0.005 * totals[t]:
            assert (t, k) not in hh
    for (t, k), est in hh.items():
        assert abs(est - exact[(t, k)]) <= 0.005 * totals[t]


def test_approximations_within_bounds(spark, sf_dir):
    msgs = spark.read.parquet(f"{sf_dir}/messages.parquet")
    exact = {(r.topic, r.day): r.k for r in msgs.groupBy("topic", F.to_date("timestamp").alias("day")).agg(F.countDistinct("key").alias("k")).collect()}
    for r in M.approx_distinct_keys(msgs).collect():
        assert abs(r.keys_approx - exact[(r.topic, r.day)]) <= 0.05 * exact[(r.topic, r.day)]


def test_payload_schema_drift(spark, sf_dir):
    got = {r.field: r for r in M.payload_schema_drift_job(spark, sf_dir).collect()}
    assert got["x_trace"].status == "undeclared" and got["x_trace"].declared_type is None
    assert got["amount"].status == "type_mismatch"          # amounts sent as text
    assert got["account"].status == "ok" and got["meta.seq"].status == "ok"
    assert got["meta.ip"].status == "undeclared"
    declared = {name for name, _ in M.declared_fields()}
    assert declared <= set(got)


def test_payload_to_string_keeps_only_the_text(spark, sf_dir):
    msgs = spark.read.parquet(f"{sf_dir}/messages.parquet")
    out = M.payload_to_string(msgs)
    assert out.columns == ["value"] and out.count() == msgs.count()
