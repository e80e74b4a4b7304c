"""Loads and decoders where zones, names and payloads are not as usual. All rows are made up for the tests."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from quayside.operators import messages as M
from quayside.streaming.dedupe import retry_flags

COUNT_INCREMENT = """
import sys
from quayside.operators import ledger
from quayside.session import local_session
print("rows", ledger.incremental_increment_job(local_session(cores=2), sys.argv[1]).count())
"""


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_increment_is_the_same_in_every_time_zone(spark, sf_dir, zone):
    from quayside.operators import ledger

    env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", COUNT_INCREMENT, sf_dir], env=env, capture_output=True, text=True, timeout=200)
    source, target = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("ledger_entries", "ledger_bronze"))
    newest = target.selectExpr("unix_micros(max(last_updated))").first()[0]
    want = source.where(f"unix_micros(last_updated) > {newest}").count()
    assert f"rows {want}" in run.stdout, run.stderr[-2000:]
    assert ledger.incremental_increment_job(spark, sf_dir).count() == want


def json_messages(spark, values):
    rows = [(None, v.encode(), M.JSON_TOPIC, 0, i) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    return frame.selectExpr("*", "timestamp'2025-03-01 00:00:00' timestamp")


def test_json_values_are_one_object_and_nothing_else(spark):
    values = ['{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}]', '{"id":1,"id":1}', ' {"id":1}\n', "[1]"]
    good = [r["_good"] for r in M.decode_json_messages(json_messages(spark, values)).orderBy("offset").collect()]
    assert good == [False, False, False, False, True, True, False]


def test_schema_inference_reaches_every_level(spark):
    deep = "1"
    for i in range(12, 0, -1):
        deep = f'{{"f{i}":{deep}}}'
    found = {r["field"]: r["json_types"] for r in M.infer_payload_schema(json_messages(spark, [deep, '{"f1":"x"}'])).collect()}
    assert len(found) == 12
    assert found["f1"] == ["object", "string"] and found[".".join(f"f{i}" for i in range(1, 13))] == ["integer"]


def test_retries_among_very_many_equal_messages():
    n = 100_000
    same, times = pd.Series(["a"] * n), pd.Series(np.zeros(n, dtype="int64"))
    flags = retry_flags(same, times, pd.Series(np.arange(n)), 60_000_000)
    assert flags.sum() == n - 1 and not flags[0]


def test_retry_flags_match_brute_force():
    random = np.random.default_rng(3)
    ident, ts, off = random.choice(list("abc"), 300), random.integers(0, 500, 300), random.permutation(300)
    flags = retry_flags(pd.Series(ident), pd.Series(ts), pd.Series(off), 20)
    want = [any(ident[j] == ident[i] and off[j] < off[i] and 0 <= ts[i] - ts[j] <= 20 for j in range(300)) for i in range(300)]
    assert flags.tolist() == want
