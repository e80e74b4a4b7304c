"""Reports over decoded account events against plain Python over the same decoded rows."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators import messages as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def activity(request, spark):
    """The folder, and its messages decoded, with times in microseconds."""
    folder = request.getfixturevalue("sf_dir" if request.param == "sf0.01" else "odd_dir")
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("messages", "schema_versions")]
    rows = M.good_and_bad(spark, *tables).select(
        "topic", "partition", "offset", "value", "good", "id", "account", "kind", "amount",
        F.unix_micros("occurred_at").alias("occurred"), F.unix_micros("timestamp").alias("arrived"),
    ).collect()
    assert any(r.good for r in rows)
    return folder, rows


def day(micros):
    return None if micros is None else dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)


def total(amounts):
    known = [a for a in amounts if a is not None]
    return float(sum(known, Decimal(0) if known and isinstance(known[0], Decimal) else 0)) if known else None


def close(a, b):
    return a is b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def found(query, spark, folder, keys, values):
    rows = query(spark, folder).collect()
    got = {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in rows}
    assert len(got) == len(rows)
    return got


def test_duplicate_payload_ids(spark, activity):
    folder, rows = activity
    copies = defaultdict(list)
    for r in rows:
        if r.good and r.id is not None:
            copies[r.topic, r.id].append(bytes(r.value))
    want = {k: (len(v), len(set(v)) == 1) for k, v in copies.items() if len(v) > 1}
    assert want and found(M.duplicate_payload_ids_job, spark, folder, ("topic", "id"), ("copies", "identical")) == want


def test_out_of_order_events(spark, activity):
    folder, rows = activity
    latest, want = {}, Counter()
    by_offset = defaultdict(list)
    for r in rows:
        if r.good and r.account is not None and r.occurred is not None:
            by_offset[r.topic, r.partition, r.account, r.offset].append(r.occurred)
    for *account, offset in sorted(by_offset):
        times = by_offset[*account, offset]
        before = latest.get(tuple(account))
        if len(times) == 1 and before is not None and before > times[0]:
            want[account[0], account[1], offset, round((before - times[0]) / 1e6, 3)] += 1
        latest[tuple(account)] = max([*times, *([before] if before is not None else [])])
    repeated = {k[:2] + k[3:] for k, v in by_offset.items() if len(v) > 1}
    got = Counter(
        (r.topic, r.partition, r.offset, round(r.behind_seconds, 3))
        for r in M.out_of_order_events_job(spark, folder).collect() if (r.topic, r.partition, r.offset) not in repeated
    )
    assert got == want


def test_event_counts_by_kind(spark, activity):
    folder, rows = activity
    groups = defaultdict(list)
    for r in rows:
        if r.good:
            groups[r.topic, None if r.kind is None else r.kind.strip().lower()].append(r.amount)
    got = found(M.stream_event_counts_by_kind_job, spark, folder, ("topic", "kind"), ("events", "amount_sum"))
    assert got.keys() == groups.keys()
    for key, amounts in groups.items():
        assert got[key][0] == len(amounts) and close(None if got[key][1] is None else float(got[key][1]), total(amounts)), key


def test_payload_quality_by_day(spark, activity):
    folder, rows = activity
    want = defaultdict(Counter)
    for r in rows:
        counts = want[r.topic, day(r.arrived)]
        counts["messages"] += 1
        counts["tombstones"] += r.value is None
        counts["bad"] += r.value is not None and not r.good
        counts["no_amount"] += bool(r.good) and r.amount is None
        counts["odd_kind"] += bool(r.good) and r.kind is not None and r.kind != r.kind.strip().lower()
    names = ("messages", "tombstones", "bad", "no_amount", "odd_kind")
    assert found(M.payload_quality_by_day_job, spark, folder, ("topic", "day"), names) == {
        k: tuple(v[n] for n in names) for k, v in want.items()
    }


def test_account_daily_activity(spark, activity):
    folder, rows = activity
    first = {}
    for r in rows:
        if r.good and None not in (r.id, r.account, r.occurred):
            place = (r.offset, r.partition, r.account, r.occurred, r.amount is not None, r.amount or 0)
            key = (r.topic, r.id)
            if key not in first or place < first[key][0]:
                first[key] = place, r
    groups = defaultdict(list)
    for _, r in first.values():
        groups[r.account, day(r.occurred)].append(r.amount)
    got = found(M.account_daily_activity_job, spark, folder, ("account", "day"), ("events", "amount_sum"))
    assert got.keys() == groups.keys()
    for key, amounts in groups.items():
        assert got[key][0] == len(amounts) and close(None if got[key][1] is None else float(got[key][1]), total(amounts)), key


def test_lateness_quantiles(spark, activity):
    folder, rows = activity
    lags = defaultdict(list)
    for r in rows:
        if r.good and r.occurred is not None:
            lags[r.topic, day(r.arrived)].append(None if r.arrived is None else (r.arrived - r.occurred) / 1e6)
    got = found(M.lateness_quantiles_job, spark, folder, ("topic", "day"), ("n", "p50", "p90", "p99"))
    assert got.keys() == lags.keys()
    for key, all_of_day in lags.items():
        known = sorted(x for x in all_of_day if x is not None)
        assert got[key][0] == len(all_of_day)
        for q, value in zip((0.5, 0.9, 0.99), got[key][1:]):
            assert close(value, known[max(0, math.ceil(round(q * len(known), 6)) - 1)] if known else None), (key, q)
