"""Drop producer retries from a message stream with per-key state in the checkpoint.

A message is a retry when an earlier message (lower offset, same topic and
partition) has the same key and the same value bytes (null equal to null) and
a timestamp at most ``window`` before its own.

State is kept per (topic, partition, bucket), ``buckets`` hash buckets of the
message identity (key and value) per partition, so a hot key spreads over all
buckets: the identity (key and SHA-256 of the value) of each recent
message with its timestamp, offset and arrival time. Each micro-batch is
checked in one vectorized pass per bucket: within each identity, rows sorted by (timestamp,
offset) take a rolling minimum of offsets over ``[ts - window, ts]``; a row is
a retry when that minimum is below its own offset. No pairs are formed. Late
messages are judged by the same rule and never dropped (no event-time
watermark). Messages are judged by their own times alone, however late they are
processed, so entries are remembered unless a ``state_ttl`` is given: then they
expire that long after they arrived, and retries that come later pass.
"""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

OUTPUT_SCHEMA = "topic string, partition int, offset bigint"
STATE_SCHEMA = "shas array<string>, micros array<bigint>, offsets array<bigint>, arrived array<bigint>"
NULL_VALUE = "-"


def retry_flags(ident: pd.Series, micros: pd.Series, offsets: pd.Series, window_us: int) -> np.ndarray:
    """True where an earlier-offset row with the same identity lies within ``window_us`` before.

    Rows are sorted by (identity, timestamp, offset); within an identity a
    rolling minimum over the window tells whether a smaller offset came before.
    """
    codes, _ = pd.factorize(ident)
    ts, off = micros.to_numpy(dtype="int64"), offsets.to_numpy(dtype="int64")
    order = np.lexsort((off, ts, codes))
    # Offsets are ranked first: the rolling minimum works on floating-point numbers.
    ranks = np.unique(off, return_inverse=True)[1][order].astype("float64")
    rows = pd.DataFrame({"code": codes[order], "rank": ranks}, index=pd.to_datetime(ts[order], unit="us"))
    least = rows.groupby("code")["rank"].rolling(pd.Timedelta(window_us, unit="us"), closed="both").min().to_numpy()
    out = np.zeros(len(ident), dtype=bool)
    out[order] = least < ranks
    return out


def _group_fn(window_us: int, ttl_ms: int | None):
    def fn(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        now = int(time.time() * 1000)
        if state.exists:
            shas, micros, offs, arrived = (list(x) for x in state.get)
        else:
            shas, micros, offs, arrived = [], [], [], []
        fresh = pd.concat(list(batches), ignore_index=True)
        n_old = len(shas)
        ident = fresh["key_hex"].fillna(NULL_VALUE) + "/" + fresh["value_sha"].fillna(NULL_VALUE)
        sha = pd.Series(shas + ident.tolist())
        ts = pd.Series(micros + fresh["_us"].astype("int64").tolist())
        off = pd.Series(offs + fresh["offset"].astype("int64").tolist())
        retry = retry_flags(sha, ts, off, window_us)[n_old:]
        keep = fresh.loc[~retry, ["topic", "partition", "offset"]]
        arrived_all = np.array(arrived + [now] * len(fresh), dtype="int64")
        live = arrived_all >= (0 if ttl_ms is None else now - ttl_ms)
        state.update((sha[live].tolist(), ts[live].tolist(), off[live].tolist(), arrived_all[live].tolist()))
        if ttl_ms is not None:
            state.setTimeoutDuration(ttl_ms)
        if len(keep):
            yield keep

    return fn


def non_retries(
    messages: DataFrame, window: dt.timedelta = dt.timedelta(minutes=15), state_ttl: dt.timedelta | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The (topic, partition, offset) of every message that is not a retry (a streaming query).

    ``buckets`` bounds the number of state groups per partition; raise it for
    high-volume topics to keep each group's remembered entries small. Buckets
    hash the whole identity, so one busy key does not fill one bucket.
    """
    keyed = messages.select(
        "topic", "partition", "offset",
        F.hex("key").alias("key_hex"),
        F.sha2(F.col("value"), 256).alias("value_sha"),
        F.unix_micros("timestamp").alias("_us"),
        F.pmod(F.xxhash64("key", F.sha2(F.col("value"), 256)), F.lit(buckets)).alias("bucket"),
    )
    return keyed.groupBy("topic", "partition", "bucket").applyInPandasWithState(
        _group_fn(int(window.total_seconds() * 1e6), None if state_ttl is None else int(state_ttl.total_seconds() * 1000)),
        OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout,
    )


def start_dedupe(messages: DataFrame, output_path: str, checkpoint: str, available_now: bool = False,
                 trigger: str = "30 seconds", **kw):
    """Run the dedupe stream into a Parquet sink with its state in ``checkpoint``.

    Idle-state expiry is checked on every batch that brings data; batches
    without data are not scheduled (otherwise pending timeouts would keep an
    available-now run from ever finishing). The setting is captured by the
    query when it starts and restored for the session right after.
    """
    spark = messages.sparkSession
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        w = non_retries(messages, **kw).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
        return w.start(output_path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


RETRY_FREE_SQL = """
SELECT m.topic, m."partition", m."offset" FROM messages m
WHERE NOT EXISTS (
  SELECT 1 FROM messages e
  WHERE e.topic = m.topic AND e."partition" = m."partition" AND e."offset" < m."offset"
    AND e.key IS NOT DISTINCT FROM m.key AND e.value IS NOT DISTINCT FROM m.value
    AND e."timestamp" >= m."timestamp" - INTERVAL 15 MINUTE AND e."timestamp" <= m."timestamp")
"""
