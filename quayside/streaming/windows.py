"""Hourly event-time throughput per topic as a streaming aggregate.

No watermark is set, so no message is ever dropped as late. Two forms:

* ``start_throughput`` — a complete-mode streaming aggregate; each trigger
  rewrites the result. Simple, but its state keeps every window forever.
* ``start_throughput_partials`` — each micro-batch aggregates itself and writes
  its per-window counts and distinct keys under its own ``batch_id`` (replayed
  batches overwrite their own output, so results stay exact). No streaming
  state is kept; ``throughput_from_partials`` combines the partials on demand.
  This is the form for long-running, high-volume topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def throughput_windows(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Messages, value bytes and distinct non-null keys per topic and tumbling window."""
    return (
        messages.groupBy("topic", F.window("timestamp", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
            F.size(F.collect_set("key")).cast("bigint").alias("distinct_keys"),
        )
        .select("topic", F.col("w.start").alias("window_start"), "messages", "bytes", "distinct_keys")
    )


def start_throughput(messages: DataFrame, output_path: str, checkpoint: str, available_now: bool = False,
                     trigger: str = "30 seconds"):
    """Maintain the throughput table at ``output_path``, replaced on every trigger."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    w = throughput_windows(messages).writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def _window_start(ts: str = "timestamp"):
    return F.window(ts, "1 hour").start


def start_throughput_partials(messages: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                              trigger: str = "30 seconds"):
    """Stream per-batch partial aggregates to ``root/counts`` and ``root/keys``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.select("topic", _window_start().alias("window_start"), "key",
                         F.coalesce(F.octet_length("value"), F.lit(0)).alias("n_bytes"))
        counts = b.groupBy("topic", "window_start").agg(
            F.count(F.lit(1)).alias("messages"), F.sum("n_bytes").cast("bigint").alias("bytes"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
        keys = b.where(F.col("key").isNotNull()).select("topic", "window_start", "key").distinct()
        keys.write.mode("overwrite").parquet(f"{root}/keys/batch_id={batch_id}")

    w = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def throughput_from_partials(spark, root: str) -> DataFrame:
    """Combine the partials: messages and bytes summed, keys counted distinct across batches."""
    counts = spark.read.parquet(f"{root}/counts").groupBy("topic", "window_start").agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
    keys = (
        spark.read.parquet(f"{root}/keys").select("topic", "window_start", "key").distinct()
        .groupBy("topic", "window_start").agg(F.count(F.lit(1)).alias("distinct_keys"))
    )
    return counts.join(keys, ["topic", "window_start"], "left").select(
        "topic", "window_start", "messages", "bytes", F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"))


THROUGHPUT_WINDOWS_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes, count(DISTINCT key) AS distinct_keys
FROM messages GROUP BY ALL
"""
