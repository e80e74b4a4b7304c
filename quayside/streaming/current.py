"""Keep a current-state table of a JSON topic: one row per payload id, merged batch by batch.

An id's row comes from its latest message, by offset and then partition, so
neither the batches' borders nor a batch merged twice change the table. On Delta
a batch is one ``MERGE``. On Parquet the table is partitioned by a hash of the id
and a batch rewrites the buckets that it touches; the merged buckets are first
written in full under the checkpoint, so a batch cut off while it replaces them
is finished from there when the stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.json_payload import ACTIVITY_JSON_FIELDS, decode_json_values
from quayside.sinks.catalog import register_table
from quayside.sources.files import file_system
from quayside.sources.messages import read_message_stream
from quayside.streaming.bronze import STAMP, StreamSpec

KEY, BUCKET = "id", "id_bucket"
#: Buckets of a Parquet table: choose as many as keep one bucket to a few hundred MB.
BUCKETS = 16


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: that of the greatest offset, then partition."""
    rest = [c for c in rows.columns if c not in (KEY, "offset", "partition")]
    best = rows.groupBy(KEY).agg(F.max(F.struct("offset", "partition", F.struct(*rest).alias("r"))).alias("m"))
    return best.select(*[F.col(c if c == KEY else f"m.{c}" if c in ("offset", "partition") else f"m.r.{c}").alias(c) for c in rows.columns])


def _merge_delta(batch: DataFrame, table: str) -> None:
    batch.createOrReplaceTempView("latest_messages")
    batch.sparkSession.sql(f"""
        MERGE INTO {table} t USING latest_messages s ON t.{KEY} = s.{KEY}
        WHEN MATCHED AND (s.offset, s.partition) > (t.offset, t.partition) THEN UPDATE SET *
        WHEN NOT MATCHED THEN INSERT *""")


def _merge_parquet(batch: DataFrame, path: str, merged_path: str) -> None:
    spark = batch.sparkSession
    filesystem, merged = file_system(merged_path)
    left_over = filesystem.get_file_info(f"{merged}/_SUCCESS").is_file
    if not left_over:
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]  # at most one row per bucket
        current = spark.read.schema(batch.schema).parquet(path).where(F.col(BUCKET).isin(touched))
        latest_per_id(current.unionByName(batch)).write.mode("overwrite").parquet(merged_path)
    (spark.read.schema(batch.schema).parquet(merged_path).repartition(BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
    if not left_over:
        filesystem.delete_dir(merged)


def start_current_state(spark: SparkSession, spec: StreamSpec, buckets: int = BUCKETS, available_now: bool = False) -> StreamingQuery:
    """Start merging good messages of the topic into the table at ``spec.output_path``.

    Messages that are not good, or have no id, change nothing. ``buckets`` must stay
    the same for the life of a table. Delta needs ``spec.table``, the name to merge into.
    """
    messages = read_message_stream(spark, spec.source).where(F.col("topic") == spec.topic).select("value", "partition", "offset")
    names = [f.name for f in ACTIVITY_JSON_FIELDS]
    rows = decode_json_values(messages).where(F.col("_good") & F.col(KEY).isNotNull()).select(
        *names, "partition", "offset", F.current_timestamp().alias(STAMP),
        F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int").alias(BUCKET),
    )
    if spec.format != "delta":
        # An empty write makes the folder that the first batch reads.
        spark.createDataFrame([], rows.schema).write.mode("append").partitionBy(BUCKET).parquet(spec.output_path)
    if spec.table:
        register_table(spark, spec.table, spec.output_path, spec.format, tags=spec.tags, change_feed=spec.change_feed,
                       schema=rows.schema, partition_by=(BUCKET,))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if spec.format == "delta":
            return _merge_delta(latest_per_id(batch), spec.table)
        _merge_parquet(latest_per_id(batch), spec.output_path, f"{spec.checkpoint}/merged/batch={batch_id}")
        if spec.table:
            batch.sparkSession.catalog.recoverPartitions(spec.table)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", spec.checkpoint + "/stream")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=spec.trigger)).start()

