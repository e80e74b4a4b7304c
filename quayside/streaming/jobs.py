"""Streaming jobs over the message export, run to completion (available-now) under the shared folder.

In production the same functions run against Kafka with a processing-time
trigger; here each job streams the exported records once and returns its
output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.messages import AVRO_TOPIC, JSON_TOPIC
from quayside.session import run_folder
from quayside.sources.messages import FileMessageSource, read_message_stream
from quayside.sources.tables import read_table, read_target
from quayside.streaming import bronze as B
from quayside.streaming.current import BUCKET, start_current_state
from quayside.streaming.dedupe import start_dedupe
from quayside.streaming.offsets import select_from_offsets
from quayside.streaming.windows import start_throughput_partials, throughput_from_partials

# Tags the bronze job spec sets on its table.
TAGS = {"project": "ledger-lake", "environment": "development", "owner": "data_team"}
EXPORT = "messages.parquet"
# Per-partition starting offsets of a new JSON-topic stream.
JSON_STARTS = {0: "earliest", 1: "earliest", 2: "earliest", 3: "earliest", 4: "latest", 5: 1000, 6: 1000, 7: 1000}


def export_source(folder: str, **kw) -> FileMessageSource:
    return FileMessageSource(folder=folder, pattern=EXPORT, **kw)


def bronze_stream_spec(spark: SparkSession, name: str, source, topic: str, quarantine: bool = False, table: str | None = None) -> B.StreamSpec:
    root = run_folder(spark, name)
    return B.StreamSpec(
        source=source, output_path=root + "/bronze", checkpoint=root + "/checkpoint", topic=topic,
        table=table, tags=TAGS, change_feed=True, quarantine_path=root + "/quarantine" if quarantine else None,
    )


def stream_json_to_bronze_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    spec = bronze_stream_spec(spark, "stream_json_to_bronze", export_source(folder), JSON_TOPIC, table=table)
    B.run_to_completion(B.start_json_bronze(spark, spec, available_now=True))
    return spark.read.parquet(spec.output_path)


def stream_avro_to_bronze_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    spec = bronze_stream_spec(spark, "stream_avro_to_bronze", export_source(folder), AVRO_TOPIC, quarantine=True, table=table)
    B.run_to_completion(B.start_avro_bronze(spark, spec, read_table(spark, folder, "schema_versions"), available_now=True))
    return read_target(spark, spec.output_path)


def stream_bronze_upsert_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The JSON topic's current state, one row per payload id."""
    spec = bronze_stream_spec(spark, "stream_bronze_upsert", export_source(folder), JSON_TOPIC, table=table)
    B.run_to_completion(start_current_state(spark, spec, available_now=True))
    return spark.read.parquet(spec.output_path).drop(BUCKET)


def dedupe_retried_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "dedupe_retried_messages")
    q = start_dedupe(read_message_stream(spark, export_source(folder)), root + "/out", root + "/checkpoint", available_now=True)
    B.run_to_completion(q)
    return spark.read.parquet(root + "/out")


def topic_throughput_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "topic_throughput_windows")
    q = start_throughput_partials(read_message_stream(spark, export_source(folder)), root + "/partials",
                                  root + "/checkpoint", available_now=True)
    B.run_to_completion(q)
    return throughput_from_partials(spark, root + "/partials")


def stream_start_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_from_offsets(read_table(spark, folder, "messages"), JSON_TOPIC, JSON_STARTS)
