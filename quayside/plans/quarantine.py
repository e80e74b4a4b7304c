"""Load Avro messages into bronze with a quarantine beside it, and replay the quarantine later.

A message lands in quarantine when its schema is not registered yet, or its bytes
are damaged. Once the registry knows more schemas, a replay moves what can now be
decoded to bronze and leaves the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.avro import reader_fields
from quayside.operators.messages import AVRO_SUBJECT, POSITION, decode_avro_messages
from quayside.operators.registry import newest_schema, registry_schemas
from quayside.session import run_folder
from quayside.sinks.bronze import run_clock, stamp
from quayside.sources.tables import read_table

HELD = [*POSITION, "timestamp", "key", "value"]


def _decoded(messages: DataFrame, writers: dict[int, str], reader: str) -> DataFrame:
    """Decoded once and written down, as several outputs are taken from it."""
    spark = messages.sparkSession
    decoded = decode_avro_messages(messages, writers, reader)
    path = run_folder(spark, "decoded") + "/messages"
    decoded.write.parquet(path)
    return spark.read.schema(decoded.schema).parquet(path)


def load_with_quarantine(messages: DataFrame, known: DataFrame, reader: str, bronze_path: str, quarantine_path: str) -> None:
    """Append messages that the ``known`` schemas decode to bronze, and the others to quarantine; tombstones to neither."""
    decoded = _decoded(messages, registry_schemas(known), reader)
    fields = [n for n, _ in reader_fields(reader)]
    stamp(decoded.where("_good").select(*POSITION, *fields), "Ingested_At", run_clock()).write.mode("append").parquet(bronze_path)
    decoded.where("_reason IS NOT NULL").select(*HELD).write.mode("append").parquet(quarantine_path)


def replay_quarantine(spark: SparkSession, schema_versions: DataFrame, reader: str, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Decode the quarantined messages again; one row for each, with its fields or the reason it stays.

    Bronze takes recovered messages that it lacks, so a replay cut off before the
    quarantine was replaced can be run again.
    """
    decoded = _decoded(spark.read.parquet(quarantine_path), registry_schemas(schema_versions), reader)
    fields = [n for n, _ in reader_fields(reader)]
    recovered = decoded.where("_good").select(*POSITION, *fields)
    new = recovered.join(spark.read.parquet(bronze_path).select(*POSITION), POSITION, "left_anti")
    stamp(new, "Ingested_At", run_clock()).write.mode("append").parquet(bronze_path)
    decoded.where("_reason IS NOT NULL").select(*HELD).write.mode("overwrite").parquet(quarantine_path)
    return decoded.select(*POSITION, F.col("_reason").alias("reason"), *fields)


FIRST_LOAD = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def replay_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Avro topic with the schemas registered before ``FIRST_LOAD``, then replay with all of them."""
    messages, schemas = read_table(spark, folder, "messages"), read_table(spark, folder, "schema_versions")
    reader = newest_schema(schemas, AVRO_SUBJECT)
    root = run_folder(spark, "replay_quarantine")
    paths = f"{root}/bronze", f"{root}/quarantine"
    load_with_quarantine(messages, schemas.where(F.col("registered_at") < F.lit(FIRST_LOAD).cast("timestamp")), reader, *paths)
    return replay_quarantine(spark, schemas, reader, *paths)
