"""Streaming jobs: bronze streams equal the batch decoders; offsets and retries match reference SQL."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators import messages as M
from quayside.sources.tables import  read_target
from quayside.streaming import dedupe
from quayside.streaming import jobs as S
from tests.conftest import assert_same_rows, duck, rows_of_spark


def test_retries_dropped_exactly(spark, sf_dir):
    assert_same_rows(S.dedupe_retried_messages_job(spark, sf_dir), duck(sf_dir), dedupe.RETRY_FREE_SQL, "dedupe")


def test_json_bronze_stream_equals_batch_decode(spark, sf_dir):
    streamed = S.stream_json_to_bronze_job(spark, sf_dir)
    assert streamed.where("Ingested_At IS NULL").count() == 0
    batch = M.decode_json(spark.read.parquet(f"{sf_dir}/messages.parquet")).drop("topic", "partition", "offset")
    assert rows_of_spark(streamed.drop("Ingested_At")) == rows_of_spark(batch)


def test_avro_bronze_stream_keeps_good_rows_and_tombstones(spark, sf_dir):
    msgs, reg = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("messages", "schema_versions"))
    streamed = S.stream_avro_to_bronze_job(spark, sf_dir)
    dec = M.decoded_avro(spark, msgs, reg)
    fields = [c for c in streamed.columns if c != "Ingested_At"]
    want = dec.where(F.col("_good") | F.col("value").isNull()).select(*fields)
    assert rows_of_spark(streamed.select(*fields)) == rows_of_spark(want)
