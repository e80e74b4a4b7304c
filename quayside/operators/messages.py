"""Message-stream records: decoding, quarantine and topic analytics.

Records carry the stream source's columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``). The JSON topic is
decoded JVM-side against its declared schema; the Avro topic is decoded with the
writer schema each message names in its registry header. Every function works
the same on a batch read of an export and on a streaming read.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import iso_utc_timestamp, utc_date
from quayside.functions.avro import WriterSchema, decode_bodies, header_magic, header_schema_id, reader_fields
from quayside.functions.json_payload import ACTIVITY_JSON_FIELDS, decode_json_values, json_type_name, parsed_json
from quayside.functions.names import normalized
from quayside.functions.ordering import running_max_before, top_k_per_group
from quayside.operators.registry import newest_schema, registry_schemas
from quayside.session import stored
from quayside.sources.tables import read_table

JSON_TOPIC = "acct.activity.json"
AVRO_TOPIC = "acct.activity.avro"
AVRO_SUBJECT = "acct.activity.avro-value"

POSITION = ["topic", "partition", "offset"]
JSON_FIELD_NAMES = [f.name for f in ACTIVITY_JSON_FIELDS]


# --------------------------------------------------------------------------- decoding


def decode_json_messages(messages: DataFrame, topic: str = JSON_TOPIC) -> DataFrame:
    """Every message of the JSON topic with its declared fields, ``_good`` and ``_corrupt_record``."""
    return decode_json_values(messages.where(F.col("topic") == topic))


def decode_avro_messages(
    messages: DataFrame,
    writer_schemas: dict[int, str],
    reader_schema: str,
    topic: str = AVRO_TOPIC,
) -> DataFrame:
    """Every message of the Avro topic with ``schema_id``, the reader fields, ``_good`` and ``_reason``.

    ``_reason`` is null for good messages and tombstones, else ``bad_magic_byte``,
    ``unknown_schema_id`` or ``bad_avro_body`` (checked in that order). Fields
    follow ``reader_schema``; fields the writer lacks are null. The header is
    read JVM-side; only values with a sound one go through the decoder, in Arrow batches.
    """
    fields = reader_fields(reader_schema)
    decoders = {i: w for i, w in ((i, _writer(text)) for i, text in writer_schemas.items()) if w}

    @F.arrow_udf(", ".join(f"`{n}` {t}" for n, t in [*fields, ("_good", "boolean")]))
    def bodies(values: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return decode_bodies(values, schema_ids, decoders, fields)

    value, schema_id = F.col("value"), F.col("schema_id")
    reason = (
        F.when(F.coalesce(header_magic(value) != 0, F.lit(True)), "bad_magic_byte")
        .when(~F.coalesce(schema_id.isin(*writer_schemas), F.lit(False)), "unknown_schema_id")
        .when(~schema_id.isin(*decoders), "bad_avro_body")
    )
    framed = messages.where(F.col("topic") == topic).withColumn("schema_id", header_schema_id(value)).select(
        *POSITION, "timestamp", "key", "value", "schema_id", F.when(value.isNotNull(), reason).alias("_reason"),
    )
    # Not deterministic to the optimizer, so that no filter on a field decodes the bodies once more.
    decoded = framed.withColumn("_body", bodies.asNondeterministic()(F.when(F.col("_reason").isNull(), value), schema_id))
    damaged = F.col("value").isNotNull() & ~F.col("_good")
    return decoded.select(*POSITION, "timestamp", "key", "value", "schema_id", "_body.*", "_reason").withColumn(
        "_reason", F.coalesce("_reason", F.when(damaged, "bad_avro_body"))
    )


def _writer(schema: str) -> WriterSchema | None:
    """The decoder of a registered schema; none if the schema describes no record."""
    try:
        return WriterSchema(schema)
    except ValueError:
        return None


def decoded_avro(spark: SparkSession, messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Decode the Avro topic with the registry read once, up front."""
    writers, reader = registry_schemas(schema_versions), newest_schema(schema_versions, AVRO_SUBJECT)
    return decode_avro_messages(messages, writers, reader)


def good_and_bad(spark: SparkSession, messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Both topics in one frame of common columns.

    Columns: position, ``timestamp``, ``key``, ``value``, ``good``, ``reason``,
    and the decoded ``id``, ``account``, ``kind``, ``amount`` and ``occurred_at``
    (a timestamp; JSON text that does not read as ISO-8601 gives null).
    """
    js = decode_json_messages(messages).select(
        *POSITION, "timestamp", "key", "value",
        F.col("_good").alias("good"),
        F.when(F.col("value").isNotNull() & ~F.col("_good"), F.lit("bad_json")).alias("reason"),
        "id", "account", "kind", "amount",
        iso_utc_timestamp("occurred_at").alias("occurred_at"),
    )
    av = decoded_avro(spark, messages, schema_versions)
    common = [
        (F.col(n) if n in av.columns else F.lit(None)).cast(t).alias(n)
        for n, t in (("id", "bigint"), ("account", "string"), ("kind", "string"), ("amount", "double"), ("occurred_at", "timestamp"))
    ]
    av = av.select(
        *POSITION, "timestamp", "key", "value",
        F.col("_good").alias("good"), F.col("_reason").alias("reason"), *common,
    )
    return js.unionByName(av)


def payload_to_string(messages: DataFrame) -> DataFrame:
    """Keep only the payload, as text (key, topic, partition, offset and timestamp dropped)."""
    return messages.select(F.col("value").cast("string").alias("value"))


def decode_json(messages: DataFrame) -> DataFrame:
    """JSON topic messages with position, declared fields and the text of bad ones."""
    return decode_json_messages(messages).select(*POSITION, *JSON_FIELD_NAMES, "_corrupt_record")


def decode_avro(spark: SparkSession, messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Good Avro messages with position, header schema id and decoded fields."""
    dec = decoded_avro(spark, messages, schema_versions)
    fields = [n for n, _ in reader_fields(newest_schema(schema_versions, AVRO_SUBJECT))]
    return dec.where("_good").select(*POSITION, "schema_id", *fields)


def quarantine_bad_messages(spark: SparkSession, messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Every non-null value that cannot be decoded, with its position, bytes and reason."""
    return good_and_bad(spark, messages, schema_versions).where(F.col("reason").isNotNull()).select(
        *POSITION, "timestamp", "value", "reason"
    )


# --------------------------------------------------------------------------- payload analytics


def duplicate_payload_ids(spark, messages, schema_versions) -> DataFrame:
    """Payload ids carried by several good messages; ``identical`` when all copies are byte-equal."""
    return (
        good_and_bad(spark, messages, schema_versions)
        .where(F.col("good") & F.col("id").isNotNull())
        .groupBy("topic", "id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("value").alias("_lo"), F.max("value").alias("_hi"))
        .where(F.col("copies") >= 2)
        .select("topic", "id", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))
    )


# Offsets per block when a per-partition order is split into pieces.
OFFSET_BLOCK = 1 << 16


def out_of_order_events(spark, messages, schema_versions) -> DataFrame:
    """Events arriving after a later event of the same account in the same partition."""
    events = good_and_bad(spark, messages, schema_versions).where(
        F.col("good") & F.col("account").isNotNull() & F.col("occurred_at").isNotNull()
    ).select(*POSITION, "account", "occurred_at")
    events = stored(events, "event_times")  # read twice below, decoded once
    with_prev = running_max_before(
        events, ["topic", "partition", "account"], ["offset"], "occurred_at",
        block=F.floor(F.col("offset") / OFFSET_BLOCK),
    )
    return with_prev.where(F.col("prev_max") > F.col("occurred_at")).select(
        *POSITION, "account", "occurred_at",
        ((F.unix_micros("prev_max") - F.unix_micros("occurred_at")) / 1e6).alias("behind_seconds"),
    )


def stream_event_counts_by_kind(spark, messages, schema_versions) -> DataFrame:
    """Good events and amount totals per topic and normalised kind."""
    return (
        good_and_bad(spark, messages, schema_versions)
        .where("good")
        .groupBy("topic", normalized("kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"))
    )


def payload_quality_by_day(spark, messages, schema_versions) -> DataFrame:
    """Daily counts per topic of tombstones, undecodable values, missing amounts and odd kinds."""
    m = good_and_bad(spark, messages, schema_versions)
    good = F.col("good")
    return m.groupBy("topic", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.count(F.when(F.col("value").isNotNull() & ~good, 1)).alias("bad"),
        F.count(F.when(good & F.col("amount").isNull(), 1)).alias("no_amount"),
        F.count(F.when(good & F.col("kind").isNotNull() & (F.col("kind") != normalized("kind")), 1)).alias("odd_kind"),
    )


def account_daily_activity(spark, messages, schema_versions) -> DataFrame:
    """Daily events and amounts per account, counting each payload id once per topic."""
    events = (
        good_and_bad(spark, messages, schema_versions)
        .where(F.col("good") & F.col("id").isNotNull() & F.col("account").isNotNull() & F.col("occurred_at").isNotNull())
        .groupBy("topic", "id")
        .agg(F.min(F.struct("offset", "partition", "account", "occurred_at", "amount")).alias("e"))
    )
    return events.groupBy(F.col("e.account").alias("account"), utc_date("e.occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("e.amount").alias("amount_sum")
    )


def lateness_quantiles(spark, messages, schema_versions, accuracy: int = 10_000) -> DataFrame:
    """Per topic and arrival day: how far arrival lags the payload's event time (p50, p90, p99)."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("occurred_at")) / 1e6
    q = (
        good_and_bad(spark, messages, schema_versions)
        .where(F.col("good") & F.col("occurred_at").isNotNull())
        .groupBy("topic", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("q"))
    )
    return q.select("topic", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def infer_payload_schema(messages: DataFrame, topic: str = JSON_TOPIC) -> DataFrame:
    """Field names (``parent.child`` inside objects), how many objects have each, and their JSON types.

    A first pass finds how deep the payloads are nested; the second lists each
    payload's fields level by level and counts them all at once.
    """
    objects = messages.where(F.col("topic") == topic).select(parsed_json("value").alias("v")).where(
        F.schema_of_variant("v").startswith("OBJECT")
    )
    depth = objects.agg(F.max(F.size(F.split(F.schema_of_variant("v"), "OBJECT<")) - 1)).first()[0] or 0
    members = lambda v: F.coalesce(
        F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")),
        F.array().cast("array<struct<key:string,value:variant>>"),
    )
    levels = objects.select(members(F.col("v")).alias("l0"))
    for i in range(1, depth):
        inner = lambda e: F.transform(
            F.when(F.schema_of_variant(e["value"]).startswith("OBJECT"), members(e["value"])).otherwise(
                F.array().cast("array<struct<key:string,value:variant>>")
            ),
            lambda c: F.struct(F.concat_ws(".", e["key"], c["key"]).alias("key"), c["value"].alias("value")),
        )
        levels = levels.withColumn(f"l{i}", F.flatten(F.transform(f"l{i - 1}", inner)))
    found = [F.transform(c, lambda e: F.struct(e["key"].alias("field"), json_type_name(F.schema_of_variant(e["value"])).alias("json_type"))) for c in levels.columns]
    return levels.select(F.inline(F.concat(*found))).groupBy("field").agg(
        F.count(F.lit(1)).alias("present"), F.array_sort(F.collect_set("json_type")).alias("json_types")
    )


def declared_fields(fields=ACTIVITY_JSON_FIELDS, prefix: str = "") -> list[tuple[str, str]]:
    """(path, JSON type) of every declared field, children as ``parent.child``."""
    out = []
    for f in fields:
        out.append((prefix + f.name, f.json_type))
        out += declared_fields(f.children, prefix + f.name + ".")
    return out


def payload_schema_drift(messages: DataFrame, topic: str = JSON_TOPIC, fields=ACTIVITY_JSON_FIELDS) -> DataFrame:
    """Observed payload fields against the declared schema.

    status is ``undeclared`` (seen, not declared), ``never_seen`` (declared,
    never present), ``type_mismatch`` (seen with a JSON type other than the
    declared one or null; integers count as numbers) or ``ok``.
    """
    spark = messages.sparkSession
    observed = infer_payload_schema(messages, topic)
    declared = spark.createDataFrame(declared_fields(fields), "field string, declared_type string")
    joined = observed.join(F.broadcast(declared), "field", "full_outer")
    allowed = F.when(F.col("declared_type") == "number", F.array(F.lit("number"), F.lit("integer"), F.lit("null"))).otherwise(
        F.array(F.col("declared_type"), F.lit("null"))
    )
    status = (
        F.when(F.col("declared_type").isNull(), "undeclared")
        .when(F.col("present").isNull(), "never_seen")
        .when(F.size(F.array_except("json_types", allowed)) > 0, "type_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "field", "declared_type", F.col("json_types").alias("observed_types"),
        F.coalesce(F.col("present"), F.lit(0)).cast("bigint").alias("present"), status.alias("status"),
    )


def payload_schema_drift_job(spark, folder):
    return payload_schema_drift(read_table(spark, folder, "messages"))


# --------------------------------------------------------------------------- record-level analytics


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Offset range, row and distinct-offset counts, and gaps per topic partition."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("messages"), F.countDistinct("offset").alias("distinct_offsets"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
    )


def approx_distinct_keys(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Messages (exact) and distinct non-null keys (sketch estimate) per topic and UTC day.

    One pass, no shuffle of keys: each task builds a DataSketches HLL sketch per
    (topic, day) and sketches merge. At ``lg_k`` 14 small days stay in the
    sketch's exact list mode and large ones carry about 0.8% relative error, so
    estimates hold a 5% bound. (Spark's HyperLogLog++ at rsd 0.01 drifted by a
    whole key on days with ~19 keys.)
    """
    return messages.groupBy("topic", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).alias("keys_approx"),
    )


def hot_keys_topk(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest keys per topic (ties by key bytes), ranked from 1."""
    counts = messages.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    top = top_k_per_group(counts, ["topic"], [F.col("messages").desc(), F.col("key").asc()], k, ["key"])
    return top.select("topic", F.col("rank").cast("int").alias("rank"), F.col("key").cast("string").alias("key"), "messages")


def topic_latest_per_key(messages: DataFrame) -> DataFrame:
    """Compacted view: the latest message per (topic, partition, key), tombstoned keys removed."""
    latest = (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max(F.struct("offset", "value")).alias("m"))
    )
    return latest.where(F.col("m.value").isNotNull()).select(
        "topic", "partition", "key", F.col("m.offset").alias("offset"), F.col("m.value").alias("value")
    )


def key_partition_consistency(messages: DataFrame) -> DataFrame:
    """Keys seen in more than one partition of a topic."""
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.array_sort(F.collect_set("partition")).alias("partitions"))
        .where(F.size("partitions") >= 2)
    )


def oversized_messages(messages: DataFrame, limit_bytes: int = 1024) -> DataFrame:
    """Messages whose value is longer than ``limit_bytes``."""
    size = F.octet_length("value")
    return messages.where(size > limit_bytes).select(*POSITION, size.cast("bigint").alias("bytes"))


def heavy_hitter_keys_approx(messages: DataFrame, share: float = 0.01, counters: int = 999) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed messages, in one bounded-memory pass.

    Each task keeps a Misra-Gries summary of at most ``counters`` keys per topic
    (merging one Arrow batch at a time), the summaries are summed per key and
    pruned once more per topic. Estimates undercount by at most
    ``N / (counters + 1)``; keys are reported when their estimate reaches
    ``share * N`` minus that bound, so every key at or above the share is
    reported and none below ``share * N - 2N/(counters+1)`` can be.
    """
    k = counters

    def summarize(batches):
        summary: dict[tuple[str, bytes], int] = {}
        totals: dict[str, int] = {}
        for pdf in batches:
            counts = pdf.groupby(["topic", "key"], sort=False).size()
            for (topic, key), n in counts.items():
                summary[(topic, key)] = summary.get((topic, key), 0) + int(n)
                totals[topic] = totals.get(topic, 0) + int(n)
            summary = _prune(summary, k)
        rows = [(t, key, n, False) for (t, key), n in summary.items()]
        rows += [(t, None, n, True) for t, n in totals.items()]
        yield pd.DataFrame(rows, columns=["topic", "key", "n", "total"])

    parts = messages.where(F.col("key").isNotNull()).select("topic", "key").mapInPandas(
        summarize, "topic string, key binary, n bigint, total boolean"
    )
    totals = parts.where("total").groupBy("topic").agg(F.sum("n").alias("topic_total"))
    merged = parts.where(~F.col("total")).groupBy("topic", "key").agg(F.sum("n").alias("n"))
    cut = (
        top_k_per_group(merged, ["topic"], [F.col("n").desc(), F.col("key").asc()], k + 1, ["key"])
        .where(F.col("rank") == k + 1)
        .select("topic", F.col("n").alias("cut"))
    )
    est = (
        merged.join(cut, "topic", "left")
        .withColumn("n", F.col("n") - F.coalesce(F.col("cut"), F.lit(0)))
        .where(F.col("n") > 0)
        .join(totals, "topic")
    )
    bound = F.col("topic_total") / F.lit(k + 1)
    return est.where(F.col("n") >= F.col("topic_total") * F.lit(share) - bound).select(
        "topic", F.col("key").cast("string").alias("key"),
        F.round(F.col("n") + bound / 2).cast("bigint").alias("messages_approx"),
    )


def _prune(summary: dict, k: int) -> dict:
    """Misra-Gries reduction per topic: keep at most ``k`` counters per topic."""
    by_topic: dict[str, list] = {}
    for (t, key), n in summary.items():
        by_topic.setdefault(t, []).append((n, key))
    out = {}
    for t, items in by_topic.items():
        if len(items) > k:
            items.sort(key=lambda x: -x[0])
            cut = items[k][0]
            items = [(n - cut, key) for n, key in items[:k] if n - cut > 0]
        for n, key in items:
            out[(t, key)] = n
    return out


# --------------------------------------------------------------------------- jobs over the input tables


def _m(spark, folder):
    return read_table(spark, folder, "messages")


def _ms(spark, folder):
    return read_table(spark, folder, "messages"), read_table(spark, folder, "schema_versions")


def decode_json_job(spark, folder):
    return decode_json(_m(spark, folder))


def decode_avro_job(spark, folder):
    return decode_avro(spark, *_ms(spark, folder))


def quarantine_bad_messages_job(spark, folder):
    return quarantine_bad_messages(spark, *_ms(spark, folder))


def duplicate_payload_ids_job(spark, folder):
    return duplicate_payload_ids(spark, *_ms(spark, folder))


def out_of_order_events_job(spark, folder):
    return out_of_order_events(spark, *_ms(spark, folder))


def stream_event_counts_by_kind_job(spark, folder):
    return stream_event_counts_by_kind(spark, *_ms(spark, folder))


def payload_quality_by_day_job(spark, folder):
    return payload_quality_by_day(spark, *_ms(spark, folder))


def account_daily_activity_job(spark, folder):
    return account_daily_activity(spark, *_ms(spark, folder))


def lateness_quantiles_job(spark, folder):
    return lateness_quantiles(spark, *_ms(spark, folder))


def infer_payload_schema_job(spark, folder):
    return infer_payload_schema(_m(spark, folder))


def offset_coverage_job(spark, folder):
    return offset_coverage(_m(spark, folder))


def approx_distinct_keys_job(spark, folder):
    return approx_distinct_keys(_m(spark, folder))


def hot_keys_topk_job(spark, folder):
    return hot_keys_topk(_m(spark, folder))


def heavy_hitter_keys_approx_job(spark, folder):
    return heavy_hitter_keys_approx(_m(spark, folder))


def topic_latest_per_key_job(spark, folder):
    return topic_latest_per_key(_m(spark, folder))


def key_partition_consistency_job(spark, folder):
    return key_partition_consistency(_m(spark, folder))


def oversized_messages_job(spark, folder):
    return oversized_messages(_m(spark, folder))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

OFFSET_COVERAGE_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM messages GROUP BY ALL
"""

HOT_KEYS_TOPK_SQL = """
SELECT topic, rank::INT AS rank, decode(key) AS key, messages FROM (
  SELECT topic, key, messages, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank
  FROM (SELECT topic, key, count(*) AS messages FROM messages WHERE key IS NOT NULL GROUP BY topic, key))
WHERE rank <= 10
"""

TOPIC_LATEST_PER_KEY_SQL = """
SELECT topic, "partition", key, "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

KEY_PARTITION_CONSISTENCY_SQL = """
SELECT topic, key, list_sort(list(DISTINCT "partition")) AS partitions
FROM messages WHERE key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT "partition") >= 2
"""

OVERSIZED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", octet_length(value)::BIGINT AS bytes FROM messages WHERE octet_length(value) > 1024
"""
