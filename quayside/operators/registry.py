"""Schema registry: newest schema per subject, version diffs, and Avro header audits.

The registry is a table ``(schema_id, subject, version, schema, registered_at)``
of Avro record schemas as JSON. It is small and fixed-size, so the decoders
read it once at start-up rather than per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from quayside.functions.joins import bounded_broadcast
from quayside.sources.tables import read_table


def resolve_schema(schema_versions: DataFrame) -> DataFrame:
    """The schema a new stream decodes with: each subject's highest version (ties: higher id)."""
    newest = schema_versions.groupBy("subject").agg(F.max(F.struct("version", "schema_id", "schema")).alias("s"))
    return newest.select("subject", "s.version", "s.schema_id", "s.schema")


def newest_schema(schema_versions: DataFrame, subject: str) -> str:
    """Schema text of the newest version of ``subject`` (one small lookup on the driver)."""
    row = resolve_schema(schema_versions.where(F.col("subject") == subject)).first()
    if row is None:
        raise LookupError(f"subject {subject!r} is not in the registry")
    return row["schema"]


def registry_schemas(schema_versions: DataFrame) -> dict[int, str]:
    """All writer schemas by id, read once."""
    rows = schema_versions.select("schema_id", "schema").collect()
    return {int(r["schema_id"]): r["schema"] for r in rows}


def schema_version_diffs(schema_versions: DataFrame) -> DataFrame:
    """Per subject and version: top-level fields added, removed and retyped since the next lower version."""
    fields = F.try_variant_get(F.try_parse_json("schema"), "$.fields", "array<struct<name:string,type:variant>>")
    per_version = schema_versions.select(
        "subject",
        "version",
        F.transform(fields, lambda f: f["name"]).alias("names"),
        F.map_from_entries(F.transform(fields, lambda f: F.struct(f["name"], F.to_json(f["type"])))).alias("types"),
    )
    w = Window.partitionBy("subject").orderBy("version")
    paired = per_version.select(
        "subject", "version", "names", "types",
        F.lag("names").over(w).alias("old_names"), F.lag("types").over(w).alias("old_types"),
        F.lag("version").over(w).alias("old_version"),
    ).where(F.col("old_version").isNotNull())
    common = F.array_intersect("names", "old_names")
    return paired.select(
        "subject",
        "version",
        F.array_sort(F.array_except("names", "old_names")).alias("added"),
        F.array_sort(F.array_except("old_names", "names")).alias("removed"),
        F.array_sort(
            F.filter(common, lambda n: ~F.element_at("types", n).eqNullSafe(F.element_at("old_types", n)))
        ).alias("changed"),
    )


def resolve_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_schema(read_table(spark, folder, "schema_versions"))


def schema_version_diffs_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_version_diffs(read_table(spark, folder, "schema_versions"))


RESOLVE_SCHEMA_SQL = """
SELECT subject, version, schema_id, schema FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC, schema_id DESC) AS rn FROM schema_versions)
WHERE rn = 1
"""

SCHEMA_VERSION_DIFFS_SQL = """
WITH f AS (
  SELECT subject, version, unnest(from_json(json_extract(schema, '$.fields'), '["json"]')) AS fld FROM schema_versions),
g AS (SELECT subject, version, fld->>'name' AS name, json(fld->'type')::VARCHAR AS type FROM f),
p AS (SELECT subject, version, lag(version) OVER (PARTITION BY subject ORDER BY version) AS prev FROM schema_versions)
SELECT p.subject, p.version,
  coalesce(list_sort((SELECT list(n.name) FROM g n WHERE n.subject = p.subject AND n.version = p.version
     AND NOT EXISTS (SELECT 1 FROM g o WHERE o.subject = p.subject AND o.version = p.prev AND o.name = n.name))), []::VARCHAR[]) AS added,
  coalesce(list_sort((SELECT list(o.name) FROM g o WHERE o.subject = p.subject AND o.version = p.prev
     AND NOT EXISTS (SELECT 1 FROM g n WHERE n.subject = p.subject AND n.version = p.version AND o.name = n.name))), []::VARCHAR[]) AS removed,
  coalesce(list_sort((SELECT list(n.name) FROM g n JOIN g o ON o.subject = n.subject AND o.name = n.name
     WHERE n.subject = p.subject AND n.version = p.version AND o.version = p.prev AND o.type <> n.type)), []::VARCHAR[]) AS changed
FROM p WHERE p.prev IS NOT NULL
"""

AVRO_HEADER_AUDIT_SQL = """
WITH h AS (
  SELECT CASE WHEN octet_length(value) >= 1 THEN ('0x' || substr(hex(value), 1, 2))::INT END AS magic,
         CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS u
  FROM messages WHERE topic = 'acct.activity.avro' AND value IS NOT NULL)
SELECT h.magic, (CASE WHEN h.u >= 2147483648 THEN h.u - 4294967296 ELSE h.u END)::INT AS schema_id,
       count(*) AS messages, any_value(r.subject) AS subject, any_value(r.version) AS version
FROM h LEFT JOIN schema_versions r
  ON r.schema_id = (CASE WHEN h.u >= 2147483648 THEN h.u - 4294967296 ELSE h.u END)
GROUP BY 1, 2
"""
