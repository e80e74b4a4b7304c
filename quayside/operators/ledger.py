"""Source table against its append-only bronze copy: marks, increments and reconciliation.

The source (``ledger_entries``) holds one current row per ``entry_id`` with a
``last_updated`` change column. The bronze table keeps every version an earlier
load appended, plus ``ingested_at``. An incremental load starts from the
*mark*, the largest change value already in bronze, and takes source rows
strictly above it; the reports here show what that rule loads, what it can
never load, and how the two tables differ.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quayside.sources.footers import newest_in_footers
from quayside.sources.tables import read_table, read_target

INITIAL_MARK = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
CHANGE_COLUMN = "last_updated"


@dataclass(frozen=True)
class Mark:
    """Where an incremental load starts: the value and whether it came from the target."""

    value: dt.datetime
    origin: str  # 'target' or 'initial'


def high_water_mark(
    target: DataFrame | None, column: str = CHANGE_COLUMN, initial: dt.datetime = INITIAL_MARK,
    at_least: dt.datetime | None = None, footers: bool = False,
) -> Mark:
    """Largest non-null change value of the target, else the initial value (one scalar aggregate).

    With ``footers``, for targets that are plain Parquet tables, the value comes
    from the files' footers. Where some don't tell, only rows above what the
    others say are read.

    ``at_least`` is a value the mark is known to reach (the previous run's
    mark). Only rows at or above it are aggregated, so file statistics skip
    the rest of the table; if none qualify, the whole table is read.
    """
    if target is None:
        return Mark(initial, "initial")
    value = None
    newest = newest_micros(column, local=_is_local(target, column))
    if footers:
        value, complete = newest_in_footers(target, column)
        if value is not None:
            if not complete:
                above = target.where(F.col(column) > _ts(utc_time(value), target, column)).agg(newest).first()[0]
                value = value if above is None else above
            return Mark(utc_time(value), "target")
        if complete:
            return Mark(initial, "initial")
    if at_least is not None:
        value = target.where(F.col(column) >= _ts(at_least, target, column)).agg(newest).first()[0]
    if value is None:
        value = target.agg(newest).first()[0]
    if value is None:
        return Mark(initial, "initial")
    return Mark(utc_time(value), "target")


def newest_micros(column: str, local: bool = False) -> Column:
    """The largest value of a timestamp column as microseconds, which no time zone shifts on the way to Python.

    ``local`` is for columns without a time zone: their times are taken as UTC.
    """
    if local:
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.max(column))
    return F.unix_micros(F.max(column).cast("timestamp"))


def _is_local(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, TimestampNTZType)


def utc_time(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def mark_frame(spark: SparkSession, mark: Mark) -> DataFrame:
    return spark.createDataFrame([(mark.value, mark.origin)], "mark timestamp, origin string")


def _ts(value: dt.datetime, df: DataFrame | None = None, column: str = CHANGE_COLUMN) -> Column:
    """``value`` as a literal, without a time zone if the change column of ``df`` has none."""
    if df is not None and _is_local(df, column):
        return F.lit(value.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp")


def increment(source: DataFrame, mark: Mark, column: str = CHANGE_COLUMN) -> DataFrame:
    """Source rows changed strictly after the mark; null change values never pass.

    The predicate is a plain column comparison, so it reaches the source scan
    (Parquet row-group statistics, or the database's WHERE over JDBC).
    """
    return source.where(F.col(column) > _ts(mark.value, source, column))


def lookback_increment(
    source: DataFrame, target: DataFrame | None, mark: Mark, lookback: dt.timedelta,
    key: str = "entry_id", column: str = CHANGE_COLUMN,
) -> DataFrame:
    """Rows above the mark, plus rows at or below it within ``lookback`` that the target lacks.

    A late-committed row is recognised by (key, change value) missing from the
    target; only the lookback window of the target is read for that anti-join.
    """
    lo = _ts(mark.value - lookback, source, column)
    hi = _ts(mark.value, source, column)
    window = source.where(F.col(column) >= lo)
    above = window.where(F.col(column) > hi)
    late = window.where(F.col(column) <= hi)
    if target is not None:
        seen = target.where((F.col(column) >= lo) & (F.col(column) <= hi)).select(key, column)
        late = late.join(seen, [key, column], "left_anti")
    return above.unionByName(late)


def late_rows_report(source: DataFrame, bronze: DataFrame, mark: Mark, key: str = "entry_id", column: str = CHANGE_COLUMN) -> DataFrame:
    """Source rows at or below the mark that bronze lacks: the strict filter will never load them."""
    behind = source.where(F.col(column).isNotNull() & (F.col(column) <= _ts(mark.value)))
    missing = behind.join(bronze.select(key, column), [key, column], "left_anti")
    secs = F.floor((F.unix_micros(_ts(mark.value)) - F.unix_micros(column)) / 1_000_000).cast("bigint")
    return missing.select(*source.columns, secs.alias("behind_mark_seconds"))


def null_change_rows(source: DataFrame, column: str = CHANGE_COLUMN) -> DataFrame:
    """Source rows whose change value is null, with the reason they are set aside."""
    return source.where(F.col(column).isNull()).withColumn("reason", F.lit("null_change_value"))


def latest_versions(bronze: DataFrame, key: str = "entry_id") -> DataFrame:
    """One row per key: greatest last_updated (null lowest), then latest ingested_at,
    greatest status, greatest amount (null lowest).

    A partial-then-final ``max`` over a struct whose leading fields are the
    ordering keys, so repeats collapse map-side before the shuffle on the key.
    """
    return newest_rows(bronze, key, ["last_updated", "ingested_at", "status", "amount"])


def newest_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, nulls lowest, text by code point; then by the other columns."""
    rest = [c for c in rows.columns if c not in order and c != key]
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in rows.columns if c != key]).select(*rows.columns)


def entry_history(source: DataFrame, bronze: DataFrame, key: str = "entry_id", column: str = CHANGE_COLUMN) -> DataFrame:
    """Every version of every entry with the time it held: ``valid_from`` up to, not including, ``valid_to``.

    Rows of both tables with one key and change value are one version; the source's
    values win over bronze's. A null change value is the oldest version, and the
    newest version of an entry has no end. One shuffle on the key serves both steps.
    """
    order = ["ingested_at", "status", "amount"]
    rest = [c for c in source.columns if c not in (key, column, *order)]
    both = source.withColumn("_of_source", F.lit(1)).unionByName(bronze.withColumn("_of_source", F.lit(0)), allowMissingColumns=True)
    versions = both.repartition(key).groupBy(key, column).agg(F.max(F.struct("_of_source", *order, *rest)).alias("_v"))
    following = F.lead(column).over(Window.partitionBy(key).orderBy(F.col(column).asc_nulls_first()))
    return versions.select(
        key, *[F.col(f"_v.{c}").alias(c) for c in source.columns if c not in (key, column)],
        F.col(column).alias("valid_from"), following.alias("valid_to"),
    )


def exact_duplicates(bronze: DataFrame) -> DataFrame:
    """Distinct rows stored two or more times (nulls equal), with their copy count."""
    return bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def load_reconciliation(source: DataFrame, bronze: DataFrame, key: str = "entry_id", column: str = CHANGE_COLUMN) -> DataFrame:
    """Entries per state: in_sync, stale, missing_in_bronze or deleted_at_source."""
    tagged = source.select(key, column, F.lit(1).alias("s"), F.lit(0).alias("b")).unionByName(
        bronze.select(key, column, F.lit(0).alias("s"), F.lit(1).alias("b"))
    )
    per_value = tagged.groupBy(key, column).agg(F.max("s").alias("s"), F.max("b").alias("b"))
    per_key = per_value.groupBy(key).agg(
        F.max("s").alias("s"), F.max("b").alias("b"), F.max(F.col("s") * F.col("b")).alias("both")
    )
    state = (
        F.when(F.col("b") == 0, "missing_in_bronze")
        .when(F.col("s") == 0, "deleted_at_source")
        .when(F.col("both") == 1, "in_sync")
        .otherwise("stale")
    )
    return per_key.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("entries"))


def deleted_at_source(source: DataFrame, bronze: DataFrame, key: str = "entry_id") -> DataFrame:
    """Entries in bronze that the source no longer has, with their last loaded version."""
    gone = bronze.join(source.select(key), key, "left_anti")
    return latest_versions(gone, key).select(key, "status", "last_updated", "ingested_at")


def partition_summary(bronze: DataFrame) -> DataFrame:
    """Per (entry_date, region) as stored: rows, entries, amount total and change range."""
    return bronze.groupBy("entry_date", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("entry_id").alias("entries"),
        F.sum("amount").alias("amount_sum"),
        F.min("last_updated").alias("first_change"),
        F.max("last_updated").alias("last_change"),
    )


def column_profile(source: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: null and non-null counts, approximate distinct values, min and max as text.

    All columns are profiled in one scan (one aggregate row), then unpivoted.
    Distinct values come from a DataSketches HLL sketch per column (``lg_k``
    14: about 0.8% relative error) over the value's text form, which is
    one-to-one for every column type here; sketches are compact binary
    buffers, cheap to merge across partitions.
    """
    aggs = []
    for i, c in enumerate(source.columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(col.cast("string"), lg_k)).alias(f"d{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
        ]
    wide = source.agg(F.count(F.lit(1)).alias("total"), *aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_nulls"), F.col(f"d{i}").alias("distinct_approx"),
                     F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(source.columns)
        ]
    )
    return wide.select("total", F.explode(entries).alias("e")).select(
        "e.column",
        (F.col("total") - F.col("e.non_nulls")).alias("nulls"),
        "e.non_nulls",
        "e.distinct_approx",
        "e.min_value",
        "e.max_value",
    )


def change_feed(bronze: DataFrame, start: dt.datetime, end: dt.datetime, stamp: str = "ingested_at") -> DataFrame:
    """Rows inserted in ``[start, end)`` of ingest time, each marked as an insert.

    An append-only bronze table's change feed is its rows by ingest time; the
    range predicate reaches the scan.
    """
    return bronze.where((F.col(stamp) >= _ts(start)) & (F.col(stamp) < _ts(end))).select(
        *bronze.columns, F.lit("insert").alias("_change_type"), F.col(stamp).alias("_commit_timestamp")
    )


def schema_changes(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Column-by-column comparison of two schemas (names case-insensitive, given in lower case)."""
    src = {f.name.lower(): f.dataType.simpleString() for f in incoming.schema.fields}
    tgt = {f.name.lower(): f.dataType.simpleString() for f in target.schema.fields}
    rows = []
    for name in list(tgt) + [n for n in src if n not in tgt]:
        s, t = src.get(name), tgt.get(name)
        change = "added" if t is None else "missing" if s is None else "same" if s == t else "type_changed"
        rows.append((name, s, t, change))
    spark = incoming.sparkSession
    return spark.createDataFrame(rows, "column string, source_type string, target_type string, change string")


def upsert_rows(current: DataFrame, changes: DataFrame, key: str = "entry_id") -> DataFrame:
    """Merge ``changes`` into ``current`` by key: a changed key takes its new row, others keep theirs.

    Both sides are shuffled once on the key; for each key the row from
    ``changes`` wins. Columns follow ``changes``; columns ``current`` lacks are null.
    """
    cols = changes.columns
    cur = current.select(*[(F.col(c) if c in current.columns else F.lit(None).cast(changes.schema[c].dataType)).alias(c) for c in cols])
    both = changes.select(*cols, F.lit(0).alias("_p")).unionByName(cur.select(*cols, F.lit(1).alias("_p")))
    rest = [c for c in cols if c != key]
    best = both.groupBy(key).agg(F.min(F.struct(F.col("_p"), F.struct(*rest).alias("r"))).alias("_w"))
    return best.select(key, *[F.col(f"_w.r.{c}").alias(c) for c in rest]).select(*cols)


# --------------------------------------------------------------------------- jobs over the input tables


def _pair(spark, folder):
    return read_table(spark, folder, "ledger_entries"), read_table(spark, folder, "ledger_bronze")


def high_water_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    return mark_frame(spark, high_water_mark(read_table(spark, folder, "ledger_bronze")))


def incremental_increment_job(spark: SparkSession, folder: str) -> DataFrame:
    source, bronze = _pair(spark, folder)
    return increment(source, high_water_mark(bronze))


def late_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    source, bronze = _pair(spark, folder)
    return late_rows_report(source, bronze, high_water_mark(bronze))


def bronze_latest_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(read_table(spark, folder, "ledger_bronze"))


def bronze_exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read_table(spark, folder, "ledger_bronze"))


def load_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_reconciliation(*_pair(spark, folder))


def deleted_at_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return deleted_at_source(*_pair(spark, folder))


def bronze_partition_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return partition_summary(read_table(spark, folder, "ledger_bronze"))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_table(spark, folder, "ledger_entries"))


def schema_evolution_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_changes(*_pair(spark, folder))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_MARK_SQL = "(SELECT coalesce(max(last_updated), TIMESTAMPTZ '2021-01-01 00:00:00+00') FROM ledger_bronze)"

HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(last_updated), TIMESTAMPTZ '2021-01-01 00:00:00+00') AS mark,
       CASE WHEN max(last_updated) IS NULL THEN 'initial' ELSE 'target' END AS origin
FROM ledger_bronze
"""

INCREMENTAL_INCREMENT_SQL = f"SELECT * FROM ledger_entries WHERE last_updated > {_MARK_SQL}"

LATE_ROWS_REPORT_SQL = f"""
SELECT s.*, floor((epoch_us({_MARK_SQL}) - epoch_us(s.last_updated)) / 1000000)::BIGINT AS behind_mark_seconds
FROM ledger_entries s
WHERE s.last_updated IS NOT NULL AND s.last_updated <= {_MARK_SQL}
  AND NOT EXISTS (SELECT 1 FROM ledger_bronze b WHERE b.entry_id = s.entry_id AND b.last_updated = s.last_updated)
"""

NULL_CHANGE_QUARANTINE_SQL = "SELECT *, 'null_change_value' AS reason FROM ledger_entries WHERE last_updated IS NULL"

BRONZE_LATEST_VERSION_SQL = """
SELECT entry_id, account_key, region, entry_date, status, amount, currency, memo, last_updated, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id
    ORDER BY last_updated DESC NULLS LAST, ingested_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
             account_key DESC NULLS LAST, region DESC NULLS LAST, entry_date DESC NULLS LAST, currency DESC NULLS LAST,
             memo DESC NULLS LAST) AS rn
  FROM ledger_bronze)
WHERE rn = 1
"""

BRONZE_EXACT_DUPLICATES_SQL = """
SELECT entry_id, account_key, region, entry_date, status, amount, currency, memo, last_updated, ingested_at, count(*) AS copies
FROM ledger_bronze GROUP BY ALL HAVING count(*) >= 2
"""

LOAD_RECONCILIATION_SQL = """
WITH ids AS (SELECT entry_id FROM ledger_entries UNION SELECT entry_id FROM ledger_bronze),
st AS (
  SELECT i.entry_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_bronze b WHERE b.entry_id = i.entry_id) THEN 'missing_in_bronze'
         WHEN NOT EXISTS (SELECT 1 FROM ledger_entries s WHERE s.entry_id = i.entry_id) THEN 'deleted_at_source'
         WHEN EXISTS (SELECT 1 FROM ledger_entries s JOIN ledger_bronze b ON b.entry_id = s.entry_id
                      AND b.last_updated IS NOT DISTINCT FROM s.last_updated WHERE s.entry_id = i.entry_id) THEN 'in_sync'
         ELSE 'stale' END AS state
  FROM ids i)
SELECT state, count(*) AS entries FROM st GROUP BY state
"""

DELETED_AT_SOURCE_SQL = f"""
SELECT entry_id, status, last_updated, ingested_at FROM ({BRONZE_LATEST_VERSION_SQL}) l
WHERE entry_id NOT IN (SELECT entry_id FROM ledger_entries)
"""

BRONZE_PARTITION_SUMMARY_SQL = """
SELECT entry_date, region, count(*) AS rows, count(DISTINCT entry_id) AS entries, sum(amount) AS amount_sum,
       min(last_updated) AS first_change, max(last_updated) AS last_change
FROM ledger_bronze GROUP BY ALL
"""

CHANGE_FEED_SQL = """
SELECT *, 'insert' AS _change_type, ingested_at AS _commit_timestamp FROM ledger_bronze
WHERE ingested_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2025-05-08 00:00:00+00'
"""

SCHEMA_EVOLUTION_CHECK_SQL = """
WITH t AS (
  SELECT lower(column_name) AS col, data_type AS ty, 's' AS side FROM information_schema.columns WHERE table_name = 'ledger_entries'
  UNION ALL
  SELECT lower(column_name), data_type, 't' FROM information_schema.columns WHERE table_name = 'ledger_bronze'),
m AS (
  SELECT col, side,
         CASE WHEN ty = 'VARCHAR' THEN 'string' WHEN ty = 'BIGINT' THEN 'bigint' WHEN ty = 'INTEGER' THEN 'int'
              WHEN ty = 'DATE' THEN 'date' WHEN ty LIKE 'DECIMAL%' THEN lower(replace(ty, ' ', ''))
              WHEN ty LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(ty) END AS ty
  FROM t)
SELECT coalesce(s.col, g.col) AS "column", s.ty AS source_type, g.ty AS target_type,
       CASE WHEN g.col IS NULL THEN 'added' WHEN s.col IS NULL THEN 'missing'
            WHEN s.ty = g.ty THEN 'same' ELSE 'type_changed' END AS change
FROM (SELECT * FROM m WHERE side = 's') s FULL OUTER JOIN (SELECT * FROM m WHERE side = 't') g ON s.col = g.col
"""

UPSERT_CURRENT_STATE_SQL = f"""
WITH inc AS (SELECT * FROM ledger_entries WHERE last_updated > {_MARK_SQL}),
old AS (
  SELECT entry_id, account_key, region, entry_date, status, amount, currency, memo, NULL::VARCHAR AS channel, last_updated
  FROM ({BRONZE_LATEST_VERSION_SQL}) WHERE entry_id NOT IN (SELECT entry_id FROM inc))
SELECT * FROM inc UNION ALL SELECT * FROM old
"""

LEDGER_HISTORY_SQL = """
WITH both_tables AS (
  SELECT entry_id, account_key, region, entry_date, status, amount, currency, memo, channel, last_updated,
         NULL::TIMESTAMPTZ AS ingested_at, 1 AS of_source FROM ledger_entries
  UNION ALL
  SELECT entry_id, account_key, region, entry_date, status, amount, currency, memo, NULL, last_updated, ingested_at, 0 FROM ledger_bronze),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id, last_updated
    ORDER BY of_source DESC, ingested_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, account_key DESC NULLS LAST,
             region DESC NULLS LAST, entry_date DESC NULLS LAST, currency DESC NULLS LAST, memo DESC NULLS LAST) AS rn
  FROM both_tables)
SELECT entry_id, account_key, region, entry_date, status, amount, currency, memo, channel, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY entry_id ORDER BY last_updated NULLS FIRST) AS valid_to
FROM ranked WHERE rn = 1
"""
