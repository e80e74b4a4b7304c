"""Bring a copy of a source table level with it by comparing whole rows, and log every change.

An incremental load misses rows that were committed late, carry no change value or
were deleted. A mirror finds them all: source and copy are joined on the key and
compared in every column that both have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ledger import newest_rows
from quayside.session import run_folder, stored
from quayside.sinks.bronze import run_clock, stamp, write_table
from quayside.sources.tables import read_table, read_target

KEY = "entry_id"
#: The newest version of an entry is the row greatest in these columns, compared in this order.
VERSION_ORDER = ["last_updated", "ingested_at", "status", "amount", "account_key", "region", "entry_date", "currency", "memo"]


def row_changes(source: DataFrame, copy: DataFrame, key: str = KEY) -> DataFrame:
    """``key, change, changed_columns`` for each key that only one table has or whose rows differ.

    ``change`` says what turns the copy into the source. Nulls are equal, and only columns of both tables count.
    """
    have = {c.lower() for c in copy.columns}
    shared = sorted(c for c in source.columns if c.lower() in have and c.lower() != key.lower())
    both = source.select(key, F.struct(*shared).alias("now")).join(copy.select(key, F.struct(*shared).alias("was")), key, "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col("now")[c].eqNullSafe(F.col("was")[c]), c) for c in shared]), lambda c: c.isNotNull())
    change = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").when(F.size(differing) > 0, "update")
    found = both.select(key, change.alias("change"), differing.alias("changed_columns")).where("change IS NOT NULL")
    return found.withColumn("changed_columns", F.when(F.col("change") == "update", F.col("changed_columns")))


def mirror(spark: SparkSession, source: DataFrame, path: str, log_path: str, key: str = KEY) -> DataFrame:
    """Make the table at ``path`` equal to ``source``; returns what changed, which is also added to the log.

    The source is read once: what is compared is what is written. Where nothing differs, nothing is written.
    """
    source = stored(source, "mirror_source")
    copy = read_target(spark, path)
    changes = stored(row_changes(source, copy if copy is not None else source.limit(0), key), "mirror_changes")
    changed = changes.first() is not None
    if changed:
        write_table(stamp(changes, "mirrored_at", run_clock()), log_path)
    if changed or copy is None or copy.schema != source.schema:
        write_table(source, path, mode="overwrite")
    return changes


def mirror_source_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the ledger's bronze history into a mirror of its source table."""
    root = run_folder(spark, "mirror_source_table")
    write_table(newest_rows(read_table(spark, folder, "ledger_bronze"), KEY, VERSION_ORDER).drop("ingested_at"), f"{root}/copy")
    return mirror(spark, read_table(spark, folder, "ledger_entries"), f"{root}/copy", f"{root}/changes")


_COLUMNS = ["account_key", "amount", "currency", "entry_date", "last_updated", "memo", "region", "status"]
MIRROR_CHANGES_SQL = f"""
WITH copy AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)}) AS n
  FROM ledger_bronze) WHERE n = 1),
compared AS (
  SELECT entry_id, s.entry_id IS NULL AS gone, c.entry_id IS NULL AS added,
    list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _COLUMNS)}], lambda x: x IS NOT NULL) AS cols
  FROM ledger_entries s FULL JOIN copy c USING (entry_id))
SELECT entry_id, CASE WHEN added THEN 'insert' WHEN gone THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN NOT added AND NOT gone THEN cols END AS changed_columns
FROM compared WHERE added OR gone OR len(cols) > 0
"""
