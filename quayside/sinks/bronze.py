"""Write and read bronze tables: stamping, partitioned writes, schema checks and file reports.

The table format is a parameter: ``delta`` where that connector is installed,
``parquet`` otherwise. Overwrites are static (the whole table is replaced,
including partitions the input lacks). Schema evolution is opt-in: new columns
are accepted and old rows read them as null; a changed type always blocks the
write, and the check happens before any file is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.names import is_log_path
from quayside.sources.tables import Layout, hadoop_path, read_target, save_layout, saved_layout, table_exists
from quayside.operators.storage import retention_candidates

#: Where Spark's file sink keeps its log of committed files.
STREAM_LOG = "_spark_metadata"


class SchemaChangeError(ValueError):
    """The incoming schema cannot be appended to the target."""


def run_clock() -> dt.datetime:
    """The run's clock: one UTC instant, stamped on every row the run writes."""
    return dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, column: str, clock: dt.datetime) -> DataFrame:
    """Add (or replace) ``column`` with the run's clock, the same value on every row."""
    return df.withColumn(column, F.lit(clock).cast("timestamp"))


def check_schema(incoming: DataFrame, existing: DataFrame | None, evolve: bool) -> list[str]:
    """Names of columns ``incoming`` adds to ``existing``; raises on type changes,
    and on added columns unless ``evolve`` is set."""
    if existing is None:
        return []
    old = {f.name.lower(): f.dataType for f in existing.schema.fields}
    added, retyped = [], []
    for f in incoming.schema.fields:
        t = old.get(f.name.lower())
        if t is None:
            added.append(f.name)
        elif t != f.dataType:
            retyped.append(f"{f.name}: {t.simpleString()} -> {f.dataType.simpleString()}")
    if retyped:
        raise SchemaChangeError("column types differ from the target: " + ", ".join(retyped))
    if added and not evolve:
        raise SchemaChangeError("new columns need schema evolution: " + ", ".join(added))
    return added


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
    partition_by: tuple[str, ...] = (), evolve: bool = False, max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` to ``path``. ``mode`` is passed to Spark: append, overwrite, ignore or errorifexists.

    A partitioned write first rebalances on the partition columns, so each
    partition value is written by few tasks (few, larger files); adaptive
    execution splits a hot partition value over several tasks instead of one.
    A Parquet table's layout is noted beside its files, whose footers tell the
    range of each timestamp column.
    """
    layout = _layout_to_write(df, path, mode, partition_by) if fmt == "parquet" else None
    if layout and mode == "append":
        save_layout(df.sparkSession, path, layout)  # first, so that no new column is overlooked if the write is cut off
    if layout:
        df = layout.to_folders(df)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if evolve and fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    with _timestamp_ranges(df.sparkSession):
        writer.save(path)
    if layout and mode != "append":
        save_layout(df.sparkSession, path, layout)


@contextmanager
def _timestamp_ranges(spark: SparkSession) -> Iterator[None]:
    """Write timestamps as microseconds meanwhile: the older 96-bit type has no statistics."""
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _layout_to_write(df: DataFrame, path: str, mode: str, partition_by: tuple[str, ...]) -> Layout | None:
    """The table's layout after the write; none where a table without a note, or one that the write leaves alone, exists."""
    if mode == "overwrite" or not table_exists(df.sparkSession, path):
        return Layout(df.schema, tuple(partition_by))
    old = saved_layout(df.sparkSession, path)
    if mode != "append" or old is None:
        return None
    known = {c.lower() for c in old.columns.names}
    return Layout(StructType([*old.columns, *(f for f in df.schema if f.name.lower() not in known)]), old.partition_by)


def read_table_at(spark: SparkSession, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Read a written table back (schemas merged), columns in ``columns`` order when given."""
    df = read_target(spark, path, fmt)
    if df is None:
        raise FileNotFoundError(path)
    if columns:
        df = df.select(*columns, *[c for c in df.columns if c not in columns])
    return df


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` with size and modification time; contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )


def unreferenced_files(
    spark: SparkSession, path: str, retain_hours: float, as_of: dt.datetime | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Files under ``path`` the current table does not reference, older than ``retain_hours``.

    Report only: deleting is the table format's own command. Delta answers
    from its log (``VACUUM ... DRY RUN``). A folder that a stream writes to has a
    log of committed files, so those of failed batches are found. Any other Parquet
    folder has none: every data file it lists is part of the table, so only the
    listing is read (file metadata, no row data) and nothing qualifies.
    """
    if fmt == "delta":
        return spark.sql(f"VACUUM delta.`{path}` RETAIN {retain_hours} HOURS DRY RUN")
    log, store = hadoop_path(spark, f"{path}/{STREAM_LOG}")
    if store.exists(log):
        return retention_candidates(uncommitted_files(spark, path), retain_hours, as_of or dt.datetime.now(dt.timezone.utc))
    listing = list_files(spark, path).select(
        "path", F.lit(path).alias("table_path"), "size_bytes", "modified_at", (~is_log_path("path")).alias("live")
    )
    return retention_candidates(listing, retain_hours, as_of or dt.datetime.now(dt.timezone.utc))


def uncommitted_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files in a stream's output folder that its log does not list, as a listing of files that are not live."""
    name = F.element_at(F.split("path", "/"), -1)
    # Given the folder, Spark lists the files in the log; given a pattern, all that are there.
    committed = list_files(spark, path).select(name.alias("name"))
    found = list_files(spark, f"{path}/part-*").withColumn("name", name).join(committed, "name", "left_anti")
    return found.select("path", F.lit(path).alias("table_path"), "size_bytes", "modified_at", F.lit(False).alias("live"))
