"""Read input tables by name from a folder of Parquet files, and written tables by path.

A Parquet folder says little about itself: types of partition columns are guessed
from folder names (``007`` becomes 7), empty text there reads as null, and after a
column was added every file's footer must be read to know all columns. So the
writer keeps a note in the folder, which Spark's readers pass over: all columns
with their types, and the partition columns. A new note is a new file with the
next number; none is ever changed, so a reader finds a whole one at any time.
Folders without a note, written by others, are read as Spark finds them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NOTES = "_layout"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Layout:
    """A Parquet table's columns in their order, and those that name its folders."""

    columns: StructType
    partition_by: tuple[str, ...] = ()

    def _text_folders(self) -> list[str]:
        by = {c.lower() for c in self.partition_by}
        return [f.name for f in self.columns if f.name.lower() in by and isinstance(f.dataType, StringType)]

    def to_folders(self, df: DataFrame) -> DataFrame:
        """``df`` as it is written: folder names can't be empty, so empty text becomes ``~``, ``~`` becomes ``~~``, and so on."""
        return self._with(df, lambda c: F.when(c.rlike("^~*$"), F.concat(c, F.lit("~"))).otherwise(c))

    def from_folders(self, df: DataFrame) -> DataFrame:
        return self._with(df, lambda c: F.when(c.rlike("^~+$"), F.substring(c, 2, 1 << 30)).otherwise(c))

    def _with(self, df: DataFrame, change) -> DataFrame:
        text = {c.lower() for c in self._text_folders()}
        return df.select(*[change(_column(c)).alias(c) if c.lower() in text else _column(c) for c in df.columns]) if text else df

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The table at ``path``; no file is opened to learn its columns."""
        return self.from_folders(spark.read.schema(self.columns).parquet(path).select(*[_column(c) for c in self.columns.names]))


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and the file system that it lies in."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _notes(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the notes at ``path``, the newest first."""
    folder, store = hadoop_path(spark, f"{path}/{NOTES}")
    names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
    return sorted((int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()), reverse=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``; a missing or empty folder is no table, in any format."""
    folder, store = hadoop_path(spark, path)
    return store.exists(folder) and len(store.listStatus(folder)) > 0


def saved_layout(spark: SparkSession, path: str) -> Layout | None:
    """What the table's newest whole note says; nothing where there is none."""
    for number in _notes(spark, path):
        file, store = hadoop_path(spark, f"{path}/{NOTES}/{number}.json")
        stream = store.open(file)
        try:
            found = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:  # still being written
            continue
        finally:
            stream.close()
        return Layout(StructType.fromJson(found["columns"]), tuple(found["partition_by"]))
    return None


def save_layout(spark: SparkSession, path: str, layout: Layout) -> None:
    if saved_layout(spark, path) == layout:
        return
    file, store = hadoop_path(spark, f"{path}/{NOTES}/{max(_notes(spark, path), default=0) + 1}.json")
    stream = store.create(file, False)  # fails if another load has just taken the number
    try:
        stream.write(json.dumps({"columns": layout.columns.jsonValue(), "partition_by": layout.partition_by}).encode())
    finally:
        stream.close()


def read_target(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing exists there.

    Only a missing or empty folder means "no table"; any read error propagates,
    so a broken target never silently restarts a load from the initial mark.
    """
    if not table_exists(spark, path):
        return None
    if fmt != "parquet":
        return spark.read.format(fmt).load(path)
    layout = saved_layout(spark, path)
    return layout.read(spark, path) if layout else spark.read.option("mergeSchema", "true").parquet(path)
