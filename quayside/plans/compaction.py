"""Rewrite the many small files that frequent loads leave in a partitioned Parquet table into few.

Delta tables have ``OPTIMIZE`` for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.session import run_folder

#: Files below this size are small.
SMALL_FILE = 32 << 20


def row_digest(rows: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Per partition, the row count and a sum of row hashes: equal for equal rows in any order."""
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def compact(spark: SparkSession, path: str, schema: StructType, by: str, small: int = SMALL_FILE) -> DataFrame:
    """Rewrite each partition of column ``by`` that has two or more small files; returns files before and after, and rows.

    Rows are dealt to files of about twice ``small``. The new files are written
    elsewhere and compared with the table before they replace the old ones,
    partition by partition; until the last is replaced, the copy stays where the
    session's runs keep their files. A partition whose files changed in the
    meantime, as a load added to it, is left as it is.
    """
    def table() -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    def files() -> DataFrame:
        return table().select(by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()

    root = run_folder(spark, "compaction")
    files().write.parquet(f"{root}/files")
    found = spark.read.parquet(f"{root}/files")
    found.groupBy(by).agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("size") < small, 1)).alias("small"), F.sum("size").alias("bytes"),
    ).write.parquet(f"{root}/before")
    before = spark.read.parquet(f"{root}/before")

    crowded = before.where("small >= 2").select(F.col(by).alias("_by"), F.greatest(F.lit(1), F.floor(F.col("bytes") / (2 * small))).alias("_files"))
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    old = table().withColumn("_place", place).join(crowded, F.col(by).eqNullSafe(F.col("_by")))
    dealt = old.select(*schema.names, F.pmod("_place", "_files").alias("_file"))
    dealt.write.parquet(f"{root}/copy")
    copy = spark.read.schema(dealt.schema).parquet(f"{root}/copy")

    was, now = row_digest(old, by, schema.names), row_digest(copy, by, schema.names)
    if was.exceptAll(now).union(now.exceptAll(was)).first() is not None:
        raise RuntimeError(f"the rewritten rows of {path} differ from the table's; nothing was replaced")
    listed = files()
    changed = listed.exceptAll(found).union(found.exceptAll(listed)).select(F.col(by).alias("_by")).distinct()
    changed.write.parquet(f"{root}/changed")
    settled = copy.join(spark.read.schema(changed.schema).parquet(f"{root}/changed"), F.col(by).eqNullSafe(F.col("_by")), "left_anti")
    (settled.repartition(by, "_file").drop("_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))

    after = table().groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_metadata.file_path").alias("files_after"))
    return after.join(before.withColumnRenamed(by, "_by"), F.col(by).eqNullSafe(F.col("_by"))).select(
        by, "rows", F.col("files").alias("files_before"), "files_after")
