"""Erase one account's rows from bronze tables, so that nothing of them can be read back.

Only partitions that hold such rows are rewritten. What stays of them is written
elsewhere and compared with the table first; then Spark's overwrite replaces the
old files, and a plain Parquet table has no earlier versions. Delta tables have
``DELETE`` and ``VACUUM`` for this. No load may run on a table meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.compaction import row_digest
from quayside.session import run_folder
from quayside.sources.tables import Layout, saved_layout


def of_account(account: str) -> dict[str, Column]:
    """Which rows of each bronze table belong to ``account``; a message does if its bytes stand anywhere in it."""
    data = F.lit(account.encode())
    return {
        "ledger_bronze": F.col("account_key") == account,
        "messages": (F.col("key") == data) | F.contains("value", data),
    }


def erase(spark: SparkSession, path: str, by: str, matches: Column, layout: Layout | None = None) -> DataFrame:
    """Remove the rows that match from the table at ``path``, partitioned by column ``by``.

    Returns ``by, removed, kept`` for every partition that had rows; ``kept`` is counted after the rewrite.
    """
    layout = layout or saved_layout(spark, path)
    if layout is None:
        raise ValueError(f"the columns of {path} are not known")
    root, names = run_folder(spark, "erasure"), layout.columns.names
    theirs = F.coalesce(matches, F.lit(False))

    def table() -> DataFrame:
        return spark.read.schema(layout.columns).parquet(path).select(*names)

    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
    found = table().groupBy(by, folder.alias("folder")).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(theirs, 1)).alias("removed"))
    found.write.parquet(f"{root}/found")
    found = spark.read.schema(found.schema).parquet(f"{root}/found")

    touched = found.where("removed > 0").select(F.col(by).alias("_by"))
    stays = table().where(~theirs).join(F.broadcast(touched), F.col(by).eqNullSafe(F.col("_by"))).select(*names)
    stays.write.parquet(f"{root}/kept")
    kept = spark.read.schema(stays.schema).parquet(f"{root}/kept")
    was, now = row_digest(stays, by, names), row_digest(kept, by, names)
    if was.exceptAll(now).union(now.exceptAll(was)).first() is not None:
        raise RuntimeError(f"the rewritten rows of {path} differ from the table's; nothing was replaced")
    (kept.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))
    for partition in found.where("removed = rows").collect():  # a partition without rows is not in the rewrite
        kept.drop(by).limit(0).write.mode("overwrite").parquet(partition["folder"])

    after = table().groupBy(F.col(by).alias("_by")).agg(F.count(F.lit(1)).alias("kept"))
    return found.join(after, F.col(by).eqNullSafe(F.col("_by")), "left").select(by, "removed", F.coalesce("kept", F.lit(0)).alias("kept"))


def erase_account(spark: SparkSession, account: str, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """Erase ``account`` from ``tables``, given as name to path and partition column; one row per table and day."""
    matches, report = of_account(account), None
    for name, (path, by) in tables.items():
        found = erase(spark, path, by, matches[name]).select(F.lit(name).alias("table_name"), F.col(by).alias("day"), "removed", "kept")
        report = found if report is None else report.unionByName(found)
    return report
