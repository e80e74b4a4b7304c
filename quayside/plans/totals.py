"""Keep ledger totals up to date from the change feed of an append-only bronze table.

A refresh reads only the files that were appended since the last one: the table is
read as a stream that runs until it has caught up, and its checkpoint is the
position in the feed. Under ``state`` each refresh leaves two small tables:
the entries' versions that it brought forward, and by how much each total moved.
What a refresh wrote is replaced if it runs again, so one that was cut off does no
harm, and how rows are spread over refreshes does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks.bronze import write_table
from quayside.sources.tables import read_target, saved_layout, table_exists

KEY, GROUP, AMOUNT = "entry_id", ["entry_date", "currency"], "amount"
#: A version is newer if it is greater in these columns, compared in this order.
ORDER = ["last_updated", "ingested_at", "status", "amount", "entry_date", "currency"]


def moved_versions(appended: DataFrame, known: DataFrame | None) -> DataFrame:
    """``entry_id, old, new`` for entries whose newest appended row is newer than all rows known; ``old`` is null for new entries."""
    version = F.struct(*ORDER)
    new = appended.groupBy(KEY).agg(F.max(version).alias("new"))
    if known is None:
        return new.select(KEY, F.lit(None).cast(new.schema["new"].dataType).alias("old"), "new")
    old = known.join(new.select(KEY), KEY, "left_semi").groupBy(KEY).agg(F.max("version").alias("old"))
    return new.join(old, KEY, "left").where("old IS NULL OR new > old").select(KEY, "old", "new")


def total_changes(moved: DataFrame) -> DataFrame:
    """By how much each group's entries, amounts and their sum change: an entry leaves its old group and joins its new one."""
    sides = moved.select(F.inline(F.array(F.struct(F.col("old").alias("v"), F.lit(-1).alias("sign")), F.struct(F.col("new").alias("v"), F.lit(1).alias("sign")))))
    amount = F.coalesce(F.col(f"v.{AMOUNT}"), F.lit(0))
    return sides.where("v IS NOT NULL").groupBy(*[F.col(f"v.{c}").alias(c) for c in GROUP]).agg(
        F.sum("sign").alias("entries"),
        F.sum(F.when(F.col(f"v.{AMOUNT}").isNotNull(), F.col("sign"))).alias("amounts"),
        F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount)).cast("decimal(28,2)").alias("amount_sum"),
    )


def totals(changes: DataFrame) -> DataFrame:
    """The totals after all changes; groups that no entry is left in are gone."""
    summed = changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("entries", "amounts", "amount_sum")])
    return summed.where("entries > 0").select(
        *GROUP, "entries", F.when(F.col("amounts") > 0, F.col("amount_sum")).cast("decimal(28,2)").alias("amount_sum")
    )


def refresh_totals(spark: SparkSession, bronze_path: str, totals_path: str, state: str) -> DataFrame | None:
    """Bring the totals at ``totals_path`` up to date with the bronze table; returns them, or None while there are none."""
    layout = saved_layout(spark, bronze_path)
    schema = layout.columns if layout else read_target(spark, bronze_path).schema

    def refresh(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        versions, changes = f"{state}/versions", f"{state}/changes"
        known = session.read.parquet(versions).where(F.col("refresh") < number) if number and table_exists(session, versions) else None
        moved_versions(batch, known).write.mode("overwrite").parquet(f"{state}/moved/{number}")
        moved = session.read.parquet(f"{state}/moved/{number}")
        moved.select(KEY, F.col("new").alias("version")).write.mode("overwrite").parquet(f"{versions}/refresh={number}")
        total_changes(moved).write.mode("overwrite").parquet(f"{changes}/refresh={number}")
        write_table(totals(session.read.parquet(changes).where(F.col("refresh") <= number)), totals_path, mode="overwrite")

    feed = spark.readStream.schema(schema).parquet(bronze_path)
    feed = layout.from_folders(feed) if layout else feed
    columns = [KEY, *dict.fromkeys([*ORDER, *GROUP])]
    query = feed.select(*columns).writeStream.foreachBatch(refresh).option("checkpointLocation", f"{state}/position")
    run = query.trigger(availableNow=True).start()
    run.awaitTermination()
    return read_target(spark, totals_path)
