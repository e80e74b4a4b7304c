"""Order-dependent building blocks that stay parallel when one group is huge.

A plain window partitioned by a hot key sends the whole key to one task. These
helpers split such groups first and combine small per-piece summaries after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    tiebreak_cols: list[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    Rows are first ranked inside ``buckets`` hash slices of each group (by the
    tie-break columns), keeping ``k`` per slice, so no task ever sorts a whole
    group; the final ranking then sees at most ``k * buckets`` rows per group.
    ``order`` must be a total order (end it with the tie-break columns).
    """
    slice_id = F.pmod(F.xxhash64(*tiebreak_cols), F.lit(buckets))
    first = (
        df.withColumn("_slice", slice_id)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    return first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))).where(
        F.col(rank_col) <= k
    )


def running_max_before(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value_col: str,
    block: Column,
    out_col: str = "prev_max",
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` of the rows before each row of its partition.

    ``block`` must be a coarse, non-decreasing function of the order (for
    example a day or an offset range). Each (partition, block) piece is
    windowed on its own; a small table of per-block maxima carries the running
    maximum in from earlier blocks. A hot partition is thus spread over many
    tasks instead of one.
    """
    keyed = df.withColumn("_block", block)
    block_max = keyed.groupBy(*partition_cols, "_block").agg(F.max(value_col).alias("_block_max"))
    carry = block_max.withColumn(
        "_carry",
        F.max("_block_max").over(
            Window.partitionBy(*partition_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_block_max")
    inside = Window.partitionBy(*partition_cols, "_block").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        keyed.join(carry, [*partition_cols, "_block"], "left")
        .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inside)))
        .drop("_block", "_carry")
    )
