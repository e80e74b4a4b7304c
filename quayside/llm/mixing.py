"""Mix sources to target weights.

The words of each source form one long stream that is cut into blocks of a
fixed length. Output slots are dealt to the sources at random, as multinomial
draws per output shard whose totals are held to the sources' targets; a
source's slots run through a pseudorandom permutation of its blocks, pass after
pass, and slots and blocks meet in a join on the block's index.

Nulls and odd rows: a null text has no words; a null source is a source of its
own; an empty table gives an empty result; repeated rows are separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from quayside.llm.common import WORD, row_key
from quayside.session import stored
from quayside.sources.tables import read_table

BLOCK_WORDS = 128
SHARD_SLOTS = 1024
#: Slices that a source's documents are dealt to, so that running totals of a large source are spread.
SLICES = 4096
SLOTS_PER_ROW = 16384


def permuted(index: Column, size: Column, key: Column, rounds: int = 16) -> Column:
    """``index`` sent through a pseudorandom permutation of 0 .. size-1 (swap-or-not shuffle).

    Each round pairs the indexes that sum to a round key and swaps a pair or
    not by one hash bit, so every round, and all of them, are permutations.
    """

    def step(value: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, r), size) - value, size)
        swap = F.xxhash64(key, r, F.greatest(value, other)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, other).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, step)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is left over is shared among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("ceiling") / F.col("weight"))
        .withColumn("shared", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", (F.col("shared") - before) >= F.col("fills_at") * onwards)
        .withColumn("rest", F.col("shared") - F.sum(F.when(F.col("full"), F.col("ceiling")).otherwise(0.0)).over(everything))
        .withColumn("rest_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("full"), F.col("ceiling"))
            .otherwise(F.least("ceiling", F.col("rest") * F.col("weight") / F.col("rest_weight"))),
        )
        .select("source", "source_size", "target")
    )


def output_slots(targets: DataFrame, block_words: int, shard_slots: int, most: float = 2.0) -> DataFrame:
    """The output's slots: ``source_no, block, pass, shard``, one row for each block that is taken.

    A source gets as many slots as its target holds average blocks. Its slots
    are placed by one random permutation of all slots: each shard's counts are
    then multinomial draws, given that all shards together meet the targets.
    """
    by_number = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    planned = (
        targets.filter("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
        .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
        .withColumn("slots", F.least("slots", F.floor(F.col("blocks") * F.lit(float(most))).cast("long")))
        .withColumn("first_slot", F.coalesce(F.sum("slots").over(by_number), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .filter("slots > 0")
    )
    # Two steps, so that a large source's slots are made by many tasks.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = planned.withColumn("piece", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_PER_ROW})"))).repartition(
        tasks, "source_no", "piece"
    )
    slots = pieces.withColumn(
        "slot",
        F.explode(F.expr(f"sequence(piece * {SLOTS_PER_ROW}, least(slots, (piece + 1) * {SLOTS_PER_ROW}) - 1)")),
    )
    place = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit("place"))
    return slots.select(
        "source_no",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no")).alias("block"),
        F.expr("slot div blocks").alias("pass"),
        F.floor(place / shard_slots).cast("long").alias("shard"),
    )


def row_hash(docs: DataFrame) -> Column:
    """A hash of a row's columns, equal for repeated rows; maps have none of their own, so their entries are hashed."""
    return F.xxhash64(*[F.map_entries(f"`{f.name}`") if isinstance(f.dataType, MapType) else F.col(f"`{f.name}`") for f in docs.schema])


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
) -> DataFrame:
    """What the mix takes of each document, one row per document.

    Returns ``doc_id, size, source_size, target, taken, shards`` and ``ranges``:
    the word ranges taken (``pass``, ``first``, ``words``), ordered by pass and place.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            row_hash(docs).alias("tie"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"),
        ),
        "mix-sizes",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most
    ).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).alias("a")
    starts = starts.join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        "a.source", "slice", "slice_start", "source_no", "source_size", "target"
    )
    inside = Window.partitionBy("source_no", "slice").orderBy("doc_id", "size", "tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.alias("d")
        .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
        .select("doc_id", "size", "tie", "d.slice", "source_no", "source_size", "target", "slice_start")
        .withColumn("start", F.col("slice_start") + F.sum("size").over(inside) - F.col("size"))
        # Repeated rows without words differ in nothing else.
        .withColumn("number", F.row_number().over(inside))
    )
    blocks = placed.withColumn(
        "block",
        F.explode_outer(F.expr(f"if(size > 0, sequence(start div {block_words}, (start + size - 1) div {block_words}), null)")),
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    taken = F.when(
        F.col("pass").isNotNull(),
        F.struct("pass", (first - F.col("start")).alias("first"), (last - first).alias("words"), "shard"),
    )
    return (
        # Slots are as many as blocks, but look few where they are made: they must not be broadcast.
        blocks.join(output_slots(targets, block_words, shard_slots, most).hint("merge"), ["source_no", "block"], "left")
        .groupBy("source_no", "slice", "number", "doc_id", "tie", "size", "start", "source_size", "target")
        .agg(F.array_sort(F.collect_list(taken)).alias("ranges"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["words"]).alias("taken"),
            F.array_sort(F.array_distinct(F.transform("ranges", lambda r: r["shard"]))).alias("shards"),
            "tie",
            "ranges",
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each document and pass, with the words that the pass takes.

    A document taken whole keeps its text as it is. Of others the taken words
    stay, each with the white space after it. Columns are those of ``docs``;
    ``n_chars`` is counted anew. Of repeated rows each gives what the mix takes of it.
    """
    chosen = mix(docs, **options).filter("taken > 0").select(
        F.struct("doc_id", "tie").alias("mix_key"), F.col("size").alias("mix_size"), F.col("ranges").alias("mix_all"),
        F.explode(F.array_distinct(F.transform("ranges", lambda r: r["pass"]))).alias("mix_pass"),
    ).withColumn("mix_ranges", F.expr("filter(mix_all, r -> r.pass = mix_pass)"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0)
    pieces = F.flatten(F.transform("mix_ranges", lambda r: F.slice(words, (r["first"] + 1).cast("int"), r["words"].cast("int"))))
    whole = F.aggregate("mix_ranges", F.lit(0).cast("long"), lambda n, r: n + r["words"]) == F.col("mix_size")
    # Repeated rows are equal: one of them serves all rows of the mix that name it.
    once = docs.withColumn("mix_of", row_key(docs, row_hash(docs))).repartition("mix_of").dropDuplicates(["mix_of"])
    out = once.join(chosen, F.col("mix_of") == F.col("mix_key"))
    out = out.withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(pieces, "")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes of each document."""
    return mix(read_table(spark, folder, "documents")).drop("tie", "ranges")
