"""Link replies to the messages they quote, and order conversations by reply.

Mail-like messages quote what they answer in lines that begin with ``>``, one
mark for each level. A passage is a run of lines of one level without a blank
line. Its words are hashed without regard to case, spacing or line breaks, and
the hashes of quoted passages are looked up among those of what people wrote
themselves. What a message quotes at its first level is what it answers;
conversations are the trees that these links make.

The same words may have been written many times. Each quoted passage, and each
pair of passages that follow each other, points to the latest earlier message
that has it; of these messages, the one that has most of what is quoted around
the passage counts, and of equals the latest.

Nulls and odd rows: a null text is an empty message; a quote of something that
was never written, or only later, links nothing; rows without an id are left
out, and of rows that share an id one counts; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

#: The marks that begin a quoted line: "> > text" and ">> text" are both two levels deep.
MARKS = r"^(?:[ \t]?>)+"
LINE_BREAK = r"\r\n|\r|\n"


def passages(messages: DataFrame) -> DataFrame:
    """``message_id, level, at, passage`` for every passage of ``messages``; passages are given by their hashes.

    ``at`` orders the passages of a level.
    """
    lines = messages.select("message_id", F.posexplode(F.split("text", LINE_BREAK)).alias("at", "line")).select(
        "message_id",
        "at",
        F.length(F.translate(F.regexp_extract("line", MARKS, 0), " \t", "")).alias("level"),
        F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", MARKS, "")), r"\s+", " ")).alias("line"),
    )
    # Lines of a passage follow each other, so their places run with their numbers within the level.
    number = F.row_number().over(Window.partitionBy("message_id", "level").orderBy("at"))
    runs = lines.filter("line <> ''").withColumn("run", F.col("at") - number)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"]), " ")
    return runs.groupBy("message_id", "level", "run").agg(F.min("at").alias("at"), F.xxhash64(joined).alias("passage")).drop("run")


def latest_before(keys: DataFrame) -> DataFrame:
    """``message_id, level, original_id`` for rows of ``keys`` (``message_id, level, key``) above level 0.

    The original is the latest earlier message with the same key at level 0.
    Rows are dealt to ranges of key and message, so a very common key is spread
    over many; only the ranges' ends are compared across ranges. A message's rows
    of one key are in one range.
    """
    ranges = stored(keys.repartitionByRange("key", "message_id").withColumn("range", F.spark_partition_id()), "passage-ranges")
    written = F.when(F.col("level") == 0, F.col("message_id"))
    # A key that goes on in the next range is the last one of its own.
    ends = ranges.groupBy("range").agg(F.max(F.struct("key", written.alias("carried"))).alias("end")).select("range", "end.*")
    ends = ends.select(
        F.lead("range").over(Window.orderBy("range")).alias("range"),
        "key",
        F.max("carried").over(Window.partitionBy("key").orderBy("range")).alias("carried"),
    )
    earlier = Window.partitionBy("range", "key").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("original_id", F.max(written).over(earlier))
        .filter("level > 0")
        .join(F.broadcast(ends), ["range", "key"], "left")
        .select("message_id", "level", F.coalesce("original_id", "carried").alias("original_id"))
        .filter("original_id is not null")
    )


def quotations(messages: DataFrame) -> DataFrame:
    """``message_id, level, original_id``: which earlier messages each message quotes, and how deep."""
    found = stored(passages(messages), "passages")
    # After a level's last passage comes the first one that it quotes in turn.
    onwards = Window.partitionBy("message_id").orderBy("level", "at")
    step = F.lead("level").over(onwards) - F.col("level")
    pair = F.when(step <= 1, F.xxhash64("passage", F.lead("passage").over(onwards), step))
    keys = found.select("message_id", "level", F.array("passage", pair).alias("keys"))
    keys = keys.select("message_id", "level", F.explode("keys").alias("key")).filter("key is not null")
    candidates = stored(latest_before(keys).distinct(), "originals")

    # Where there is a choice, count what each candidate has of the level and of the one it quotes.
    several = candidates.groupBy("message_id", "level").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    quoted = found.select("message_id", F.col("level").alias("own_level"), "passage").distinct()
    around = (
        candidates.join(several, ["message_id", "level"])
        .join(quoted, "message_id")
        .withColumn("own_level", F.col("own_level") - F.col("level"))
        .filter("own_level in (0, 1)")
    )
    originals = quoted.filter("own_level in (0, 1)").withColumnRenamed("message_id", "original_id")
    shared = around.join(originals, ["original_id", "own_level", "passage"])
    matches = F.count("*").over(Window.partitionBy("message_id", "level", "original_id"))
    chosen = (
        shared.withColumn("matches", matches)
        .filter("own_level = 0")
        .groupBy("message_id", "level", "passage")
        .agg(F.max_by("original_id", F.struct("matches", "original_id")).alias("original_id"))
        .select("message_id", "level", "original_id")
    )
    links = candidates.join(several, ["message_id", "level"], "left_anti").unionByName(chosen)
    return links.groupBy("message_id", "original_id").agg(F.min("level").alias("level"))


def reply_trees(replies: DataFrame) -> DataFrame:
    """``message_id, root_id, depth`` from ``message_id, reply_to`` (null for a first message).

    Every round doubles the distance that each message looks back, so the
    rounds grow with the logarithm of the longest chain of replies.
    """
    start = replies.select(
        "message_id", F.coalesce("reply_to", "message_id").alias("root_id"), F.col("reply_to").isNotNull().cast("long").alias("depth")
    )
    trees, before = stored(start, "replies"), None
    while before != (before := trees.agg(F.sum("depth")).first()[0]):
        above = trees.select(F.col("message_id").alias("root_id"), F.col("root_id").alias("higher"), F.col("depth").alias("more"))
        trees = stored(
            trees.join(above, "root_id").select("message_id", F.col("higher").alias("root_id"), (F.col("depth") + F.col("more")).alias("depth")),
            "replies",
        )
    return trees


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (``message_id, text``; ids grow with time), without what is quoted.

    Returns ``conversation_id`` (its first message), ``depth``, ``message_id``,
    ``reply_to``, ``text`` and ``quotes`` (each quoted message and its level). Sorted by
    conversation, depth and message, every message comes after the one it answers.
    """
    messages = messages.filter("message_id is not null").groupBy("message_id").agg(F.max("text").alias("text"))
    quoted = quotations(messages).groupBy("message_id").agg(
        F.array_sort(F.collect_list(F.struct("level", F.col("original_id").alias("message_id")))).alias("quotes"),
        # The least level, and at that the latest message, is what is answered.
        F.max_by("original_id", F.struct(-F.col("level"), F.col("original_id"))).alias("reply_to"),
    )
    linked = messages.select("message_id").join(quoted, "message_id", "left")
    linked = stored(linked, "quotations")
    own = F.filter(F.split("text", LINE_BREAK), lambda line: ~line.rlike(MARKS))
    text = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    return (
        messages.join(linked, "message_id")
        .join(reply_trees(linked.select("message_id", "reply_to")), "message_id")
        .select(
            F.col("root_id").alias("conversation_id"),
            "depth",
            "message_id",
            "reply_to",
            F.coalesce(text, F.lit("")).alias("text"),
            F.coalesce("quotes", F.expr("cast(array() as array<struct<level: int, message_id: bigint>>)")).alias("quotes"),
        )
    )
