"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
it grows with its text and sketches of unequal texts stay comparable. The
fraction is large enough for a passage of fifty words to be found in a text of
any length. So that short texts are not left with next to nothing, theirs is
raised until ``LEAST`` hashes lie below it. Each sketch carries its threshold,
and below that it is complete. Two are therefore compared, or merged, below the
lower of their thresholds: the merged sketch is that of both texts' shingles.

Nulls and odd rows: a null text counts as empty; a text of fewer than five
words is one shingle; an empty text has one shingle, the empty one. Every row
is a document of its own, also without a ``doc_id`` (such rows come first) or
with one that others share (these follow each other in an order fixed by their
texts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import WORD, row_key
from quayside.session import stored
from quayside.sources.tables import read_table

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 4
#: So many of the smallest hashes are kept at least.
LEAST = 64
#: Hashes are taken as 52-bit numbers: 13 hexadecimal digits, exact in any language.
HASH_BITS = 52


def sketch(text: Column, words: int = SHINGLE_WORDS, scale: int = SCALE, least: int = LEAST) -> Column:
    """The sketch of ``text``: ``below``, its threshold, and ``hashes``, the sorted distinct shingle hashes below that."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        long_enough = F.transform(
            F.sequence(F.lit(0), F.size(h) - words),
            lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + k) for k in range(words)]), 64 - HASH_BITS),
        )
        short = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join(h.cast("array<string>"), " ")), 64 - HASH_BITS))
        return F.when(F.size(h) >= words, long_enough).otherwise(short)

    def kept(s: Column) -> Column:
        fixed = F.lit((1 << HASH_BITS) // scale)
        # A text with fewer than `least` shingles is kept whole.
        raised = F.coalesce(F.get(s, F.lit(least - 1)) + 1, F.lit(1 << HASH_BITS))
        return _let(F.greatest(fixed, raised), lambda below: _sketch(below, s))

    return _let(_let(hashes, lambda h: F.sort_array(F.array_distinct(shingles(h)))), kept)


def _sketch(below: Column, hashes: Column) -> Column:
    return F.struct(below.alias("below"), F.filter(hashes, lambda x: x < below).alias("hashes"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two sketches' texts taken together."""

    def union(both: Column) -> Column:
        x, y = both["a"], both["b"]
        return _sketch(F.least(x["below"], y["below"]), F.sort_array(F.array_union(x["hashes"], y["hashes"])))

    return _let(F.struct(a.alias("a"), b.alias("b")), union)


def compared(a: Column, b: Column) -> Column:
    """Likeness of two sketches: ``resemblance``, and ``containment`` of the smaller in the larger.

    Only hashes below both thresholds count; there, both sketches are complete.
    Where a text of a few words has none there, its containment is unknown: null.
    """

    def likeness(below: Column) -> Column:
        x, y = _sketch(below, a["hashes"])["hashes"], _sketch(below, b["hashes"])["hashes"]
        both = F.size(F.array_intersect(x, y))
        either = F.size(x) + F.size(y) - both
        return F.struct(
            F.when(either > 0, both / either).otherwise(0.0).alias("resemblance"),
            F.when(F.least(F.size(x), F.size(y)) > 0, both / F.least(F.size(x), F.size(y))).alias("containment"),
        )

    return _let(F.least(a["below"], b["below"]), likeness)


def as_text(s: Column) -> Column:
    """A sketch as one string: 14 hexadecimal digits for its threshold, then 13 for each hash."""
    hashes = F.array_join(F.transform(s["hashes"], lambda h: F.lpad(F.lower(F.hex(h)), 13, "0")), "")
    return F.concat(F.lpad(F.lower(F.hex(s["below"])), 14, "0"), hashes)


def following(keys: DataFrame) -> DataFrame:
    """Each ``key`` with ``previous``, the one before it; before the first comes the last.

    Keys are dealt to sorted ranges, and only the ranges' ends, a row for each
    range, are compared across ranges. A key that occurs n times gives n rows.
    """
    ranges = stored(keys.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "key-ranges")
    ends = ranges.groupBy("range").agg(F.max("key").alias("end"))
    in_order = Window.orderBy("range")
    last = F.max("end").over(Window.partitionBy())
    ends = ends.select("range", F.coalesce(F.lag("end").over(in_order), last).alias("before"))
    inside = Window.partitionBy("range").orderBy("key")
    return (
        ranges.withColumn("previous", F.lag("key").over(inside))
        .join(ends, "range")
        .select("key", F.coalesce("previous", "before").alias("previous"))
    )


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sketch beside those of an edited copy and of the next document.

    In the edited copy the second half of the text gives way to the beginning
    of the next document, so the two likenesses show what a sketch can tell.
    """
    return sketched(read_table(spark, folder, "documents"))


def sketched(docs: DataFrame) -> DataFrame:
    """``document_sketches`` of any ``docs`` with ``doc_id, text``."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows with equal keys are equal, so their texts are needed once. Structs of nulls are equal too.
    docs = docs.select(row_key(docs, F.xxhash64("text")).alias("key"), "text")
    texts = docs.repartition("key").dropDuplicates(["key"])
    heads = texts.join(following(docs.select("key")), "key").select(F.col("previous").alias("key"), F.col("text").alias("next_text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    found = (
        texts.join(heads, "key")
        .select(
            "key.doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
            sketch(F.col("text")).alias("own"),
            sketch(edited).alias("changed"),
            sketch(F.col("next_text")).alias("next"),
        )
        .withColumn("edited_like", compared(F.col("own"), F.col("changed")))
        .withColumn("next_like", compared(F.col("own"), F.col("next")))
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        F.col("edited_like.resemblance").alias("near_edited"),
        F.col("next_like.resemblance").alias("near_next"),
        F.col("edited_like.containment").alias("contained_edited"),
        F.col("next_like.containment").alias("contained_next"),
    )
