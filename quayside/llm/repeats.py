"""Remove passages that occur more than once, in whichever documents.

Every string of a given length is assigned to an anchor: the part of it whose
hash is smallest. Equal strings have equal anchors, so they meet when the
stretches of text around equal anchors do. Stretches that are equal throughout
need no more than that. Where stretches around one anchor differ, their strings
are compared by merging suffix arrays: each shard of text is sorted once, and
the shards' Burrows-Wheeler transforms are interleaved by refinement. A pass
takes the symbols before each suffix, in the present order, and sorts the order
by them, which makes it right for as many bytes more. Along the way the places
where common prefixes end fall out, and what is still together after the given
length is a repeated string.

Nulls and odd rows: a null text counts as empty and keeps nothing; repeated
rows repeat each other's text; texts shorter than the length stay as they are;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import columns_besides, group_starts, short_batches, whole_groups
from quayside.sources.tables import read_table

#: Bytes of a string that counts as repeated.
REPEAT_BYTES = 200
#: Bytes of an anchor.
ANCHOR_BYTES = 64
#: Text that a task looks at in one piece.
PIECE_BYTES = 1 << 18
#: Text in a shard that is sorted on its own, and text that is merged at once: small enough for a processor's cache.
SHARD_BYTES, MERGE_BYTES = 1 << 15, 1 << 16

BASE = 0xD6E8FEB86659FD93
POWERS = np.cumprod(np.append(np.uint64(1), np.full(PIECE_BYTES, BASE, np.uint64)), dtype=np.uint64)
INVERSES = np.cumprod(np.append(np.uint64(1), np.full(PIECE_BYTES, pow(BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)


def stretches(text: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor, in texts that lie one after another and stop at ``ends``.

    Returns for each run its text's number, where its first string begins and its
    last one ends, the anchor's hash and a hash of the whole stretch.
    """
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * POWERS[: len(text)], out=sums[1:])
    hashes = (sums[anchor:] - sums[:-anchor]) * INVERSES[: len(text) - anchor + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    # The smallest hash in each string, and of equal ones the first: its place is kept in the low bits.
    low = np.uint64((1 << 21) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    covered, wanted = 1, length - anchor + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = (least & low).astype(np.int64)
    owner = np.searchsorted(ends, np.arange(len(text)), side="right")
    inside = owner[: len(place)] == owner[length - 1 :]
    new = np.ones(len(place), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first[1:], len(place)) + length - 1
    first, stop = first[inside[first]], stop[inside[first]]
    return owner[first], first, stop, hashes[place[first]], (sums[stop] - sums[first]) * INVERSES[first]


def anchored(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """``key, first, stop, anchor, content`` for every stretch of every text."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, int, bytes]]]:
        held, size = [], 0
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                data = text.encode("utf-8", "replace")
                # A piece of a long text begins early enough to complete the last piece's strings.
                for at in range(0, max(1, len(data) - length + 1), PIECE_BYTES - length + 1):
                    part = data[at : at + PIECE_BYTES]
                    if size + len(part) > PIECE_BYTES:
                        yield held
                        held, size = [], 0
                    if len(part) >= length:
                        held.append((key, at, part))
                        size += len(part)
        if held:
            yield held

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in pieces(batches):
            if not held:
                continue
            ends = np.cumsum([len(x[2]) for x in held])
            owner, first, stop, hashes, content = stretches(np.frombuffer(b"".join(x[2] for x in held), np.uint8), ends, length, anchor)
            shift = np.array([x[1] for x in held]) - np.append(0, ends[:-1])
            yield pd.DataFrame({
                "key": np.array([x[0] for x in held])[owner], "first": first + shift[owner], "stop": stop + shift[owner],
                "anchor": hashes.view(np.int64), "content": content.view(np.int64),
            })

    return docs.select("key", "text").mapInPandas(scan, "key long, first long, stop long, anchor long, content long")


def compared_stretches(found: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs again, with ``known``: the whole stretch does; and ``open``: it is to be compared.

    One stretch stands for all equal ones in the comparison. Rows stream by
    sorted, and a row is judged by its neighbours, so no group is held.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, earlier = None, (None, None)  # the row before the batch, and the anchor that had another content before
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(rows):
                held = rows.iloc[-1:]
                out, earlier = judged(rows, earlier, False)
                yield out
        if held is not None:
            yield judged(held, earlier, True)[0]

    def judged(rows: pd.DataFrame, earlier: tuple, last: bool) -> tuple[pd.DataFrame, tuple]:
        """Judge all rows but the last one, which waits for its successor; or the very last one."""
        anchor, content, size = (rows[c].to_numpy() for c in ("anchor", "content", "size"))
        before_anchor, before_content = earlier
        same_anchor = anchor[1:] == anchor[:-1]
        same = same_anchor & (content[1:] == content[:-1]) & (size[1:] == size[:-1])
        # Of the first row: whether its predecessor, judged already, was equal or differed within the anchor.
        equal_before = np.append(before_content is True, same)
        starts = np.flatnonzero(np.append(True, ~same_anchor))
        changes = np.append(before_anchor is True, same_anchor & ~same).cumsum()
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        base = np.where(starts == 0, 0, changes[starts])
        other_before = changes > base[group]
        equal_after, other_after = np.append(same, False), np.append(same_anchor & ~same, False)
        known = equal_before | equal_after
        open_ = ~equal_after & (other_before | other_after)
        state = (bool(other_before[-1]), bool(equal_before[-1]))
        keep = known | open_
        if not last:
            keep[-1] = False
        return rows.assign(known=known, open=open_)[keep][["key", "first", "stop", "anchor", "known", "open"]], state

    # A stretch's length belongs to its content.
    rows = found.withColumn("size", F.col("stop") - F.col("first")).repartition("anchor")
    rows = rows.sortWithinPartitions("anchor", "content", "size")
    return rows.mapInPandas(judge, "key long, first long, stop long, anchor long, known boolean, open boolean")


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Places of ``text``, read as a ring, in the order of the ``length`` bytes that follow: by doubling.

    Two ranks and a place share a 64-bit number, so a shard has at most 2**21 bytes.
    """
    n = len(text)
    bits = np.uint64(n.bit_length())
    places, mask = np.arange(n, dtype=np.uint64), (np.uint64(1) << bits) - np.uint64(1)
    rank, known, rank_bits = text.astype(np.uint64), 1, np.uint64(8)
    while True:
        key = np.sort((((rank << rank_bits) | np.roll(rank, -known)) << bits) | places)
        order = (key & mask).astype(np.int64)
        key >>= bits
        new = np.append(False, key[1:] != key[:-1]).cumsum()
        known *= 2
        if known >= length or new[-1] == n - 1:
            return order
        rank, rank_bits = np.empty(n, np.uint64), bits
        rank[order] = new.astype(np.uint64)


def merged_repeats(shards: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each place of each shard, a number that places share if and only if the next ``length`` bytes are equal.

    Shards are read as rings. Each is sorted once; then only the order in which
    the shards take turns is refined, by the bytes before each suffix.
    """
    orders = [suffix_order(s, length) for s in shards]
    turn = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s in shards])
    n = len(turn)
    bits = n.bit_length()
    width = min(5, (64 - bits) // 8)
    steps = [length % width] * (length % width > 0) + [width] * (length // width)
    places, mask = np.arange(n, dtype=np.uint64), np.uint64((1 << bits) - 1)
    group = np.zeros(n, np.int32)
    symbols: dict[int, list[np.ndarray]] = {}
    for step in steps:
        if step not in symbols:  # the transforms: the `step` bytes before each suffix, in the shard's order
            symbols[step] = []
            for text, order in zip(shards, orders):
                before = np.zeros(len(text), np.uint64)
                for back in range(step, 0, -1):
                    before = (before << np.uint64(8)) | np.roll(text, back)
                symbols[step].append((before << np.uint64(bits))[order])
        taken = np.empty(n, np.uint64)
        for i, symbol in enumerate(symbols[step]):
            taken[turn == i] = symbol
        key = np.sort(taken | places)
        chosen = (key & mask).astype(np.int64)
        key >>= np.uint64(bits)
        turn, group = turn[chosen], group[chosen]
        group = np.append(False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])).cumsum(dtype=np.int32)
    out = []
    for i, order in enumerate(orders):
        numbers = np.empty(len(order), np.int64)
        numbers[order] = group[turn == i]
        out.append(numbers)
    return out


def repeated_spans(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans ``key, first, stop`` of the repeated strings in stretches that are not known to be repeated as a whole."""
    texts = rows["text"].tolist()
    sizes = np.array([len(t) for t in texts])
    # Of a very large group the shards are larger, not more.
    shard = (np.cumsum(sizes) - sizes) // min(max(SHARD_BYTES, sizes.sum() // 8), 1 << 20)
    cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(texts))
    shards = [np.frombuffer(b"".join(texts[a:b]), np.uint8) for a, b in zip(cuts, cuts[1:])]
    numbers = np.concatenate(merged_repeats(shards, length))
    # Only strings that lie within a stretch count; others run on into the next one.
    begins = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    row = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    number = numbers[begins[row] + offset]
    hit = (np.bincount(number, minlength=1)[number] > 1) & ~rows["known"].to_numpy()[row]
    row, offset = row[hit], offset[hit]
    new = np.append(True, (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(row)]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(row))[: len(start)] - 1
    first = rows["first"].to_numpy()[row[start]]
    return pd.DataFrame({"key": rows["key"].to_numpy()[row[start]], "first": first + offset[start], "stop": first + offset[end] + length})


def with_repeats_removed(docs: DataFrame, length: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """``docs`` with ``kept``, the text's bytes without those that repeated strings cover, and ``spans``, the runs removed.

    A string of ``length`` bytes is repeated if it also begins anywhere else,
    in the same text or another; all its occurrences go. Columns that had these names are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("kept", "spans")]
    return _cut(docs, length, anchor).select(*_columns(own, {"text": F.col("text")}), "kept", "spans")


def _columns(names: list[str], new: dict[str, Column]) -> list[Column]:
    """Columns of ``row`` by name, but for the ``new`` ones."""
    return [(new[c.lower()] if c.lower() in new else F.col("row")[c]).alias(c) for c in names]


def _cut(docs: DataFrame, length: int, anchor: int = ANCHOR_BYTES, readable: bool = False) -> DataFrame:
    """``row``, a document's other columns, with ``text``, ``kept`` and ``spans``; ``kept`` is text if ``readable``, else bytes."""
    short_batches(docs)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*columns_besides(docs, ["text"])).alias("row"), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    texts = keyed.select("key", "text").repartition("key")
    found = compared_stretches(anchored(keyed, length, anchor))
    part = F.substring(F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), (F.col("stop") - F.col("first")).cast("int"))
    open_ = found.filter("open").join(texts.dropDuplicates(["key"]), "key").select("key", "first", "anchor", "known", part.alias("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["anchor"]):
            # A group in which all is known to be repeated has nothing left to find.
            rows = rows[~rows.groupby("anchor")["known"].transform("all")]
            starts = group_starts(rows, ["anchor"])
            sizes = rows["text"].str.len().cumsum().to_numpy()
            part = np.append(0, sizes)[starts] // MERGE_BYTES
            cuts = np.append(starts[np.append(True, part[1:] != part[:-1])[: len(starts)]], len(rows))
            for a, b in zip(cuts, cuts[1:]):
                yield repeated_spans(rows.iloc[a:b].reset_index(drop=True), length)

    compared = open_.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "key long, first long, stop long")
    spans = found.filter("known").select("key", "first", "stop").unionByName(compared)
    spans = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "stop"))).alias("covered"))

    @F.pandas_udf(f"kept {'string' if readable else 'binary'}, spans array<struct<first: long, stop: long>>")
    def cut(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
        found = [without(t.encode("utf-8", "replace"), c) for t, c in zip(texts, covered)]
        if readable:
            found = [(kept.decode("utf-8", "ignore"), runs) for kept, runs in found]
        return pd.DataFrame(found, columns=["kept", "spans"])

    # Not deterministic to the optimizer, so that a filter on the result does not cut the texts once more.
    cut = cut.asNondeterministic()
    joined = keyed.repartition("key").join(spans, "key", "left").withColumn("result", cut("text", "covered"))
    return joined.select("row", "text", "result.kept", "result.spans")


def without(data: bytes, covered) -> tuple[bytes, list[dict]]:
    """``data`` without the sorted, perhaps overlapping spans ``covered``, and the runs that they make up."""
    runs: list[dict] = []
    for span in covered if covered is not None else ():
        if runs and span["first"] <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
        else:
            runs.append({"first": span["first"], "stop": span["stop"]})
    edges = [0, *(x for r in runs for x in (r["first"], r["stop"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), runs


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` without repeated passages; documents of which nothing but white space is left go.

    Characters that a removed run cuts in two go whole. ``n_chars`` is counted anew.
    """

    out = _cut(docs, length, readable=True).withColumn("text", F.when(F.size("spans") > 0, F.col("kept")).otherwise(F.col("text")))
    out = out.filter((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
    return out.select(*_columns(docs.columns, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when all repeated strings of 200 bytes are removed."""
    found = with_repeats_removed(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
    return found.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
