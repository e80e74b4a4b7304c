"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority over a text's word
shingles. Fingerprints are cut into blocks; two that differ in at most k bits
agree on all but k blocks, so they meet in a join on some choice of the others.
Within such a bucket the Hamming distance is verified, and only links that
join what is not yet joined are returned.

Nulls and odd rows: null and empty texts have fingerprint zero; repeated rows
share their fingerprint and class; a row without a ``doc_id`` cannot be named
and is linked with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import columns_besides, group_starts, short_batches, whole_groups
from quayside.session import stored
from quayside.llm.components import components
from quayside.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: So many shingle hashes are unpacked to bits at a time.
CHUNK = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[: -shingle_words] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (the 64 bits as a signed long) for every document."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text").alias("fingerprint"))


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks, one for each choice of ``blocks - max_bits`` of the 64 bits' blocks, as signed longs."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, blocks - max_bits)]


def blocks_for(count: int, max_bits: int) -> int:
    """The fewest blocks whose buckets hold some tens of ``count`` random fingerprints at most."""
    blocks = max_bits + 2
    while 2 ** (64 * (blocks - max_bits) / blocks) * 16 < count:
        blocks += 1
    return blocks


def bucket_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of a bucket's fingerprints that are within reach of each other, directly or in steps."""
    links, left = [], np.arange(len(nodes))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            links += [(int(nodes[at]), int(x)) for x in nodes[left[near]]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the nodes of ``classes`` (``fingerprint``, ``node``), one row per fingerprint.

    The links connect exactly what distances of up to ``max_bits`` connect. A
    task holds one bucket at a time: 16 bytes for each distinct fingerprint
    that shares the bucket's bits, however many documents have it.
    """
    masks = block_masks(blocks_for(classes.count(), max_bits), max_bits)
    keyed = classes.select(
        "node",
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])).alias("bucket"),
    ).select("node", "fingerprint", "bucket.*")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["choice", "bits"]):
            nodes, prints = rows["node"].to_numpy(), rows["fingerprint"].to_numpy()
            starts = group_starts(rows, ["choice", "bits"])
            ends, found = np.append(starts[1:], len(rows)), []
            for i in np.flatnonzero(ends - starts > 1):
                found += bucket_links(nodes[starts[i] : ends[i]], prints[starts[i] : ends[i]], max_bits)
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits").mapInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, group`` for every document; ``group`` is the smallest fingerprint linked to its own."""
    short_batches(docs)
    prints = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    classes = stored(prints.filter("doc_id is not null").select("fingerprint", F.col("fingerprint").alias("node")).distinct(), "fingerprint-classes")
    linked = components(fingerprint_links(classes, max_bits)).select(F.col("node").alias("fingerprint"), "component")
    return prints.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint")).drop("component")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents belong together when fingerprints at most ``max_bits`` bits apart
    lead from one to the other; the smallest ``doc_id`` names them all.
    """
    found = _grouped(docs, shingle_words, max_bits)
    named = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(named, "group").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group left, that with the smallest ``doc_id``; once, if it is repeated.

    Texts that share an id are judged each on its own. Rows without an id are linked with nothing, and all stay.
    """
    named = _grouped(docs, shingle_words, max_bits).filter("doc_id is not null")
    first = named.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*columns_besides(docs, [])).alias("row"))
    kept = rows.join(first, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return kept.unionByName(rows.filter("doc_id is null")).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
