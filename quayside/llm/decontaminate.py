"""Find benchmark passages in training documents, and remove them.

A benchmark item is searched for by its windows: all runs of ten words, or the
whole item if it is shorter. The windows' hashes go to all tasks as one sorted
table. A task numbers each document's words by the benchmark's vocabulary, looks
the hash of every window up, and compares the words of each hit, so that equal
hashes of different words do no harm.

The table holds about four times the benchmark's text. A benchmark of more than
``PART_BYTES`` is cut into parts, and documents are scanned for one part after
the other; the result is the same.

Nulls and odd rows: null texts have no words, and items without words occur
nowhere; an item without an ``item_id`` marks words but is not listed; an
``item_id`` that several rows share is listed once; repeated documents are
judged alike; with an empty benchmark every document is clean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import columns_besides, short_batches
from quayside.session import stored
from quayside.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text, in bytes, that is sent to all tasks at a time.
PART_BYTES = 16 << 20
ADDED = ["n_words", "hits", "items"]
#: Letters in lower case, digits and all that is not ASCII stay; the rest parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` of the numbered ``words``."""
    found = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size if len(found) else 0):
        found = found * FACTOR + words[i : i + len(found)].astype(np.uint64)
    return found ^ found >> np.uint64(29)


class BenchmarkWindows:
    """The distinct windows of benchmark items, given as texts and the ids of the items that have each text."""

    def __init__(self, texts: Sequence[bytes], ids: Sequence[Sequence[str]], window_words: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        number, items = self.vocabulary, []
        for text in texts:
            items.append(np.array([number.setdefault(w, len(number) + 1) for w in text.translate(WORD_BYTES).split()], dtype=np.int32))
        self.ids, self.words = list(ids), np.concatenate([*items, np.zeros(0, dtype=np.int32)])
        starts = np.cumsum([0, *map(len, items)])
        sizes = [min(len(item), window_words) for item in items]
        self.by_size = {
            size: self._windows(size, [(i, starts[i], len(items[i]) - size + 1) for i in range(len(items)) if sizes[i] == size])
            for size in set(sizes) - {0}
        }

    def _windows(self, size: int, items: list[tuple[int, int, int]]) -> tuple[np.ndarray, ...]:
        """Sorted hashes and places of the distinct windows of ``size`` words, and the items that hold each."""
        at = np.concatenate([np.arange(start, start + n) for _, start, n in items])
        owner = np.repeat([i for i, _, _ in items], [n for _, _, n in items])
        _, first, same = np.unique(self.words[at[:, None] + np.arange(size)], axis=0, return_index=True, return_inverse=True)
        hashes = window_hashes(self.words, size)[at[first]]
        order = np.argsort(hashes, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[same.ravel()], owner], axis=1), axis=0)
        return hashes[order], at[first][order], np.searchsorted(pairs[:, 0], np.arange(len(order) + 1)), pairs[:, 1]

    def scan(self, text: bytes, hits: np.ndarray | None, items: Sequence[str] | None) -> tuple[int, list[int], list[str]]:
        """A text's number of words, the borders of its runs of hit words, and the items found.

        ``hits`` and ``items`` are what another part of the benchmark gave, and are added to.
        """
        words = text.translate(WORD_BYTES).split()
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int32, count=len(words))
        edges, found = np.zeros(len(words) + 1, dtype=np.int64), set(items if items is not None else ())
        if hits is not None:
            np.add.at(edges, hits[::2], 1)
            np.add.at(edges, hits[1::2], -1)
        for size, (hashes, places, first, owners) in self.by_size.items():
            looked = window_hashes(numbers, size)
            at = np.searchsorted(hashes, looked)
            near = np.flatnonzero(at < len(hashes))
            while len(near := near[hashes[at[near]] == looked[near]]):
                run = np.arange(size)
                same = (self.words[places[at[near]][:, None] + run] == numbers[near[:, None] + run]).all(axis=1)
                np.add.at(edges, near[same], 1)
                np.add.at(edges, near[same] + size, -1)
                for window in np.unique(at[near[same]]):
                    found.update(chain.from_iterable(self.ids[i] for i in owners[first[window] : first[window + 1]]))
                at[near] += 1
                near = near[at[near] < len(hashes)]
        covered = np.concatenate([[False], edges.cumsum() > 0])
        return len(words), np.flatnonzero(covered[1:] != covered[:-1]).tolist(), sorted(found)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``; columns that had these names are replaced.

    ``hits`` lists the borders of the runs of words that belong to benchmark
    windows: first word, word after the last, and so on. ``items`` are the ids,
    as sorted text, of the items with windows in the document.
    """
    short_batches(docs)
    texts = benchmark.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("item_id").cast("string").alias("id"))
    texts = texts.groupBy("text").agg(F.collect_set("id").alias("ids"))
    parts = math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / part_bytes) or 1
    found = docs.select(*columns_besides(docs, ADDED), F.lit(None).cast("array<long>").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()  # part_bytes of text or so
        if part:
            found = stored(found, "benchmark-hits")
        found = _scanned(found, BenchmarkWindows([bytes(r["text"]) for r in rows], [r["ids"] for r in rows], window_words))
    return found


def _scanned(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    @F.pandas_udf("n_words long, hits array<long>, items array<string>")
    def scan(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([windows.scan(*row) for row in zip(texts, hits, items)], columns=ADDED)

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.struct(*columns_besides(docs, ADDED)).alias("row"), scan(text, "hits", "items").alias("found")).select("row.*", "found.*")


def kept_text(text: str, hits: Sequence[int]) -> str:
    """``text`` without the runs of words between the borders ``hits``."""
    data = text.encode("utf-8", "replace")
    word = np.frombuffer(data.translate(WORD_BYTES), dtype=np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]])))
    begins, ends, kept, at = edges[::2], edges[1::2], [], 0
    for first, after in zip(hits[::2], hits[1::2]):
        kept.append(data[at : begins[first]])
        at = ends[after - 1]
    return b"".join([*kept, data[at:]]).decode()


def without_benchmark(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the passages of the benchmark, or without the documents that hold any.

    The columns are those of ``docs``; what stands between two removed words goes with them.
    """
    found = docs.select(F.struct("*").alias("row"), "text")
    found = benchmark_hits(found, benchmark, window_words)
    if whole_documents:
        return found.where(F.size("hits") == 0).select("row.*")

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([kept_text(t, h) if len(h) else t for t, h in zip(texts, hits)], dtype=object)

    kept = found.select("row", cleaned("text", "hits").alias("kept"))
    return kept.select(*[(F.col("kept") if c.lower() == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark windows and which items those are from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    # Ends of runs minus their starts: the borders with alternating signs.
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, border: border - n)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
