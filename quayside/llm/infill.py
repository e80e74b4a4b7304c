"""Rearrange documents for fill-in-the-middle training, and put them back together.

A document is cut in three at unit borders; a unit is a word with the white
space before it. A Fenwick tree over fixed blocks of the text holds how many
units end in each block and how many characters begin there. Binary lifting
walks it down to the block of each cut, and only that block is searched for the
exact place, so a very long text costs one pass and a few steps.

The middle then goes last, after the prefix and suffix (``psm``) or after the
suffix and prefix (``spm``), with a marker before each part. Which documents are
rearranged, how, and where they are cut follows from a hash of the seed and
``doc_id``, so a rerun gives the same texts.

Nulls and odd rows: a null text counts as empty and stays plain, as do texts
that hold a marker; a null ``doc_id`` counts as empty text; repeated rows are
rearranged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import columns_besides, short_batches
from quayside.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
#: Bytes of text in a block of the tree.
BLOCK = 4096
ADDED = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


class BlockTree:
    """Fenwick tree over blocks, each with one row of counts; the first count is searched."""

    def __init__(self, counts: np.ndarray):
        at = np.arange(1, len(counts) + 1)
        sums = np.concatenate([np.zeros_like(counts[:1]), counts.cumsum(axis=0)])
        self.nodes = np.concatenate([sums[:1], sums[at] - sums[at - (at & -at)]])

    def find(self, nth: int) -> tuple[int, np.ndarray]:
        """The block that holds the ``nth`` unit, counted from 1, and the totals of all blocks before it."""
        at, before, step = 0, self.nodes[0], 1 << (len(self.nodes) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self.nodes) and before[0] + self.nodes[at + step, 0] < nth:
                at += step
                before = before + self.nodes[at]
        return at, before


class UnitText:
    """A text's units: their number, and how many characters the first of them take."""

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, dtype=np.uint8)
        space = (data == 0x20) | (data - np.uint8(9) < 5)
        self.block, self.ends = block, np.ones(len(data), dtype=bool)
        np.greater(space[1:], space[:-1], out=self.ends[:-1])
        self.starts = data & 0xC0 != 0x80
        if len(data):
            marks = np.stack([self.ends, self.starts], axis=1)
            self.tree = BlockTree(np.add.reduceat(marks, np.arange(0, len(data), block), axis=0, dtype=np.int64))
        self.n = int(np.count_nonzero(self.ends))

    def chars(self, units: int) -> int:
        """The characters in the first ``units`` units."""
        if not units:
            return 0
        block, before = self.tree.find(units)
        here = slice(block * self.block, (block + 1) * self.block)
        last = np.flatnonzero(self.ends[here])[units - 1 - before[0]]
        return int(before[1] + np.count_nonzero(self.starts[here][: last + 1]))


def cuts(text: bytes, key: str, percent: int, spm_percent: int, seed: int) -> tuple[int, str, int | None, int | None]:
    """A text's number of units, its form, and the characters of prefix and middle."""
    units = UnitText(text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(m in text for m in MARKERS):
        return units.n, "plain", None, None
    first, second = sorted((one % (units.n + 1), other % (units.n + 1)))
    prefix = units.chars(first)
    return units.n, "spm" if order % 100 < spm_percent else "psm", prefix, units.chars(second) - prefix


def with_infill(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` with ``output``, the text to train on, its ``form`` (``plain``, ``psm`` or ``spm``),
    ``n_units``, ``prefix_chars`` and ``middle_chars``. Columns that had these names are replaced.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with the
    suffix first. Only texts and ids go to Python, and only positions come back.
    """

    @F.pandas_udf("n_units long, form string, prefix_chars long, middle_chars long")
    def cut(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        found = [cuts(t, k, percent, spm_percent, seed) for t, k in zip(texts, keys)]
        n, form, prefix, middle = zip(*found) if found else ((),) * 4
        return pd.DataFrame({"n_units": n, "form": form, "prefix_chars": pd.array(prefix, "Int64"), "middle_chars": pd.array(middle, "Int64")})

    short_batches(docs)
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    found = docs.select(F.struct(*columns_besides(docs, ADDED)).alias("row"), text.alias("text"), cut(text.cast("binary"), key).alias("cut"))
    start, length = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix = F.substr("text", F.lit(1), start)
    middle = F.substr("text", start + 1, length)
    suffix = F.substr("text", start + length + 1)
    output = (
        F.when(F.col("cut.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("cut.form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    return found.select("row.*", "cut.*", output.alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text, from what ``with_infill`` made of it."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "<[PSM]>")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of what is restored from it."""
    docs = with_infill(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
