"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Text that goes to a Python process at a time.
BATCH_BYTES = 4 << 20


def short_batches(df: DataFrame) -> None:
    """Send texts to Python processes ``BATCH_BYTES`` at a time, as each task holds a batch several times over.

    All operators that send whole texts set the same limit for the session, so it does not matter which ran before.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def row_key(docs: DataFrame, tie: Column) -> Column:
    """``doc_id`` and ``tie`` as one key, in which nulls are equal.

    Its fields may be null, as in keys read from a table: joins would otherwise cast it, and shuffle texts anew for that.
    """
    fields = [StructField("doc_id", docs.schema["doc_id"].dataType), StructField("tie", LongType())]
    return F.struct("doc_id", tie.alias("tie")).cast(StructType(fields))


def columns_besides(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``df`` but for ``names``, whatever their case; quoted, so that dots in them do no harm."""
    taken = {n.lower() for n in names}
    return [f"`{c}`" for c in df.columns if c.lower() not in taken]


def group_starts(rows: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Where each group of equal ``keys`` begins in rows sorted by them."""
    new = np.zeros(len(rows), dtype=bool)
    new[:1] = True
    for key in keys:
        column = rows[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Sorted ``batches`` cut anew, so that no group of equal ``keys`` is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        ends = [tuple(x[list(keys)]) for x in (held[0].iloc[0] if held else batch.iloc[0], batch.iloc[-1])]
        if ends[0] == ends[1]:
            held.append(batch)
            continue
        rows = pd.concat([*held, batch], ignore_index=True)
        cut = group_starts(rows, keys)[-1]
        held = [rows.iloc[cut:]]
        yield rows.iloc[:cut]
    if held:
        yield pd.concat(held, ignore_index=True)
