"""Score documents for quality with a factorisation machine.

A text becomes a sparse vector: its words, hashed to a fixed number of places,
and a few statistics of its structure. The model adds to a linear score the
interaction of every pair of places, as the inner product of two short vectors;
the sum over all pairs takes time in proportion to the text, since it is half
the difference between the square of the sum and the sum of the squares.

Nulls and odd rows: a null text is scored as an empty one; labels that are null
teach nothing; without labels of both kinds every score is 0.5; repeated rows
score alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import columns_besides, short_batches
from quayside.sources.tables import read_table

#: Places that words are hashed to.
WORD_PLACES = 4096
#: Numbers in the vector that stands for a place in interactions.
FACTORS = 8
#: Labelled documents that the model is fitted on, at most.
FIT_ROWS = 6000
#: Documents with a score below it are rejected.
KEEP_FROM = 0.3
SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")
STATISTICS = 10


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; the statistics come last."""
    text = text or ""
    words = text.lower().split()
    counts = Counter(words)
    total = np.zeros(WORD_PLACES, dtype=np.float32)
    places = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % WORD_PLACES for w in counts), np.int64, len(counts))
    np.add.at(total, places, np.sqrt(np.fromiter(counts.values(), np.float32, len(counts))))
    used = np.flatnonzero(total)
    values = total[used] / max(1e-6, float(np.linalg.norm(total)))
    n, m = max(1, len(text)), max(1, len(words))
    lines = text.split("\n")
    statistics = [
        np.log1p(len(text)) / 10,
        np.log1p(len(words)) / 10,
        len(words) and (len(text) - len(words)) / m / 10,
        min(1.0, 5 * len(SYMBOLS.findall(text)) / n),
        min(1.0, 5 * sum(map(text.count, "0123456789")) / n),
        min(1.0, 5 * sum(map(text.count, ".,;:!?")) / n),
        min(1.0, 5 * sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / n),
        len(counts) / m,
        1 - len(set(lines)) / len(lines),
        counts.most_common(1)[0][1] / m if counts else 0.0,
    ]
    return np.concatenate((used, WORD_PLACES + np.arange(STATISTICS))), np.concatenate((values, statistics)).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        rows = self.factors[places] * values[:, None]
        pairs = 0.5 * float((rows.sum(axis=0) ** 2 - (rows**2).sum(axis=0)).sum())
        return _logistic(self.bias + float(self.weights[places] @ values) + pairs)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, passes: int = 20, batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit to dense ``rows`` and 0/1 ``labels`` by Adam steps on the logistic loss."""
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(0.0, np.zeros(rows.shape[1], np.float32), np.zeros((rows.shape[1], FACTORS), np.float32))
    random = np.random.default_rng(seed)
    share = labels.mean()
    values = [np.array([np.log(share / (1 - share))]), np.zeros(rows.shape[1]), random.normal(0, 0.01, (rows.shape[1], FACTORS))]
    values = [v.astype(np.float32) for v in values]
    mean, spread, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(passes):
        for at in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            x, (bias, weights, factors) = rows[at], values
            sums = x @ factors
            squares = x**2
            guess = _logistic(bias + x @ weights + 0.5 * (sums**2 - squares @ factors**2).sum(axis=1))
            error = ((guess - labels[at]) / len(at)).astype(np.float32)
            slopes = [
                np.array([error.sum()], np.float32),
                x.T @ error + decay * weights,
                x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors + decay * factors,
            ]
            steps += 1
            for v, s, m, q in zip(values, slopes, mean, spread):
                m += 0.1 * (s - m)
                q += 0.001 * (s * s - q)
                v -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(q / (1 - 0.999**steps)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1], values[2])


def held_out():
    """Whether a document's label is kept from the model: one in five, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit to labelled documents that are not held out.

    Of more than ``fit_rows`` those with the smallest hashes of their ids are
    taken, so the fitted rows, which the driver holds, are bounded.
    """
    short_batches(docs)
    known = labels.filter(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    @F.pandas_udf("places array<int>, values array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t) for t in texts], columns=["places", "values"])

    found = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", features("text").alias("x"))
    found = sorted(found.collect(), key=lambda r: (r["doc_id"], r["quality"], len(r["x"]["places"])))[:fit_rows]
    rows = np.zeros((len(found), WORD_PLACES + STATISTICS), dtype=np.float32)
    for i, r in enumerate(found):
        rows[i, r["x"]["places"]] = r["x"]["values"]
    return fit(rows, np.array([r["quality"] for r in found], dtype=np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """``docs`` with their score, from 0 to 1, in ``column``."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.score(*text_features(t))) for t in texts], dtype="float64")

    return docs.withColumn(column, score("text"))


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without those that the model, fitted to ``labels``, rejects; a column ``quality_score`` of theirs stays."""
    score = "quality_score"
    while score in (c.lower() for c in docs.columns):
        score += "_"
    return score_quality(docs, fit_quality(docs, labels), score).filter(F.col(score) >= keep_from).select(*columns_besides(docs, []))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
