"""Fill-in-the-middle, benchmark passages and clusters against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest

from quayside.llm import clusters, decontaminate, infill
from tests.llm.test_corpus import DOCS, no_docs, odd_docs, words

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shout(text: str) -> str:
    """``text`` with a to z in upper case."""
    return re.sub("[a-z]", lambda m: m[0].upper(), text)


def rearranged(doc_id, text, percent):
    units, digest = UNIT.findall(text), sha256(f"42:{'' if doc_id is None else doc_id}")
    numbers = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or numbers[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(n % (len(units) + 1) for n in numbers[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if numbers[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_matches_brute_force_and_is_undone(spark, odd_docs, no_docs):
    tricky = ["  two  spaces \n", "\t\x0b\x0c", "ends in <", "has <S> inside", "𝔘𝔫𝔦 é x  ", "<P", "a"]
    extra = [(i, t, "en", "a", 0) for i, t in enumerate(tricky, 100)] + [(None, "no id here", None, None, 0)]
    docs = odd_docs.unionByName(spark.createDataFrame(extra, DOCS)).withColumnRenamed("lang", "Form")
    for percent in (100, 50):
        found = infill.with_infill(docs, percent)
        assert found.columns == ["doc_id", "text", "source", "n_chars", "n_units", "form", "prefix_chars", "middle_chars", "output"]
        rows = found.withColumn("back", infill.restored("output", "form")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert tuple(r)[4:9] == rearranged(r["doc_id"], r["text"] or "", percent)
            assert r["back"] == (r["text"] or "")
    assert infill.with_infill(no_docs).count() == 0


def test_cuts_do_not_depend_on_blocks():
    text = (words(5, 400) + "  \n" + words(6, 90) + "   ").encode()
    ends = np.cumsum([len(u) for u in UNIT.findall(text.decode())]).tolist()
    for block in (1, 7, 64, 10**6):
        units = infill.UnitText(text, block)
        assert [units.chars(i) for i in range(units.n + 1)] == [0, *ends]


def windows_of(items, size=10):
    found = {}
    for item_id, text in items:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for i in range(len(w) - min(size, len(w)) + 1 if w else 0):
            found.setdefault(tuple(w[i : i + size]), set()).update([str(item_id)] if item_id is not None else [])
    return found


def judged(text, windows):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, items = set(), set()
    for window, ids in windows.items():
        for i in range(len(w) - len(window) + 1):
            if tuple(w[i : i + len(window)]) == window:
                hit.update(range(i, i + len(window)))
                items |= ids
    return len(w), sorted(hit), sorted(items)


@pytest.fixture(scope="module")
def benchmark_case(spark):
    long = words(50, 30)
    items = [(1, long), (2, "Short ITEM, here!"), (10, words(51, 12)), (10, "given twice as id"), (3, long), (None, words(52, 11)), (4, None), (5, "?!"), (6, words(53, 10))]
    texts = [
        f"{words(1, 20)} {shout(long)} {words(2, 5)} {long}", "a short item: here; short-item-here", " ".join(long.split()[3:12]), f"x{long}",
        words(51, 12).replace(" ", " -- "), f"{words(52, 11)} given twice as id", None, "", "ÿ ñ 12", words(3, 20000) + " " + words(53, 10), words(53, 10),
    ]
    docs = [(i, t, "en", "a", 0) for i, t in enumerate(texts)]
    docs += [docs[0], (None, "short item here", None, None, 0)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), windows_of(items)


@pytest.mark.parametrize("part_bytes", [1 << 24, 150])
def test_benchmark_words_match_brute_force(benchmark_case, part_bytes):
    docs, items, windows = benchmark_case
    docs = docs.withColumnRenamed("lang", "Items")
    found = decontaminate.benchmark_hits(docs, items, part_bytes=part_bytes).collect()
    assert len(found) == docs.count()
    for r in found:
        hit = [w for a, b in zip(r["hits"][::2], r["hits"][1::2]) for w in range(a, b)]
        assert (r["n_words"], hit, r["items"]) == judged(r["text"], windows)


def test_benchmark_passages_are_removed(spark, benchmark_case, no_docs):
    docs, items, windows = benchmark_case
    clean = decontaminate.without_benchmark(docs, items)
    assert clean.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[0] == f"{words(1, 20)}  {words(2, 5)} " and texts[1] == "a " and texts[6] is None and texts[8] == "ÿ ñ 12"
    kept = [r["doc_id"] for r in decontaminate.without_benchmark(docs, items, whole_documents=True).collect()]
    assert sorted(kept) == [r["doc_id"] for r in docs.orderBy("doc_id").collect() if not judged(r["text"], windows)[1]]
    assert decontaminate.without_benchmark(no_docs, items).count() == 0
    assert decontaminate.without_benchmark(docs, items.limit(0), whole_documents=True).count() == docs.count()


def clustered(rows, count, rounds):
    """Clusters by measuring every distance."""
    kept = [(i, [math.floor(4 * x) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: (sha256(f"1:{'' if r[0] is None else r[0]}"), r[1]))
    centroids = [v for _, v in order[:count]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
        if turn < rounds:
            for n in {n for _, n in near}:
                own = [v for (_, v), (_, m) in zip(kept, near) if m == n]
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    per = {n: sum(d for d, m in near if m == n) for _, n in near}
    return sorted((str(i), n, d, per[n], sum(per.values()), centroids[n]) for (i, _), (d, n) in zip(kept, near))


def test_clusters_match_brute_force(spark):
    made = np.random.default_rng(3).normal(size=(400, 5)) * np.array([1, 5, 0.1, 30, 2])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    rows += [rows[7]] * 50 + [(None, [0.0] * 5), (900, [-0.0, 0.25, 0.5, 0.75, 1.0])]
    bad = [(901, None), (902, [1.0]), (903, [math.nan] * 5), (904, [math.inf] * 5), (905, [1.0, None, 1.0, 1.0, 1.0]), (906, [])]
    vectors = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS point")
    for count, rounds in ((6, 4), (1, 0)):
        got = clusters.clusters(vectors, count, rounds, components=5, grid=4).collect()
        assert sorted((str(r["vec_id"]), *tuple(r)[1:]) for r in got) == clustered(rows, count, rounds)
    few = clusters.clusters(vectors.where("vec_id < 3"), 16, 2, components=5, grid=4).collect()
    assert [r["distance"] for r in few] == [0, 0, 0]
    huge = spark.createDataFrame([(1, [1e25] * 5), (2, [1.0] * 5)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["cluster"] for r in clusters.clusters(huge, components=5).collect()} == {1: None, 2: 0}
    assert clusters.clusters(vectors.limit(0), components=5).count() == 0
