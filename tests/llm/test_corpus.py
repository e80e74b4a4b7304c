"""Corpus operators against brute-force versions, round trips and held-out labels. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash

from quayside.llm import mixing, neighbours, pieces, quality, quotes, repeats, simhash, sketches, url_filter, warc
from quayside.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdeé") for _ in range(chosen.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Near and exact copies, a shared passage, empty, null and long texts, and a repeated row."""
    passage = words(99, 60)
    texts = [words(1, 300), words(1, 300), words(1, 299) + " changed", None, "", "  \n", "one", words(2, 20000), passage,
             f"{words(3, 50)} {passage} {words(4, 50)}", f"{words(5, 50)} {passage} {words(6, 9)}", "a" * 900]
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "b", "a"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_simhash_groups_match_brute_force(odd_docs, no_docs):
    def fingerprint(text):
        found = text.encode().lower().split()
        grams = [b" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {i: fingerprint(t) for i, t in texts_of(odd_docs).items()}
    group = {i: i for i in want}
    for _ in want:
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 4) for i in want}
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == {i: (want[i], group[i]) for i in want}
    kept = [r["doc_id"] for r in simhash.without_near_duplicates(odd_docs).collect()]
    assert sorted(kept) == sorted(set(group.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_blocks_find_every_pair_within_reach():
    prints = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 200)
    masks = np.array(simhash.block_masks(6, 4))
    for p in prints:
        bits = np.random.default_rng(abs(int(p)) % 1000).choice(64, 4, replace=False)
        other = np.int64(np.uint64(p.view(np.uint64) ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))).view(np.int64))
        assert ((p & masks) == (other & masks)).any()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_removed_passages_match_brute_force(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in odd_docs.collect()]
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # so that groups span batches
    try:
        got = {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in repeats.with_repeats_removed(odd_docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for doc_id, text in rows:
        gone = {j for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert got[doc_id] == (bytes(b for i, b in enumerate(text) if i not in gone), sum(i - 1 not in gone for i in gone)), doc_id
    assert repeats.with_repeats_removed(no_docs).count() == 0


def test_mix_meets_targets_and_is_repeatable(odd_docs, no_docs):
    got = mixing.mix(odd_docs, block_words=16).collect()
    assert len(got) == odd_docs.count()
    taken = Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 32 for (_, target), n in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r["size"] for r in got))
    again = mixing.mix(odd_docs.repartition(5), block_words=16).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = mixing.mixed_documents(odd_docs, block_words=16)
    assert mixed.columns == odd_docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in got)
    assert mixing.mix(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def test_mix_keeps_repeated_rows_without_words(spark):
    docs = spark.createDataFrame([(1, "", "en", "a", 0)] * 3 + [(2, None, "en", None, 0)] * 2 + [(3, "some words", "en", "a", 10)] * 2, DOCS)
    assert Counter(r["doc_id"] for r in mixing.mix(docs).collect()) == {1: 3, 2: 2, 3: 2}


def test_mix_takes_repeated_and_unnumbered_rows_once_each(spark):
    text = words(5, 100)
    docs = spark.createDataFrame(
        [(1, text, "en", "a", 0)] * 3 + [(None, text, "en", "a", 0)] * 2 + [(1, text, "de", "b", 0), (1, words(6, 100), "en", "b", 0)], DOCS
    )
    taken = sum(r["taken"] for r in mixing.mix(docs, block_words=16).collect())
    mixed = mixing.mixed_documents(docs, block_words=16).collect()
    assert taken > 700 and sum(len(r["text"].split()) for r in mixed) == taken


def test_index_permutation(spark):
    from pyspark.sql import functions as F

    for size in (1, 2, 97):
        found = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit("key"))).collect()
        assert sorted(r[0] for r in found) == list(range(size))


def test_sketches_estimate_likeness(spark):
    from pyspark.sql import functions as F

    a, b = words(1, 4000), words(2, 4000)
    half = " ".join(a.split()[:2000] + b.split()[:2000])
    frame = spark.createDataFrame([(a, a), (a, half), (a, b), ("", ""), ("x y", "x z"), (a, " ".join(a.split()[:400]))], "a string, b string")
    like = F.col("like")
    got = frame.select(sketches.compared(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("like")).select(like["resemblance"], like["containment"]).collect()
    same, halves, other, empty, short, part = [tuple(r) for r in got]
    assert same == empty == (1.0, 1.0) and other == short == (0.0, 0.0)
    assert halves[0] == pytest.approx(1 / 3, abs=0.12)
    assert part[1] == pytest.approx(1.0, abs=0.01) and part[0] < 0.25


def test_short_texts_are_found_in_long_ones(spark):
    from pyspark.sql import functions as F

    long = words(1, 4000)
    parts = [" ".join(long.split()[i : i + 52]) for i in range(0, 3900, 60)]
    frame = spark.createDataFrame([(p, long) for p in parts] + [(words(i, 52), long) for i in range(2, 9)], "a string, b string")
    got = frame.select(sketches.compared(sketches.sketch(F.col("a")), sketches.sketch(F.col("b")))["containment"]).collect()
    assert [r[0] for r in got] == [1.0] * len(parts) + [0.0] * 7


def test_merged_sketches_keep_containment(spark):
    from pyspark.sql import functions as F

    long, third = words(1, 204), words(2, 3000)
    short = " ".join(long.split()[70:120])
    frame = spark.createDataFrame([(short, long, third)], "a string, b string, c string")
    frame = frame.select(*[sketches.sketch(F.col(x)).alias(x) for x in "abc"]).checkpoint()
    a, b, c = (F.col(x) for x in "abc")
    got = frame.select(
        sketches.compared(a, b)["containment"],
        sketches.compared(a, sketches.merged(b, c))["containment"],
        sketches.compared(sketches.merged(c, a), sketches.merged(b, c))["containment"],
        sketches.merged(sketches.merged(a, b), c) == sketches.merged(a, sketches.merged(c, b)),
    ).first()
    assert tuple(got) == (1.0, 1.0, 1.0, True)


def test_sketched_documents_against_whole_shingle_sets(spark):
    """One row for each row, and likenesses close to those of the shingle sets themselves."""
    texts = [(1, words(1, 900)), (2, words(1, 900) + " " + words(3, 300)), (3, words(4, 30)), (3, words(4, 30)), (3, words(5, 30)), (None, words(6, 20)), (None, None), (9, "")]

    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    got = sketches.sketched(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(d for d, _ in texts)
    first = next(r for r in got if r["doc_id"] == 1)
    text, after = texts[0][1], texts[1][1]
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    assert first["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    for column, other in (("near_edited", edited), ("near_next", after)):
        mine, others = shingles(text), shingles(other)
        assert first[column] == pytest.approx(len(mine & others) / len(mine | others), abs=0.1)
    threes = [r for r in got if r["doc_id"] == 3]
    assert len({r["fingerprint"] for r in threes}) == 2 and sum(r["near_next"] == 1 for r in threes) == 1
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sketches.sketched(none).count() == 0


def test_following_documents_wrap_around(spark):
    ids = [5, 1, 9, 200, 77]
    found = {r["key"]: r["previous"] for r in sketches.following(spark.createDataFrame([(i,) for i in ids], "key long")).collect()}
    assert found == {1: 200, 5: 1, 9: 5, 77: 9, 200: 77}


def test_neighbours_of_very_large_and_small_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 8))
    for factor in (1e25, 1e-200, 1.0):
        rows = [(i, [float(x * factor) for x in v]) for i, v in enumerate(vectors)]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = neighbours.nearest(frame, frame.filter("vec_id % 20 = 0")).collect()
        found = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 20, 40)}
        if factor == 1e-200:  # products of such numbers are all zero, so ties decide
            assert all(len(x) == 20 for x in found.values())
            continue
        for q, ids in found.items():
            scores = vectors @ vectors[q]
            assert ids == [i for i in np.argsort(-scores) if i != q][:20]


def test_url_rules_and_models(spark):
    urls = [None, "no url", "http://A.com/", "http://com", "https://www.example.com/en/1", "http://x.example.com/en/", "http://b.net/es/?q", "http://b.net/es"]
    many = [f"http://h{i}.example.com/de/{i}" for i in range(60)] + [f"http://h{i}.other.net/es/{i}" for i in range(60)]
    unknown = ["http://h3.example.org/de/3", "http://h3.other.org/es/3"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate([*urls, *many, *unknown])], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages.drop("rule")).collect()}
    assert [(got[i]["host"], got[i]["rule"]) for i in range(8)] == [
        ("", None), ("", None), ("a.com", "com/"), ("com", None), ("www.example.com", "www.example.com/en/"),
        ("x.example.com", "example.com/en/"), ("b.net", "net/es/"), ("b.net", None),
    ]
    assert [got[len(got) - 2]["verdict"], got[len(got) - 1]["verdict"]] == ["allow", "block"]
    assert url_filter.judge_urls(pages).count() == pages.count()


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ü \n", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", "é" * 50000), (5, "http://e", "")]
    pages = warc.with_first_capture(spark.createDataFrame(rows, "page_id long, url string, html string"))
    files = warc.normalise_archives(warc.write_archives(pages, str(tmp_path / "a")), str(tmp_path / "b"))
    got = {r["page_id"]: r for r in warc.read_archives(files, str(tmp_path)).collect()}
    for page_id, _, html in rows:
        assert got[page_id]["payload_bytes"] == len((html or "").encode())
        assert got[page_id]["payload_digest"] == warc.payload_digest((html or "").encode())
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None, 3: 5, 4: None, 5: None}
    assert bytes(got[4]["payload"]).decode() == "é" * 50000 and got[1]["payload"] is None


def test_broken_archive_is_an_error():
    packed = zlib.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", wbits=31)
    with pytest.raises(ValueError):
        list(warc.records(warc.inflated(iter([packed]))))
    with pytest.raises(ValueError):
        list(warc.inflated(iter([packed[:20]])))


def test_quality_on_held_out_labels(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).join(labels, "doc_id").filter(quality.held_out()).select("quality", "quality_score").collect()
    good, bad = ([r["quality_score"] for r in scored if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert 0 <= model.score(*quality.text_features(None)) <= 1


def test_interactions_in_linear_time_equal_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.1, rng.normal(size=9).astype("f4"), rng.normal(size=(9, 3)).astype("f4"))
    places, values = np.array([0, 3, 4, 8]), rng.normal(size=4)
    pairs = sum(model.factors[places[i]] @ model.factors[places[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    want = 1 / (1 + np.exp(-(0.1 + model.weights[places] @ values + pairs)))
    assert model.score(places, values) == pytest.approx(want)


def test_token_ids_equal_the_librarys(spark, odd_docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = texts_of(odd_docs)
    for r in pieces.encode_texts(odd_docs).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]]) and r["restored"]
    assert pieces.encode_texts(no_docs).count() == 0


def test_nearest_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2020, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.filter("vec_id % 20 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, ids in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert hits / 20 / len(found) >= 0.9


def test_neighbours_of_clustered_vectors_and_outliers(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(3, 32))
    vectors = np.concatenate([c + 0.05 * rng.normal(size=(n, 32)) for c, n in zip(centres, (2500, 900, 560))] + [3 * rng.normal(size=(40, 32))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = [*range(0, 3960, 40), *range(3960, 4000)]
    found = {i: set() for i in asked}
    for r in neighbours.nearest(frame, frame.filter(frame.vec_id.isin(asked))).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert {len(ids) for ids in found.values()} == {20}
    hits = {q: len(ids & set([i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20])) / 20 for q, ids in found.items()}
    inside, outside = (np.mean([h for q, h in hits.items() if (q >= 3960) == far]) for far in (False, True))
    assert inside >= 0.9 and outside >= 0.9, (inside, outside)


def test_vectors_closer_than_rounding_all_stay_for_exact_ranking(spark):
    vectors = 1 + 1e-5 * np.random.default_rng(7).normal(size=(200, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    walked = spark.range(200).selectExpr("0L query", "id", "float(if(id = 0, double('infinity'), 16)) score")
    near = neighbours.within_reach(walked, frame.withColumnRenamed("vec_id", "id"), 42)
    assert near.count() == 200


def test_large_buckets_are_split_whole(spark):
    same = neighbours.packed(pd.Series(list(np.ones((3000, 8)))))
    rows = [(i, bytes(c), i % 2 if i < 100 else 1) for i, c in enumerate(same)]
    parts = neighbours.split_buckets(spark.createDataFrame(rows, "id long, code binary, owner long")).select("id", "owner").collect()
    assert sorted(r["id"] for r in parts) == list(range(3000)) and max(Counter(r["owner"] for r in parts).values()) <= 512


def test_replies_follow_what_they_quote(spark):
    rows = [(1, "Shall we meet?\n\nOn Friday."), (2, "> On  friday.\n\nYes."), (3, ">> Shall we\n>> MEET?\n> Yes.\nFine."), (4, "> never said\nHm."), (5, None), (5, None)]
    got = {r["message_id"]: r for r in quotes.reply_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r["conversation_id"], r["depth"], r["reply_to"]) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (5, 0, None),
    }
    assert got[3]["text"] == "Fine." and [tuple(q) for q in got[3]["quotes"]] == [(1, 2), (2, 1)]


def test_repeated_words_are_linked_within_their_conversation(spark):
    # Made-up messages: two conversations with the same beginning, and short replies that others wrote too.
    rows = [
        (1, "Hello all.\n\nIs it done?"), (2, "> Hello all.\n>\n> Is it done?\n\nYes."),
        (11, "Hello all.\n\nIs it done?"), (12, "> Is it done?\n\nYes."), (13, "Who has the key?"), (14, "> Who has the key?\n\nYes."),
        (15, ">> Is it done?\n> Yes.\n\nGood."), (16, "Hello all."), (17, "> Hello all.\n>\n> Is it done?\n\nNo."),
    ]
    rows += [(i, "Same.") if i % 2 else (i, "> Same.\n\nIndeed.") for i in range(101, 301)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a common passage spans ranges
    try:
        got = {r["message_id"]: r for r in quotes.reply_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {i: got[i]["reply_to"] for i in range(1, 18) if i in got} == {1: None, 2: 1, 11: None, 12: 11, 13: None, 14: 13, 15: 12, 16: None, 17: 11}
    assert all(got[i]["reply_to"] == i - 1 for i in range(102, 301, 2))


def test_sha_of_kept_text_is_reproducible(odd_docs):
    found = repeats.with_repeats_removed(odd_docs).filter("doc_id = 6").collect()
    assert {hashlib.sha256(bytes(r["kept"])).hexdigest() for r in found} == {hashlib.sha256(b"one").hexdigest()}
