"""The corpus pipeline and its stages on odd rows, and token ids of models made up for the tests."""

import struct

import pytest
import sentencepiece

import corpus_pipeline
from quayside.llm import pieces, quality, repeats, simhash
from tests.llm.test_corpus import DOCS, no_docs, odd_docs, words


def field(number: int, value: bytes | int | float | str) -> bytes:
    """A protocol buffer's field."""

    def size(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + size(n >> 7)

    if isinstance(value, float):
        return size(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return size(number << 3) + size(value)
    data = value.encode() if isinstance(value, str) else value
    return size(number << 3 | 2) + size(len(data)) + data


def made_model(kind: int, with_bytes: bool) -> bytes:
    """A small SentencePiece model: its kind is 1 for unigram and 2 for byte-pair."""
    found = ["▁", "a", "b", "c", "é", "ab", "▁a", "bc", "abc", "▁ab", "éa", "▁▁", "ca", "▁b"]
    out = [field(1, "<unk>") + field(2, 0.0) + field(3, 2)]
    out += [field(1, f"<0x{b:02X}>") + field(2, 0.0) + field(3, 6) for b in range(256 * with_bytes)]
    out += [field(1, p) + field(2, -float(i) if kind == 2 else -1.5 * len(found) / (i + 2)) for i, p in enumerate(found)]
    training = field(3, kind) + field(35, int(with_bytes))
    return b"".join(field(1, p) for p in out) + field(2, training) + field(3, field(1, "identity") + field(3, 1) + field(4, 0) + field(5, 1))


@pytest.mark.parametrize("kind", [1, 2])
@pytest.mark.parametrize("with_bytes", [True, False])
def test_ids_equal_the_librarys(kind, with_bytes):
    model = made_model(kind, with_bytes)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    assert pieces.model_type(model) == kind
    texts = ["", "abc cab", "xyz abc", "a一丁b 丁", "x\ny\n\nz", "  ab  ", "éabc𝔘𝔘é", "aabbccabcabc bca", "ж", "x x", words(3, 300)]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text), text


def test_near_duplicate_removal_keeps_what_is_not_one(spark):
    a, b, c = words(1, 60), words(2, 60), words(3, 60)
    rows = [(1, a), (2, a), (2, b), (3, b), (None, a), (None, c), (None, c), (5, c), (5, c)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    kept = [(r["doc_id"], r["text"]) for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (5, c), (None, a), (None, c), (None, c)], key=str)


def test_stages_keep_columns_whose_names_they_use(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "1 AS key", "2 AS kept", "3 AS quality_score", "4 AS row")
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality", "0 AS toxic")
    for found in (quality.good_documents(docs, labels, keep_from=0.0), simhash.without_near_duplicates(docs), repeats.without_repeats(docs)):
        assert found.columns == docs.columns
        assert [tuple(r) for r in found.select("key", "kept", "quality_score", "row").distinct().collect()] == [(1, 2, 3, 4)]


def test_pipeline_on_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("empty", no_docs)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").where("doc_id IS NOT NULL")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert {"doc_id", "text", "ids"} <= set(found.columns)
        assert (found.where("size(ids) > 0").count() > 0) == (name == "odd")
