"""Encode texts to SentencePiece ids and decode them again.

An Aho-Corasick automaton over the vocabulary's pieces reads a text once. At
each position its output links give every piece that ends there, and the best
way to reach the position is kept. In a unigram model the best way has the
highest sum of scores. A byte-pair model numbers its merges instead; there a
piece may follow another only if merging would leave just these two, which one
way at most satisfies at each position. Both give the ids that the model's own
library gives.

Nulls and odd rows: a null text counts as empty and has no ids; repeated rows
encode alike; characters outside the vocabulary become bytes where the model
has them, else its unknown id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from quayside.llm.common import short_batches
from quayside.sources.tables import read_table

SPACE = "▁"
BYTE_PAIR = 2
#: Stands for a character outside the vocabulary, or for what is before the text.
OTHER = -1
#: Words whose ids a Python process remembers, at most: those of the last while, in two halves.
REMEMBERED = 1 << 18
#: Documents encoded at a time: their ids are held until they are sent on.
ROWS = 128


class PieceEncoder:
    """Encoder and decoder for a SentencePiece model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = {i for i in ids if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)}
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        self.pieces = {self.model.id_to_piece(i): i for i in ids if i not in special and not self.model.is_byte(i)}
        self.scores = {p: self.model.get_score(i) for p, i in self.pieces.items()}
        self.piece_texts = {i: p for p, i in self.pieces.items()}
        self.sizes = {i: len(p) for p, i in self.pieces.items()}
        self.letters = {p for p in self.pieces if len(p) == 1}
        self.unknown_id = self.model.unk_id()
        self.unknown = min(self.scores.values()) - 10.0
        self.merges = model_type(model) == BYTE_PAIR
        # No piece goes from a letter to a space: what begins with a space is encoded on its own.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces)
        # Nor does a piece reach over a line break that no piece has.
        stop = "" if any("\n" in p for p in self.pieces) else "\n"
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+|\n" if apart else r"(?s:.+)")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits = lru_cache(1 << 17)(self._fits)
        self.halves = lru_cache(None)(self._halves)
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        self.spelled = [self._spelled(i) for i in ids]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text. Words are remembered with theirs as bytes, which take little room and are quickly joined."""
        out: list[bytes] = []
        known = self.known
        for part in self.parts.findall(self.model.normalize(text or "")):
            found = known.get(part)
            if found is None:
                found = self.known_before.get(part) or np.array(self._best_path(part), dtype=np.int32).tobytes()
                if len(part) < 64:
                    known[part] = found
                    if len(known) > REMEMBERED // 2:
                        self.known_before, self.known = known, {}
                        known = self.known
            out.append(found)
        ids = np.frombuffer(b"".join(out), dtype=np.int32)
        if self.bytes:
            return ids
        # Neighbouring characters outside the vocabulary share one id.
        strange = ids == self.unknown_id
        return ids[~(strange & np.append(False, strange[:-1]))[: len(ids)]]

    def decode(self, ids: list[int]) -> str:
        spelled = self.spelled
        text = b"".join([spelled[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    def _best_path(self, text: str) -> list[int]:
        """Ids of the best path through ``text``: one pass, keeping for each position its best last piece.

        ``last`` has for each character the id of the piece that ends with it, ``OTHER``
        for a character outside the vocabulary, or None where no way leads. One more
        place at the end, which index -1 also reaches, stands for the text's start.
        """
        last: list[int | None] = [None] * len(text)
        last.append(OTHER)
        strange = [] if self.letters.issuperset(text) else [i for i, c in enumerate(text) if c not in self.letters][::-1]
        (self._merge if self.merges else self._score)(text, last, strange)
        ids, at, sizes = [], len(text) - 1, self.sizes
        while at >= 0:
            piece = last[at]
            if piece != OTHER:
                ids.append(piece)
                at -= sizes[piece]
            else:
                spelled = [self.bytes.get(b, self.unknown_id) for b in text[at].encode("utf-8", "replace")]
                ids += spelled[::-1] if self.bytes else [self.unknown_id]
                at -= 1
        return ids[::-1]

    def _merge(self, text: str, last: list[int | None], strange: list[int]) -> None:
        """Find the last piece at each position that merging can reach: the one that fits what is before it."""
        fits = self.fits
        for at, (piece, size) in self.automaton.iter(text):
            if last[at] is None:  # else no other piece can fit
                while strange and strange[-1] < at:
                    last[strange.pop()] = OTHER
                before = last[at - size]
                if before is not None and fits(before, piece):
                    last[at] = piece
        for at in strange:
            last[at] = OTHER

    def _score(self, text: str, last: list[int | None], strange: list[int]) -> None:
        """Find the last piece of the way with the highest sum of scores to each position."""
        best, scores = [0.0] * len(last), self.scores
        spelled = self.piece_texts
        # A character that is no piece may also be stepped over on its own.
        steps = sorted([(at, 1, OTHER) for at in strange] + [(at, size, piece) for at, (piece, size) in self.automaton.iter(text)], key=itemgetter(0))
        for at, size, piece in steps:
            if last[at - size] is not None:
                score = best[at - size] + (self.unknown if piece == OTHER else scores[spelled[piece]])
                if last[at] is None or score > best[at]:
                    last[at], best[at] = piece, score

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merging the letters of both pieces ends with just these two.

        Undoes the pieces' merges from the last one back. Parts that meet at the
        border before a merge would have been joined if their own merge came first.
        """
        left, right = self.piece_texts.get(before, ""), self.piece_texts[piece]
        if not self.halves(right):
            return False
        if not left:
            return True
        scores, halves = self.scores, self.halves
        limit, level = -float("inf"), False  # the score of the merge just undone, and whether an equal one came before it
        while True:
            across = scores.get(left + right)
            if across is not None and (across > limit or level and across == limit):
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and scores[left] < scores[right]:
                limit, level = scores[left], False
                left = halves(left)[1]
            else:
                limit, level = scores[right], True
                right = halves(right)[0]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The parts that a piece's last merge joins; null if merging its letters doesn't give the piece."""
        parts = [piece, ""] if len(piece) == 1 else self._merged(piece, 2)
        return tuple(parts) if len(parts) == 2 and "".join(parts) in self.scores and (not parts[1] or self._merged(piece) == [piece]) else None

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """``text`` after all merges, the best-scored first and of equals the leftmost, or when ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _spelled(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return " ⁇ ".encode() if self.model.is_unknown(i) else self.model.id_to_piece(i).replace(SPACE, " ").encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        found, shift = 0, 0
        while True:
            byte, at = message[at], at + 1
            found |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return found

    while at < len(message):
        tag = number()
        value = number() if tag & 7 in (0, 2) else {1: 8, 5: 4}[tag & 7]
        if tag & 7:  # the value's size
            value, at = message[at : at + value], at + value
        yield tag >> 3, value


def model_type(model: bytes) -> int:
    """1 for a unigram model, 2 for a byte-pair one, as the model file says."""
    training = dict(_fields(model)).get(2, b"")
    return dict(_fields(training)).get(3, 1)


@lru_cache(2)
def encoder(model: bytes) -> PieceEncoder:
    """The model's encoder, built once in each Python process."""
    return PieceEncoder(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, and ``restored``: whether decoding them gives the text again.

    The model file is read where the job is started; its bytes go with the tasks.
    """
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    short_batches(docs)
    own = [c for c in docs.columns if c not in ("ids", "restored")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for rows in (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS)):
            texts = rows.column("text").to_pylist()
            ids = [pieces.encode(t) for t in texts]
            restored = [pieces.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
            columns = [*rows.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(restored)]
            yield pa.RecordBatch.from_arrays(columns, names=[*own, "ids", "restored"])

    schema = StructType(docs.select(*own).schema.fields).add("ids", ArrayType(IntegerType())).add("restored", BooleanType())
    return docs.select(*own).mapInArrow(encoded, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, their number, and whether they decode to the text."""
    docs = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "restored", "ids")
