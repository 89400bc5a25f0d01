"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model file is compiled into three parts that are composed with each text:

- the normaliser writes spaces as ``▁`` and puts one before the text;
- the piece arcs read a piece's characters and write its id;
- the fallback arcs read a character without a piece and write its UTF-8 bytes.

The encoding is the path of least weight in the tropical semiring (weights add
along a path, the least path wins). In a unigram model an arc weighs its
piece's negative score. In a merge model (BPE) an arc weighs nothing if its
piece may follow the one before, which is so if merging the two pieces'
characters by rank gives back the two pieces, and infinitely much otherwise:
one path of finite weight is left, the one that merging the whole text gives.

Null and empty texts have no ids. Decoding gives a text back exactly, except
that ``▁`` itself is read as a space. Repeated rows are each encoded.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.rows import read_table, texts
from eventlens.llm.segments import WordEncoder

SPACE = "\u2581"
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # piece types of the model format
UNIGRAM = 1
FALLBACK = 1e6  # weight of a character without a piece


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, message[at:at + size]
            at += size


class Pieces:
    """The compiled transducer of one model file."""

    def __init__(self, model: bytes):
        self.ids: dict[str, int] = {}
        self.written: list[bytes] = []
        self.score: list[float] = []
        self.byte_ids, self.kind, self.unknown = [0] * 256, UNIGRAM, 0
        normaliser = {3: 1, 4: 1}
        for number, value in fields(model):
            if number == 1:
                piece = {3: NORMAL} | dict(fields(value))
                text, here = piece[1].decode(), len(self.score)
                self.score.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                self.written.append(text.replace(SPACE, " ").encode() if piece[3] == NORMAL else b"")
                if piece[3] == NORMAL:
                    self.ids[text] = here
                elif piece[3] == BYTE:
                    self.byte_ids[int(text[3:5], 16)] = here
                    self.written[-1] = bytes([int(text[3:5], 16)])
                elif piece[3] == UNKNOWN:
                    self.unknown = here
            elif number == 2:
                self.kind = dict(fields(value)).get(3, UNIGRAM)
            elif number == 3:
                normaliser |= dict(fields(value))
        if normaliser.get(2) or normaliser[4] or not normaliser[3] or not any(self.byte_ids):
            raise ValueError("the model maps characters, drops spaces or has no byte pieces; such models aren't supported")
        # the piece arcs as one automaton: every beginning of a piece, with the id where a piece ends
        self.arcs = {t[:k]: -1 for t in self.ids for k in range(1, len(t))} | self.ids
        self.text = {i: t for t, i in self.ids.items()}
        self.follows: dict[tuple[int, int], float] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that merging neighbours gives, best score first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best, at = -inf, -1
            for k in range(len(parts) - 1):
                i = self.ids.get(parts[k] + parts[k + 1])
                if i is not None and self.score[i] > best:
                    best, at = self.score[i], k
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def weight(self, before: int, piece: int) -> float:
        """Weight of the arc that writes ``piece`` after ``before`` (-1: none or bytes)."""
        if self.kind == UNIGRAM:
            return -self.score[piece]
        a, b = self.text.get(before, ""), self.text[piece]
        weight = 0.0 if self.merge(a + b) == [x for x in (a, b) if x] else inf
        if len(self.follows) > 500_000:
            self.follows.clear()
        self.follows[before, piece] = weight
        return weight

    def shortest_path(self, text: str) -> list[int]:
        """The ids along the best path for a normalised text."""
        n, arcs, follows = len(text), self.arcs, self.follows
        cost, last, back = [inf] * (n + 1), [-1] * (n + 1), [0] * (n + 1)
        cost[0] = 0.0
        for i in range(n):
            here = cost[i]
            if here == inf:
                continue
            before = last[i]
            for j in range(i + 1, n + 1):
                piece = arcs.get(text[i:j])
                if piece is None:
                    break
                if piece < 0:
                    continue
                more = follows.get((before, piece))
                total = here + (self.weight(before, piece) if more is None else more)
                if total < cost[j]:
                    cost[j], last[j], back[j] = total, piece, i
            if text[i] not in self.ids and here + FALLBACK < cost[i + 1]:
                cost[i + 1], last[i + 1], back[i + 1] = here + FALLBACK, -1, i
        out, j = [], n
        while j:
            i = back[j]
            out += [last[j]] if last[j] >= 0 else [self.byte_ids[b] for b in reversed(text[i:j].encode())]
            j = i
        return out[::-1]

    def encoder(self) -> WordEncoder:
        """Encodes texts led by a space; no piece but runs of spaces crosses into the next word."""
        if any(SPACE in t.lstrip(SPACE) for t in self.ids):
            raise ValueError("the model has pieces of several words; such models aren't supported")
        return WordEncoder(lambda words: [np.array(self.shortest_path(w.replace(" ", SPACE)), np.int32).tobytes() for w in words],
                           re.compile(r"  | $"), re.compile(r"(?<=[^ ])(?= )"))

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` were made from."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def compiled(model: bytes) -> tuple[Pieces, WordEncoder]:
    """The transducer and its encoder, which a worker keeps with the words it knows for its next tasks."""
    pieces = Pieces(model)
    return pieces, pieces.encoder()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_ids, ids, decoded_same``: ids of every text, and whether decoding gives it back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encode = compiled(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                plain = [t.replace(SPACE, " ") for t in part.column("text").to_pylist()]
                codes = encode([" " + t if t else "" for t in plain])
                ids = np.frombuffer(b"".join(codes), np.int32)
                ends = np.cumsum([0, *(len(c) // 4 for c in codes)])
                same = [pieces.decode(ids[a:b].tolist()) == t for a, b, t in zip(ends[:-1], ends[1:], plain)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_ids": pa.array(np.diff(ends), pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), "decoded_same": pa.array(same, pa.bool_())})

    return texts(docs).mapInArrow(run, "doc_id bigint, n_ids bigint, ids array<int>, decoded_same boolean")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` of rows with ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = compiled(model)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "text": pa.array([pieces.decode(i or []) for i in batch.column("ids").to_pylist()], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the piece model of the folder named by TOKENIZER_DIR."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the check that they decode to its text."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_model())
