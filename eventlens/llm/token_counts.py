"""Token counts of texts of any length: long ones are encoded in overlapping chunks.

A text longer than ``chunk`` is cut into chunks that share ``overlap`` characters
with the next one. Chunks are dealt to tasks and encoded apart, each token with
its place in the text. Where both chunks have the same token at the same place,
the text before it is counted in the first chunk and the rest in the second.

That gives the tokens of the whole text, because the tokens of a merge (BPE)
model are right exactly if every two neighbours are: had a merge crossed one of
their bounds, it would also have done so with these two tokens alone. Each pair
of neighbours comes from one of the chunks. Texts without such a token in some
overlap, for instance long runs of one letter, are cut again with wider ones, in
the end as one chunk.

Null and empty texts have no tokens. Every row is counted, also those that
repeat others or have no ``doc_id``; extra columns are ignored. An empty table
gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.piece_transducer import fields, read_model
from eventlens.llm.rows import join_hot, kept_on_disk, read_table, texts

MERGES = 2  # the model format's number for merge models
CODED = "digest string, k int, last boolean, n bigint, head array<bigint>, upto array<int>, tail array<bigint>, after array<int>"


@lru_cache(maxsize=1)
def tokenizer(model: bytes):
    """The library's encoder of a model, and how many characters each token completes.

    A character written as bytes is completed by the first of them.
    """
    from sentencepiece import SentencePieceProcessor

    if dict(fields(dict(fields(model))[2])).get(3) != MERGES:
        raise ValueError("only the tokens of merge (BPE) models can be joined from chunks")
    encoder = SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    width = [(not 0x80 <= int(p[3:5], 16) < 0xC0) if encoder.is_byte(i) else len(p) for i, p in enumerate(pieces)]
    return encoder, np.array(width, np.int64)


def places(ids: np.ndarray, width: np.ndarray, text: str) -> np.ndarray | None:
    """Where each token ends in ``text``; nothing if the model changes the text's characters."""
    ends = np.cumsum(width[ids])
    lead = (int(ends[-1]) if len(ends) else 0) - len(text)  # the model may put a space first
    return ends - lead if lead in (0, 1) else None


def joints(ids: np.ndarray, ends: np.ndarray, width: np.ndarray, a: int, z: int, zero: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens between characters ``a`` and ``z`` after which a text can be cut, and their numbers.

    A token is given by its end, counted from ``zero``, and its id in one number.
    """
    whole = np.append(width[ids[1:]] > 0, True)  # no byte of the same character follows
    at = np.flatnonzero(whole & (ends - width[ids] >= a) & (ends <= z))
    return (ends[at] - zero) << 32 | ids[at], at


def cut(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, bool, str]]:
    """Number, whether it is the last, and text of every chunk."""
    k = at = 0
    while True:
        last = at + chunk >= len(text)
        yield k, last, text[at:at + chunk]
        if last:
            return
        k, at = k + 1, at + chunk - overlap


def count_long(rows: DataFrame, model: bytes, chunk: int, overlap: int) -> DataFrame:
    """``digest, n_tokens`` of every different text of ``rows`` (``digest, text``)."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
                for k, last, piece in cut(text.as_py(), chunk, overlap):
                    yield pa.record_batch({"digest": [digest], "k": pa.array([k], pa.int32()), "last": [last], "piece": [piece]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = tokenizer(model)
        for batch in batches:
            for row in batch.to_pylist():
                text, out = row.pop("piece"), {"head": [], "upto": [], "tail": [], "after": []}
                ids = np.array(encoder.encode(text), np.int64)
                ends = places(ids, width, text)
                if ends is not None:
                    if row["k"]:
                        out["head"], at = joints(ids, ends, width, 0, overlap, 0)
                        out["upto"] = at + 1
                    if not row["last"]:
                        out["tail"], at = joints(ids, ends, width, chunk - overlap, chunk, chunk - overlap)
                        out["after"] = len(ids) - at - 1
                yield pa.record_batch({
                    "digest": [row["digest"]], "k": pa.array([row["k"]], pa.int32()), "last": [row["last"]], "n": pa.array([len(ids)], pa.int64()),
                    **{c: pa.array([v], pa.list_(pa.int64() if c in ("head", "tail") else pa.int32())) for c, v in out.items()}})

    cut_once = rows.mapInArrow(pieces, "digest string, k int, last boolean, piece string").dropDuplicates(["digest", "k"])
    coded = kept_on_disk(cut_once.mapInArrow(encode, CODED))
    before = coded.where("not last").select("digest", "k", "tail", "after")
    behind = coded.where("k > 0").select("digest", (F.col("k") - 1).alias("k"), "head", "upto")
    twice = (before.join(behind, ["digest", "k"]).withColumn("joint", F.get(F.array_intersect("tail", "head"), F.lit(0)))
             .select("digest", F.expr("after[int(array_position(tail, joint)) - 1] + upto[int(array_position(head, joint)) - 1]").alias("n")))
    counts = coded.select("digest", "n", F.lit(True).alias("met")).union(twice.select("digest", -F.col("n"), F.col("n").isNotNull()))
    done = kept_on_disk(counts.groupBy("digest").agg(F.sum("n").alias("n_tokens"), F.every("met").alias("met")))
    found, apart = done.where("met").select("digest", "n_tokens"), done.where("not met").select("digest")
    if apart.isEmpty():
        return found
    wider = overlap * 8
    return found.union(count_long(rows.join(apart, "digest", "left_semi"), model, max(chunk, 4 * wider), wider))


def count_tokens(docs: DataFrame, model: bytes, chunk: int = 16_384, overlap: int = 128) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``."""
    if not 0 < 2 * overlap <= chunk:
        raise ValueError("a chunk must hold two overlaps")
    rows = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("bigint"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = tokenizer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode(part.column("text").to_pylist(), num_threads=1)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"),
                                       "n_tokens": pa.array(list(map(len, ids)), pa.int64())})

    short = rows.where(F.col("n_bytes") <= chunk).mapInArrow(whole, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    long = rows.where(F.col("n_bytes") > chunk).withColumn("digest", F.sha2("text", 256))
    counts = count_long(long.select("digest", "text"), model, chunk, overlap)
    return short.union(join_hot(long.select("doc_id", "n_bytes", "digest"), counts, ["digest"]).select("doc_id", "n_bytes", "n_tokens"))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of every document, and whether they exceed a context of 4,096."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, data_dir, "documents"), model).withColumn("over_limit", F.col("n_tokens") > 4096)
