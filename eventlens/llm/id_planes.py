"""Token-id files whose blocks are transposed into planes before compression.

A file holds the documents of one range of ``doc_id``, in ascending order, as a
stream of token ids. The stream is cut into blocks of ``BLOCK`` ids. A block is
written plane by plane: first the lowest byte (or bit) of every id, then the
next, each compressed by itself with zstandard, so the empty high planes take
no room and similar bits lie together. Behind the blocks stand the compressed
table of documents and the chunk index, with which any block can be read alone:

    planes... | documents | chunk index | sizes of the last two, magic

All numbers are little-endian. A file appears under its name only once whole.

Null texts are empty; every document ends with ``end_id``. Rows without a
``doc_id`` come first; repeated rows are each written. An empty table gives no
rows.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import kept_on_disk, read_table, texts
from eventlens.llm.segments import WordEncoder
from eventlens.llm.shared_files import new_file, new_folder, open_file

BLOCK = 1 << 18  # ids in a block
MAGIC = b"idplanes"
TAIL = struct.Struct("<QQ8s")
CHUNK = np.dtype([("at", "<u8"), ("ids", "<u4"), ("sizes", "<u4", 32)])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<u1"), ("ids", "<u8")])


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of 32-bit ids, lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        return [np.packbits(c, bitorder="little").tobytes() for c in columns.T]
    return [np.ascontiguousarray(c).tobytes() for c in columns.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids whose planes these are."""
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if len(rows) == 32:
        bits = np.stack([np.unpackbits(r, count=n, bitorder="little") for r in rows], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.stack(rows, axis=1).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes one file; ``add`` takes the ids of the next document."""

    def __init__(self, out, bits: bool = False, level: int = 3):
        self.out, self.bits, self.zip = out, bits, zstandard.ZstdCompressor(level)
        self.waiting, self.n, self.at, self.chunks, self.documents = [], 0, 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self.waiting.append(ids)
        self.n += len(ids)
        if self.n >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for k in range(0, whole, BLOCK):
                self.block(ids[k:k + BLOCK])
            self.waiting, self.n = [ids[whole:]], len(ids) - whole

    def block(self, ids: np.ndarray) -> None:
        planes = [self.zip.compress(p) for p in to_planes(ids, self.bits)]
        sizes = [len(p) for p in planes]
        self.chunks.append((self.at, len(ids), sizes + [0] * (32 - len(sizes))))
        self.out.write(b"".join(planes))
        self.at += sum(sizes)

    def close(self) -> int:
        """Write what waits and the index; the number of ids in the file."""
        if self.n:
            self.block(np.concatenate(self.waiting))
        documents = self.zip.compress(np.array(self.documents, DOCUMENT).tobytes())
        index = self.zip.compress(np.array(self.chunks, CHUNK).tobytes())
        self.out.write(documents + index + TAIL.pack(len(documents), len(index), MAGIC))
        return sum(d[2] for d in self.documents)


class PlaneReader:
    """Reads a file by its chunk index."""

    def __init__(self, stream):
        self.stream, self.zip = stream, zstandard.ZstdDecompressor()
        size = stream.size()
        documents, index, magic = TAIL.unpack(self.read(size - TAIL.size, TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a file of id planes")
        self.documents = np.frombuffer(self.zip.decompress(self.read(size - TAIL.size - index - documents, documents)), DOCUMENT)
        self.chunks = np.frombuffer(self.zip.decompress(self.read(size - TAIL.size - index, index)), CHUNK)

    def read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def block(self, k: int) -> np.ndarray:
        """The ids of block ``k``, read alone."""
        chunk = self.chunks[k]
        sizes = chunk["sizes"][chunk["sizes"] > 0].tolist()
        data, ends = self.read(int(chunk["at"]), sum(sizes)), np.cumsum([0, *sizes])
        return from_planes([self.zip.decompress(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], int(chunk["ids"]))

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document with its ids, holding one block and one document at a time."""
        rest, k = np.zeros(0, "<u4"), 0
        for doc_id, known, n in self.documents.tolist():
            parts, have = [rest], len(rest)
            while have < n:
                parts.append(self.block(k))
                have, k = have + len(parts[-1]), k + 1
            ids = np.concatenate(parts) if len(parts) > 1 else rest
            rest = ids[n:]
            yield doc_id if known else None, ids[:n]


class TextEncoder:
    """Token ids of whole texts by a byte-level tokenizer file, each word encoded once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # a space after white space begins a word only if a visible character follows
        self.leads = np.zeros(1 + max(self.tokenizer.get_vocab().values()), bool)  # ids that begin with a space
        self.leads[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("\u0120")]] = True
        self.words = WordEncoder(self.in_rows, re.compile(r"\s (?:\s|\Z)"), re.compile(r"(?<=\S)(?= )"), limit=800_000)

    def library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def in_rows(self, words: list[str], row: int = 500) -> list[bytes]:
        """Ids of space-led words; those without inner white space go many to a text."""
        plain = [w for w in words if len(w.split()) == 1 and not w[-1].isspace()]
        known = dict(zip(plain, self.rows(plain, row)))
        rest = [w for w in words if w not in known]
        known.update(zip(rest, self.library(rest)))
        return [known[w] for w in words]

    def rows(self, words: list[str], row: int) -> list[bytes]:
        """Ids of words taken ``row`` to a text, told apart by the ids that begin with a space."""
        out = []
        for k in range(0, len(words), row):
            part = words[k:k + row]
            text = "".join(part)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            starts = (np.flatnonzero(self.leads[ids]) * 4).tolist()
            data = ids.tobytes()
            same = len(starts) == len(part)
            out += [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])] if same else self.library(part)
        return out

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text; one that holds a special token's characters is encoded whole."""
        whole = [any(s in t for s in self.special) for t in texts]
        head = [len(t) if w else t.find(" ") if " " in t else len(t) for t, w in zip(texts, whole)]
        head = [h if w or not re.search(r"\s\Z", t[:h]) else len(t) for h, t, w in zip(head, texts, whole)]
        first = self.library([t[:h] for t, h in zip(texts, head)])
        rest = self.words([t[h:] for t, h in zip(texts, head)])
        return [np.frombuffer(a + b, "<u4") for a, b in zip(first, rest)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder, which a worker keeps with the words it knows for its next tasks."""
    return TextEncoder(tokenizer)


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, bits: bool = False) -> DataFrame:
    """Write the ids of all documents below ``folder``; ``file, first_id, n_docs, n_ids`` of each file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, n, end = text_encoder(tokenizer), None, 0, np.array([end_id], "<u4")
        name = f"part-{TaskContext.get().partitionId():06d}.ids"
        batches = (b for b in batches if b.num_rows)
        head = next(batches, None)
        if head is None:
            return
        with new_file(folder, name) as out:
            writer, first = PlaneWriter(out, bits), head.column("doc_id")[0].as_py()
            while head is not None:
                for at in range(0, head.num_rows, 500):
                    part = head.slice(at, 500)
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                        writer.add(doc_id, np.concatenate([ids, end]))
                n += head.num_rows
                head = next(batches, None)
            total = writer.close()
        yield pa.record_batch({"file": [name], "first_id": pa.array([first], pa.int64()), "n_docs": [n], "n_ids": [total]})

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return kept_on_disk(ordered.mapInArrow(run, "file string, first_id bigint, n_docs bigint, n_ids bigint"))


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, in their order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                with open_file(folder, name) as stream:
                    for doc_id, ids in PlaneReader(stream):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                        start += len(ids)
                columns = zip(*rows)
                yield pa.record_batch({k: pa.array(c, pa.int64()) for k, c in zip(("doc_id", "start", "n_tokens", "ids_crc32"), columns)})

    before = F.sum("n_ids").over(Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).cast("bigint").alias("start"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids with the byte-level tokenizer of TOKENIZER_DIR, and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = new_folder(spark, "token-ids")
    return read_ids(write_ids(read_table(spark, data_dir, "documents"), tokenizer, folder), folder)
