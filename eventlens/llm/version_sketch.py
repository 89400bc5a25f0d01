"""Fingerprints that tell which passages two versions of a text don't share.

A text is cut into passages at line ends and at content-defined points, so an
edit changes only the passages it touches. An invertible Bloom lookup table
adds every passage digest to one cell in each of three groups. Subtracting two
tables cancels what both texts hold; peeling cells that are left with a single
digest recovers the rest. If peeling gets stuck, both tables are built anew at
twice the size. The recovered digests give the likeness: common passages over
all passages.

Null texts are empty; equal texts have equal fingerprints, and two empty ones a
likeness of 1. Documents are ordered by ``doc_id``, then text; rows without an
id come last. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import read_table, texts
from eventlens.llm.shingles import mix

CELLS = 24       # cells of a stored fingerprint, in three groups
SPAN_DOCS = 2_000
MOST_SPANS = 10_000
ONE, MINUS = np.uint64(1), np.uint64(2**64 - 1)  # counts of a digest that only one side holds


def passages(text: str) -> np.ndarray:
    """The sorted distinct digests of a text's passages, about 128 bytes each."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(0, np.uint64)
    b = np.frombuffer(data, np.uint8)
    cut = b == 10
    if len(b) > 4:
        w = b.astype(np.uint32)
        four = w[3:] | w[2:-1] << np.uint32(8) | w[1:-2] << np.uint32(16) | w[:-3] << np.uint32(24)
        cut[3:] |= (four * np.uint32(0x9E3779B1)) >> np.uint32(25) == 0
    ends = [0, *(np.flatnonzero(cut) + 1).tolist(), len(data)]
    return np.unique(np.array([xxhash.xxh3_64_intdigest(data[a:z]) for a, z in zip(ends, ends[1:]) if z > a], np.uint64))


def places(digests: np.ndarray, cells: int) -> np.ndarray:
    """The cell of every digest in each of the three groups."""
    group = cells // 3
    return np.stack([(mix(digests + np.uint64(g * 1_000_003 + cells)) % np.uint64(group)).astype(np.int64) + g * group for g in range(3)])


def tables(sets: list[np.ndarray], cells: int) -> np.ndarray:
    """One table per set of digests: per cell the count, the sum of digests and the sum of their checks."""
    out = np.zeros((3, len(sets) * cells), np.uint64)
    digests = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * cells
    for place in places(digests, cells):
        for k, what in enumerate((np.ones(len(digests), np.uint64), digests, mix(digests))):
            np.add.at(out[k], owner + place, what)
    return out.reshape(3, len(sets), cells)


def peel(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests recovered from each subtracted table, as a number, and whether all were."""
    left, found, cells = left.copy(), np.zeros(left.shape[1], np.int64), left.shape[2]
    while True:
        count, total, check = left
        plus = (count == ONE) & (mix(total) == check)
        minus = (count == MINUS) & (mix(total * MINUS) == check * MINUS)
        table, cell = np.nonzero(plus | minus)
        if not len(table):
            return found, ~left.any(axis=(0, 2))
        sign = np.where(plus[table, cell], ONE, MINUS)
        single = np.unique(np.stack([table.astype(np.uint64), total[table, cell] * sign, sign]), axis=1)
        table, digests, sign = single[0].astype(np.int64), single[1], single[2]
        found += np.bincount(table, minlength=len(found))
        for place in places(digests, cells):
            for k, what in enumerate((np.ones(len(digests), np.uint64), digests, mix(digests))):
                np.subtract.at(left[k], (table, place), what * sign)


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Common passages over all passages, for each pair of passage sets."""
    different, todo, cells = np.zeros(len(a), np.int64), np.arange(len(a)), CELLS
    while len(todo):
        found, whole = peel(tables([a[i] for i in todo], cells) - tables([b[i] for i in todo], cells))
        different[todo[whole]] = found[whole]
        todo, cells = todo[~whole], cells * 2
    both = np.array([len(x) + len(y) for x, y in zip(a, b)])
    return np.where(both == 0, 1.0, (both - different) / np.maximum(both + different, 1))


def fingerprints(sets: list[np.ndarray]) -> list[str]:
    """The smallest table of every set, as text."""
    count, total, check = tables(sets, CELLS)
    packed = np.concatenate([count.astype("<u4").view(np.uint8).reshape(len(sets), -1), total.view(np.uint8).reshape(len(sets), -1),
                             check.astype("<u2").view(np.uint8).reshape(len(sets), -1)], axis=1)
    return [base64.b85encode(row.tobytes()).decode() for row in packed]


def with_successor(docs: DataFrame) -> DataFrame:
    """``span, extra, doc_id, text`` sorted so that every document is followed by the next one.

    Spans of ``doc_id`` begin at ids found in the table. The document at which a
    span begins is added, as ``extra``, behind the span before it; the first of
    all stands behind the last.
    """
    rows = texts(docs)
    spans = min(MOST_SPANS, max(1, rows.count() // SPAN_DOCS))
    begins = rows.agg(F.percentile_approx("doc_id", [k / spans for k in range(spans)], 100_000)).first()[0]
    begins = np.unique(np.array(begins or [0], np.int64))

    @F.pandas_udf("array<int>")
    def span_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        value = ids.fillna(0).to_numpy(np.int64)
        own = np.where(known, np.maximum(np.searchsorted(begins, value, "right") - 1, 0), len(begins) - 1)
        first = known & (begins[own] == value)
        return pd.Series([[o, (o - 1) % len(begins)] if f else [o] for o, f in zip(own.tolist(), first.tolist())])

    dealt = rows.select("doc_id", "text", F.posexplode(span_of("doc_id")).alias("extra", "span"))
    return dealt.repartition("span").sortWithinPartitions("span", "extra", F.col("doc_id").asc_nulls_last(), "text")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Every document against itself with its end replaced, and against the next document.

    The last quarter of the code points gives way to as many from the beginning
    of the next document.
    """
    def closed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The batches; where no document has an id, the first one once more behind the last."""
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = batch.iloc[:1] if first is None else first, batch.iloc[-1:]
            yield batch
        if last is not None and last["extra"].iloc[0] == 0:
            yield first

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in closed(batches):
            for at in range(0, len(batch), 400):
                rows = batch.iloc[at:at + 400]
                rows = rows if waiting is None else pd.concat([waiting, rows])
                waiting, own = rows.iloc[-1:], np.flatnonzero(rows["extra"].to_numpy()[:-1] == 0)
                if not len(own):
                    continue
                text = rows["text"].tolist()
                edited = [text[i][:len(text[i]) - len(text[i]) // 4] + text[i + 1][:len(text[i]) // 4] for i in own]
                sets, changed = [passages(t) for t in text], [passages(t) for t in edited]
                mine = [sets[i] for i in own]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].iloc[own].astype("Int64"), "n_chars": [len(text[i]) for i in own],
                    "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                    "fingerprint": fingerprints(mine), "edited_fingerprint": fingerprints(changed),
                    "near_edited": likeness(mine, changed), "near_next": likeness(mine, [sets[i + 1] for i in own])})

    return with_successor(docs).mapInPandas(run, """doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,
        edited_fingerprint string, near_edited double, near_next double""")


def version_sketch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_versions(read_table(spark, data_dir, "documents"))
