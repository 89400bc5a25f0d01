"""Remove passages that an earlier document already holds, byte for byte.

Every string of ``LEAST`` bytes has an anchor: the 16 bytes in it with the
smallest hash. Equal strings have equal anchors, so strings are compared only
where an anchor occurs in several documents. Hashes of the stretches of text round
anchors are dealt out by anchor. A stretch that a smaller document holds too goes
whole. Different ones can only share a string if the bytes on one side of the anchor
agree, and the text of those alone is compared, dealt out by these bytes. Each task
sorts the suffixes of its stretches, takes the common prefixes of neighbours and
scans them with a stack. That gives the tree of common-prefix intervals; an interval
whose suffixes don't all follow the same byte is a repeat that can't be extended to
the left, and is reported with all its occurrences. Occurrences outside a repeat's
smallest document go. More than ``crowd`` different stretches that agree like this
would fill a task. Their strings are grouped one by one instead, spread over all tasks.

Whole copies of an earlier text are recognised by their digest and skip the
search. Null texts are empty. Rows without a ``doc_id`` count as the latest;
rows that repeat one don't remove anything from each other. Long texts are read
a block at a time; extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import join_hot, read_table, texts
from eventlens.llm.shingles import mix
from eventlens.operators.handoff import HandOffs

LEAST, GRAM = 50, 16
HALF = (LEAST - GRAM) // 2  # a string has at least so many bytes on one side of its anchor
LAST = np.iinfo(np.int64).max
BUCKET_DOCS = 500  # documents per bucket of anchors
PIECES = 10_000    # stretches of text whose suffixes are sorted together
BLOCK = 1 << 20    # bytes of a text that are hashed at a time
PLACE = np.uint64(2 * BLOCK - 1)  # bits that hold any place in a block
FACTORS = mix(np.arange(1, 7, dtype=np.uint64))[:, None] | np.uint64(1)
SPANS = "array<struct<a:bigint,z:bigint>>"


def grams(data: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place of a text."""
    h = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from every place
    return mix(h[:-8] * np.uint64(0x9E3779B97F4A7C15) + h[8:])


def smallest(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each anchor lies, and the first and last start of the strings it stands for."""
    # the place stands in the lowest bits, so the smallest number tells it, the leftmost on ties
    best, width, want = h & ~PLACE | np.arange(len(h), dtype=np.uint64), 1, LEAST - GRAM + 1
    while width < want:  # smallest hash of ever wider windows
        step = min(width, want - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    return (best[first] & PLACE).astype(np.int64), first, np.append(first[1:], len(best)) - 1


class Stretches(NamedTuple):
    """The text round each anchor of a text: all strings that the anchor stands for."""
    anchor: np.ndarray  # hash of the anchor
    start: np.ndarray
    end: np.ndarray
    same: np.ndarray    # hash of the whole stretch
    left: np.ndarray    # hash of the bytes before the anchor; 0 where no string holds more than those
    right: np.ndarray   # the same for the bytes after it


def stretches(data: bytes) -> Stretches:
    """The stretches of a text, which is read a block at a time."""
    found = []
    for at in range(0, len(data) - LEAST + 1, BLOCK):
        h = grams(data[at:at + BLOCK + LEAST - 1])
        anchor, first, last = smallest(h)
        end = last + LEAST
        places = np.stack((first, first + GRAM, first + 2 * GRAM, end - 3 * GRAM, end - 2 * GRAM, end - GRAM))
        same = mix((h[places] * FACTORS).sum(axis=0) + (end - first).astype(np.uint64))
        sides = [np.where(holds, h[place] % np.uint64(65535) + np.uint64(1), np.uint64(0)).astype(np.uint16)
                 for holds, place in ((anchor - first >= HALF, np.maximum(anchor - GRAM, 0)),
                                      (end - anchor - GRAM >= HALF, np.minimum(anchor + GRAM, len(h) - 1)))]
        found.append((h[anchor], first + at, end + at, same, *sides))
    if not found:
        return Stretches(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64, np.uint16, np.uint16)))
    return Stretches(*map(np.concatenate, zip(*found)))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a text: its hash, and the first and last start of the strings it stands for."""
    x = stretches(data)
    return x.anchor, x.start, x.end - LEAST


def common_prefix_intervals(lcp: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``length, left, right`` of every interval of sorted suffixes with a common prefix of ``least`` or more.

    ``lcp[i]`` is the common prefix of suffixes ``i - 1`` and ``i``; ``lcp[0]`` is 0.
    """
    stack: list[tuple[int, int]] = []
    at = np.flatnonzero((lcp >= least) | np.append(False, lcp[:-1] >= least))
    for i, now in zip([*at.tolist(), len(lcp)], [*np.where(lcp[at] >= least, lcp[at], 0).tolist(), 0]):
        left = i - 1
        while stack and stack[-1][0] > now:
            length, left = stack.pop()
            yield length, left, i - 1
        if now and (not stack or stack[-1][0] < now):
            stack.append((now, left))


def maximal_repeats(pieces: list[bytes], least: int = LEAST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, piece, start`` of every repeat that can't be extended, with all its occurrences.

    The beginning of a piece counts as a byte of its own, as what stands before it is unknown.
    """
    size = np.array([len(p) for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), np.maximum(0, size - least + 1))
    if not len(owner):
        return
    start = np.concatenate([np.arange(max(0, n - least + 1)) for n in size.tolist()])
    widest = int(size.max())
    # one more than each byte, so that 0 ends a piece; UTF-8 has no byte 255
    text = np.frombuffer(b"".join(pieces) + bytes(widest), np.uint8) + np.uint8(1)
    at = (np.cumsum(size) - size)[owner] + start
    rows = np.lib.stride_tricks.sliding_window_view(text, widest)[at]
    rows[np.arange(widest) >= (size[owner] - start)[:, None]] = 0
    order = np.argsort(rows.reshape(-1).view(f"S{widest}"), kind="stable")
    rows, owner, start, at = rows[order], owner[order], start[order], at[order]
    differs = (rows[1:] != rows[:-1]) | (rows[1:] == 0)
    lcp = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), widest))
    before = np.where(start > 0, text[at - 1].astype(np.int64), -1)
    turns = np.append(0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))).tolist()
    for length, left, right in common_prefix_intervals(lcp, least):
        if turns[left] != turns[right]:  # the suffixes don't all follow the same known byte
            yield length, owner[left:right + 1], start[left:right + 1]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with touching ones joined."""
    out: list[tuple[int, int]] = []
    for a, z in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(z, out[-1][1]))
        else:
            out.append((a, z))
    return out


def repeated_ranges(group: pd.DataFrame) -> pd.DataFrame:
    """The ranges of each stretch that a smaller document holds too, counted from its start."""
    group = group.sort_values("context", kind="stable", ignore_index=True)
    context, place, text = group["context"].to_numpy(), group["place"].to_numpy(), group["piece"].tolist()
    found: list[list[tuple[int, int]]] = [[] for _ in text]
    begin = 0
    while begin < len(group):  # contexts go together up to PIECES, which finds no more than each by itself
        end = int(np.searchsorted(context, context[min(begin + PIECES, len(group)) - 1], "right"))
        reach: dict[tuple[int, int], int] = {}
        for length, piece, start in maximal_repeats(text[begin:end]):
            places = place[begin + piece]
            late = places > places.min()
            for key in zip((begin + piece[late]).tolist(), start[late].tolist()):
                reach[key] = max(reach.get(key, 0), length)
        for (p, s), n in reach.items():
            found[p].append((s, s + n))
        begin = end
    return pd.DataFrame({"place": place, "same": group["same"], "found": [[{"a": a, "z": z} for a, z in merged(r)] for r in found]})


def shared_strings(pieces: DataFrame) -> DataFrame:
    """What :func:`repeated_ranges` finds in ``pieces``, by grouping each string of ``LEAST`` bytes."""
    strings = (pieces.withColumn("at", F.explode(F.expr(f"sequence(0, octet_length(piece) - {LEAST})")))
               .select("same", "place", "at", F.expr(f"substring(piece, at + 1, {LEAST})").alias("string")))
    first = strings.groupBy("string").agg(F.min("place").alias("first"))
    late = join_hot(strings, first, ["string"]).where("first < place")
    return late.groupBy("place", "same").agg(F.collect_set(F.expr(f"struct(bigint(at) a, bigint(at + {LEAST}) z)")).alias("found"))


def in_planes(x: np.ndarray) -> bytes:
    """Whole numbers with their first bytes together, then their second ones and so on, which compress well."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`in_planes` was given."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


PACKED = {"anchor": np.uint32, "same": np.uint64, "left": np.uint16, "right": np.uint16, "place": np.int64}


def met_elsewhere(group: pd.DataFrame, crowd: int) -> pd.DataFrame:
    """``place, same, context, crowded`` of stretches that other documents hold too, wholly or perhaps in part.

    ``group`` has all stretches of some anchors, packed. One that a smaller document
    holds has no context. Any other is named once for each side of its anchor that
    looks like that of a different stretch: a string that two stretches share has at
    least ``HALF`` bytes before its anchor or after it.
    """
    anchor, same, left, right, place = (np.concatenate([from_planes(b, kind) for b in group[name]]) for name, kind in PACKED.items())
    order = np.lexsort((place, same, anchor))
    anchor, same, left, right, place = (x[order] for x in (anchor, same, left, right, place))
    new = np.append(True, (same[1:] != same[:-1]) | (anchor[1:] != anchor[:-1]))
    begin = np.flatnonzero(new)
    late = place > place[begin][np.cumsum(new) - 1]
    late[1:] &= new[1:] | (place[1:] != place[:-1])  # each document once
    none = pd.array([pd.NA], "Int64").repeat(int(late.sum()))
    out = [pd.DataFrame({"place": place[late], "same": same[late].view(np.int64), "context": none, "crowded": False})]
    for side, x in enumerate((left, right)):
        one = begin[x[begin] > 0]
        context = anchor[one].astype(np.uint64) << np.uint64(32) | x[one].astype(np.uint64) << np.uint64(1) | np.uint64(side)
        order = np.lexsort((place[one], context))
        one, context = one[order], context[order]
        if len(one):
            edge = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
            size = np.diff(np.append(edge, len(one)))
            several = np.repeat(place[one[edge]] != place[one[edge + size - 1]], size)
            context = mix(context + mix(np.array([group["bucket"].iloc[0]], np.uint64)))
            out.append(pd.DataFrame({"place": place[one], "same": same[one].view(np.int64), "context": context.view(np.int64),
                                     "crowded": np.repeat(size > crowd, size)})[several])
    return pd.concat(part.astype({"context": "Int64"}) for part in out)


def repeated_stretches(rows: DataFrame, crowd: int) -> DataFrame:
    """What the documents at each ``place`` lose to smaller ones.

    ``copied`` has the ``text_hash`` of whole copies, ``lost`` the stretches that go
    whole and ``cut`` those that lose only the ranges given with them.
    """
    tables = HandOffs()
    buckets = max(8, rows.count() // BUCKET_DOCS)
    digests = rows.select("place", "text_hash", F.sha2("data", 256).alias("digest"))
    copies = tables.keep(join_hot(digests, digests.groupBy("digest").agg(F.min("place").alias("first")), ["digest"])
                         .where("place > first").select("place", "text_hash").distinct())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                found = [stretches(bytes(d)) for d in part["data"]]
                x = Stretches(*map(np.concatenate, zip(*found)))
                bucket = (x.anchor % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                own, begin = np.unique(bucket[order], return_index=True)
                cut = [*begin.tolist(), len(order)]
                columns = {"anchor": (x.anchor >> np.uint64(32)).astype(np.uint32), "same": x.same, "left": x.left, "right": x.right,
                           "place": np.repeat(part["place"].to_numpy(np.int64), [len(f.same) for f in found])}
                yield pd.DataFrame({"bucket": own} | {name: [in_planes(c[order[a:z]]) for a, z in zip(cut, cut[1:])] for name, c in columns.items()})

    singles = rows.join(copies, ["place", "text_hash"], "left_anti")
    met = tables.keep(singles.select("place", "data").mapInPandas(pack, "bucket bigint, " + ", ".join(f"{name} binary" for name in PACKED))
                      .groupBy("bucket").applyInPandas(lambda group: met_elsewhere(group, crowd), "place bigint, same bigint, context bigint, crowded boolean"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                out, pieces = [], []
                for r in batch.iloc[at:at + 200].itertuples(index=False):
                    data = bytes(r.data)
                    x = stretches(data)
                    if not len(x.same):
                        continue
                    same = x.same.view(np.int64)
                    order = np.argsort(same)
                    where = order[np.minimum(np.searchsorted(same, r.same, sorter=order), len(same) - 1)]
                    held = same[where] == r.same  # rows that repeat a doc_id may hold other texts
                    out.append((np.repeat(r.place, held.sum()), r.same[held], r.context[held], r.crowded[held]))
                    pieces += [data[a:z] for a, z in zip(x.start[where[held]].tolist(), x.end[where[held]].tolist())]
                if out:
                    yield pd.DataFrame(dict(zip(("place", "same", "context", "crowded"), map(np.concatenate, zip(*out)))) | {"piece": pieces})

    asked = met.where("context is not null").groupBy("place").agg(F.collect_list(F.struct("same", "context", "crowded")).alias("asked"))
    pieces = tables.keep(singles.join(asked, "place").select("place", "data", "asked.same", "asked.context", "asked.crowded")
                         .mapInPandas(cut_out, "place bigint, same bigint, context bigint, crowded boolean, piece binary"))
    few = (pieces.where("not crowded").groupBy(F.pmod("context", F.lit(buckets)).alias("bucket"))
           .applyInPandas(repeated_ranges, f"place bigint, same bigint, found {SPANS}"))
    cut = few.where("size(found) > 0").union(shared_strings(pieces.where("crowded")))
    none = F.lit(None)
    all_lost = (met.where("context is null").select("place", "same", none.cast(SPANS).alias("found"), none.cast("bigint").alias("text_hash"))
                .unionByName(cut, allowMissingColumns=True).unionByName(copies, allowMissingColumns=True))
    out = tables.keep(all_lost.groupBy("place").agg(
        F.collect_set("text_hash").alias("copied"), F.collect_list(F.when(F.col("found").isNull(), F.col("same"))).alias("lost"),
        F.collect_list(F.when(F.col("found").isNotNull(), F.struct("same", "found"))).alias("cut")))
    for used in (copies, met, pieces):
        tables.drop(used)
    return out


def lost_ranges(data: bytes, lost: np.ndarray, cut: list) -> list[tuple[int, int]]:
    """The byte ranges that a text loses, given its stretches that :func:`repeated_stretches` names."""
    x = stretches(data)
    same = x.same.view(np.int64)
    whole = np.isin(same, lost)
    ranges = [*zip(x.start[whole].tolist(), x.end[whole].tolist())]
    parts: dict[int, list] = {}
    for k in cut:
        parts.setdefault(k["same"], []).extend(k["found"])
    for i in np.flatnonzero(np.isin(same, np.array([*parts], np.int64))).tolist():
        ranges += [(int(x.start[i]) + r["a"], int(x.start[i]) + r["z"]) for r in parts[int(same[i])]]
    return merged(ranges)


def remove_repeats(docs: DataFrame, crowd: int = 2_000) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` of every row: removed byte ranges and what is left (binary)."""
    rows = texts(docs).select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64("text").alias("text_hash"),
                              F.col("text").cast("binary").alias("data"))
    gone = repeated_stretches(rows.drop("doc_id"), crowd)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                data = bytes(r.data)
                if r.whole:
                    spans = [(0, len(data))] * (len(data) >= LEAST)
                else:
                    spans = lost_ranges(data, r.lost, r.cut) if r.lost is not None else []
                ends = [0, *(x for s in spans for x in s), len(data)]
                out.append((r.doc_id, len(data), [{"a": a, "z": z} for a, z in spans], b"".join(data[a:z] for a, z in zip(ends[::2], ends[1::2]))))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    return (rows.join(gone, "place", "left").select("doc_id", "data", "lost", "cut",
                                                  F.coalesce(F.array_contains("copied", F.col("text_hash")), F.lit(False)).alias("whole"))
            .mapInPandas(apply, "doc_id bigint, n_bytes bigint, spans array<struct<a:bigint,z:bigint>>, kept binary"))


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and the digest of what it keeps."""
    out = remove_repeats(read_table(spark, data_dir, "documents"))
    lost = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["z"] - s["a"])
    return out.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
