"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

Documents are sets of word shingles. Each set gets a sketch of ``BINS`` values
in which every bin is filled; the chance that two sets agree in a bin is their
similarity. Bins are cut into ``BANDS`` bands of ``ROWS``; documents that agree
in a whole band are compared on their full sets. At a similarity of 0.8 a pair
shares no band with a chance below 1 in 10,000.

Equal sets are one class from the start, so copies cost nothing further. The
documents of a band bucket gather round the smallest of them, whatever the
band, which puts every candidate pair in at least one group. Large groups are
dealt in parts that each hold the group's centre; only where parts stay
unconnected are they compared with each other. Tasks report links that connect,
never all pairs.

Null texts and texts without words are empty sets, linked with nothing. Rows
that repeat a ``doc_id`` count as one document with several texts; rows without
one are classed but never the smallest member. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import components, join_hot, kept_on_disk, read_table, texts
from eventlens.llm.shingles import mix, shingle_sets

ROWS, BANDS = 5, 24
BINS = ROWS * BANDS
SLACK = 0.16  # 4.4 standard deviations of a sketch's estimate at a similarity of 0.8
PART = 512    # documents compared in one task
EMPTY = np.iinfo(np.uint64).max


def sketch(own: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Smallest hashed value per bin, with every bin of a non-empty set filled.

    In round ``i`` each element falls into one hashed bin with value ``i`` plus
    a hashed fraction, so earlier rounds win; after ``bins`` rounds, round
    ``bins + j`` sends every element to bin ``j``. Rounds stop once no bin is
    empty, which for sets much larger than ``bins`` is after the first.
    """
    out = np.full(bins, EMPTY, np.uint64)
    for i in range(2 * bins if len(own) else 0):
        h = mix(own + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        value = (np.uint64(i) << np.uint64(52)) | (h >> np.uint64(12))
        if i < bins:
            np.minimum.at(out, ((h & np.uint64(0xFFF)) * np.uint64(bins) >> np.uint64(12)).astype(np.int64), value)
        else:
            out[i - bins] = min(out[i - bins], value.min())
        if out.max() < EMPTY:
            break
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band; bands at different places never share a key."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, s1, s2, bands``: set size, two digests of the set, band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part.column("text"), words)
                bands = np.concatenate([band_keys(sketch(s)) if len(s) else s for s in sets])
                ends = np.cumsum([0, *(BANDS if len(s) else 0 for s in sets)])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "s1": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "s2": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.view(np.int64)))})

    return texts(docs).mapInArrow(run, "doc_id bigint, n_shingles bigint, s1 bigint, s2 bigint, bands array<bigint>")


def links_within(group: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Links that connect the documents of one group, as far as they are similar.

    ``label`` says what is connected already. With two values of ``part``, only
    documents of different parts are compared.
    """
    group = group.sort_values(["doc_id", "label"], ignore_index=True)
    sets = shingle_sets(pa.array(group["text"], pa.large_string()), words)
    ids, part = group["doc_id"].to_numpy(), group["part"].to_numpy()
    _, label = np.unique(group["label"].to_numpy(), return_inverse=True)
    across, found = len(np.unique(part)) > 1, []

    def compare(i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            if label[i] == label[j] or 100 * min(len(sets[i]), len(sets[j])) < percent * max(len(sets[i]), len(sets[j])):
                continue
            merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
            both = int((merged[1:] == merged[:-1]).sum())
            if 100 * both >= percent * (len(merged) - both):
                found.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]

    centre = int(np.flatnonzero(ids == group["centre"].iloc[0])[0]) if (ids == group["centre"].iloc[0]).any() else 0
    if not across:
        compare(centre, np.arange(len(ids)))
    if len(np.unique(label)) > 1 and len(ids) > 2:
        signs = np.stack([sketch(s) for s in sets])
        for i in range(len(ids) - 1):
            near = (signs[i + 1:] == signs[i]).mean(axis=1) >= percent / 100 - SLACK
            near &= label[i + 1:] != label[i]
            if across:
                near &= part[i + 1:] != part[i]
            compare(i, np.flatnonzero(near) + i + 1)
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def similar_links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` found in the groups of ``members`` (``doc_id, centre, task, part, label``)."""
    return (docs.join(members, "doc_id").groupBy("centre", "task")
            .applyInPandas(lambda g: links_within(g, words, percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Documents link when ``100 * common >= percent * union`` shingles;
    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    rows = kept_on_disk(sketches(docs, words))
    classes = (rows.where("n_shingles > 0").groupBy("s1", "s2", "n_shingles")
               .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")))
    bands = classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("band"))
    centres = bands.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    held = join_hot(bands, centres.select("band", "centre"), ["band"]).select("doc_id", "centre").distinct()
    parts = held.groupBy("centre").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    held = join_hot(held, parts, ["centre"]).withColumn("part", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)"))
    others = held.where("doc_id <> centre").select("doc_id", "centre", "part", "parts")
    own = parts.select(F.col("centre").alias("doc_id"), "centre", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "parts")
    members = kept_on_disk(others.unionByName(own).withColumn("label", F.col("doc_id")))
    needed = kept_on_disk(texts(docs).join(members.select("doc_id").distinct(), "doc_id"))
    links = kept_on_disk(similar_links(members.select("doc_id", "centre", F.col("part").cast("string").alias("task"), "part", "label"),
                                       needed, words, percent))
    roots = components(links)
    split = members.where("parts > 1").drop("label").join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "centre", "part", "parts", F.coalesce("root", "doc_id").alias("label"))
    loose = split.groupBy("centre").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("centre")
    across = kept_on_disk(join_hot(split, loose, ["centre"]).select(
        "doc_id", "centre", "part", "label", F.explode(F.expr("sequence(0, parts - 1)")).alias("other")).where("part <> other"))
    if not across.isEmpty():
        task = F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other"))
        more = similar_links(across.select("doc_id", "centre", task.alias("task"), "part", "label"), needed, words, percent)
        roots = components(links.union(more))
    named = (classes.drop("bands").join(roots, F.col("first_id") == F.col("node"), "left")
             .select("s1", "s2", F.col("n_shingles").alias("n"), F.coalesce("root", "first_id").alias("component")))
    full = join_hot(rows.where("n_shingles > 0").withColumn("n", F.col("n_shingles")), named, ["s1", "s2", "n"])
    return (full.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
            .union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, on shingles of four words."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
