"""Near-duplicate embeddings by E8 lattice hashing, checked by exact cosine.

Unit vectors are projected onto eight random directions and decoded to points
of the E8 lattice, once per table. A vector is entered under its nearest point
and under neighbouring ones, so that two close vectors on either side of a cell
wall still meet. Vectors of one cell gather round the smallest of them, and
within these groups every cosine is computed in double precision in blocks.

Only vectors of equal, non-null labels are compared. A null, zero or non-finite
vector, or one without an id, links with nothing but still gets its row. Rows
that repeat a ``vec_id`` are one vector as far as ids go. Equal vectors of a label
are told by their digest and searched as one that counts as often as it occurs. A
group's pairs are counted in its tasks, not written out. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import components, join_hot, kept_on_disk, read_table

TABLES, CELL, SEED = 14, 0.8, 7
PART = 1024  # vectors of one block; a task compares two blocks
CENTRE_BLOCK = 4096  # centres looked at together when two vectors are tested for a common one


def e8_points(x: np.ndarray) -> np.ndarray:
    """Eight near E8 points of every row of ``x``, doubled so that they are whole numbers.

    E8 is the integer points with an even sum, and the same shifted by a half.
    In both halves the rounded point is mended by moving the coordinates that
    rounding changed most, which gives the nearest point and three neighbours.
    """
    found, row = [], np.arange(len(x))
    for shift in (0.0, 0.5):
        near = np.round(x - shift)
        error = x - shift - near
        order = np.argsort(-np.abs(error), axis=1)
        odd = near.sum(axis=1) % 2 != 0
        step = np.where(error >= 0, 1.0, -1.0)
        for even_moves, odd_moves in (((), (0,)), ((0, 1), (1,)), ((0, 2), (2,)), ((1, 2), (3,))):
            point = near.copy()
            for moves, rows in ((even_moves, ~odd), (odd_moves, odd)):
                for k in moves:
                    at = order[rows, k]
                    point[row[rows], at] += step[row[rows], at]
            found.append(2 * (point + shift))
    return np.stack(found, axis=1).astype(np.int64)


def cells(unit: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Hashes of the cells that every vector is entered under, for all tables."""
    rng, keys = np.random.default_rng(SEED), []
    mixers = rng.integers(1, 1 << 62, 8, dtype=np.int64) * 2 + 1
    for table in range(TABLES):
        points = e8_points(unit @ rng.standard_normal((unit.shape[1], 8)) / CELL)
        keys.append((points * mixers).sum(axis=2) * 1_000_003 + (label[:, None] * TABLES + table) * 7_919)
    return np.concatenate(keys, axis=1)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    x = np.array([np.asarray(v, float) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links_counted(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per vector of a task: links counted here, and the smallest vector it reaches within the task.

    Two vectors may share several centres; their link counts at the smallest.
    """
    ids, part, centre = group["vec_id"].to_numpy(), group["part"].to_numpy(), group["centre"].iloc[0]
    unit = unit_rows(group["embedding"])
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if part.min() != part.max():
        linked &= part[:, None] != part
    smaller = sorted({c for row in group["centres"] for c in row if c < centre})
    here = linked.copy()
    for at in range(0, len(smaller), CENTRE_BLOCK):
        place = {c: k for k, c in enumerate(smaller[at:at + CENTRE_BLOCK])}
        held = np.zeros((len(ids), len(place)), np.float32)
        for i, row in enumerate(group["centres"]):
            held[i, [place[c] for c in row if c in place]] = 1
        here &= held @ held.T == 0
    counts = here @ group["copies"].to_numpy(np.int64)
    root = ids.copy()
    while True:
        reached = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (reached == root).all():
            break
        root = reached
    return pd.DataFrame({"vec_id": ids, "n": counts, "root": root})[(counts > 0) | (root != ids)]


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vectors`` (``vec_id, embedding, label``)."""
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = vectors.where("""vec_id is not null and label is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)""")
    sound = sound.dropDuplicates(["vec_id"])
    digests = kept_on_disk(sound.select("vec_id", F.xxhash64("label", "embedding").alias("h1"), F.xxhash64(F.lit(1), "label", "embedding").alias("h2")))
    classes = digests.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    copies = kept_on_disk(join_hot(digests, classes, ["h1", "h2"]).select("vec_id", "first", "copies"))
    sound = sound.join(copies.where("vec_id = first").select("vec_id", "copies"), "vec_id")

    def enter(batches):
        for rows in batches:
            for _, same in rows.groupby(rows["embedding"].map(len)):
                for at in range(0, len(same), 2000):
                    part = same.iloc[at:at + 2000]
                    keys = cells(unit_rows(part["embedding"]), part["label"].to_numpy(np.int64) * 65_537 + len(part["embedding"].iloc[0]))
                    yield pd.DataFrame({"vec_id": np.repeat(part["vec_id"].to_numpy(), keys.shape[1]), "cell": keys.ravel()})

    entered = kept_on_disk(sound.mapInPandas(enter, "vec_id bigint, cell bigint").distinct())
    centres = entered.groupBy("cell").agg(F.min("vec_id").alias("centre"), F.max("vec_id").alias("last")).where("centre < last")
    held = kept_on_disk(join_hot(entered, centres.select("cell", "centre"), ["cell"]).select("vec_id", "centre").distinct())
    parts = held.groupBy("centre").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = held.groupBy("vec_id").agg(F.collect_set("centre").alias("centres"))  # at most one per table and neighbour
    dealt = (join_hot(held, parts, ["centre"]).withColumn("part", F.expr("cast(pmod(xxhash64(vec_id), parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))))
    members = (dealt.select("vec_id", "centre", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
               .join(sound.join(own, "vec_id").select("vec_id", "embedding", "copies", "centres"), "vec_id"))
    found = kept_on_disk(members.groupBy("centre", "i", "j").applyInPandas(lambda g: links_counted(g, least), "vec_id bigint, n bigint, root bigint"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = (copies.where("vec_id = first").join(counts, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left")
             .select("first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "first").alias("root")))
    linked = join_hot(copies.select("vec_id", "first"), found, ["first"])
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.93."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
