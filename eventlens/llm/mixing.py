"""Sample documents so that token shares meet targets for source, language and topic.

Tokens are counted per cell (source, language, topic). Iterative proportional
fitting rakes the cell weights: each margin in turn is scaled to its target
until all of them hold. Weights share out a budget of tokens, by default as many
as the table has. A cell's part of it over its tokens is how often its documents
are taken on average: below 1 it is the chance to be sampled, above 1 documents
are repeated. So a scarce cell never thins out the others.

Targets are by default the measured shares to the power ``temper``, made to add
up to one, which lifts small sources and languages; any table of targets can be
given instead. Topics are the nearest of ``topics`` centres of hashed word
counts, taken relative to the language's mean so that a topic isn't a language.
Means and centres are learned from all documents: their word counts are written
once, and each round adds them up by topic where they lie.

Null and empty texts have no tokens and follow their cell. Null sources and
languages are one value of their own. Whether a document is sampled depends on
its ``doc_id`` only, so repeated rows share their fate; rows without an id
share one. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventlens.llm.rows import join_hot, kept_on_disk, read_table
from eventlens.llm.shingles import utf8, word_hashes

MARGINS = ("source", "lang", "topic")
BINS = 256
SCALE = 1 << 30  # of vectors that are added up as whole numbers


def word_counts(column: pa.Array) -> np.ndarray:
    """Hashed word counts of every text."""
    hashes, offsets = word_hashes(*utf8(column))
    n = np.diff(offsets)
    row = np.repeat(np.arange(len(n)), n)
    return np.bincount(row * BINS + (hashes % np.uint64(BINS)).astype(np.int64), minlength=len(n) * BINS).reshape(-1, BINS)


def unit(x: np.ndarray) -> np.ndarray:
    """Every row of ``x`` at length one."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Topics:
    """Topic centres, and the mean word profile of each language."""

    def __init__(self, means: dict[str, np.ndarray]):
        self.means = means
        self.centres = np.zeros((1, BINS))

    def relative(self, batch: pa.RecordBatch) -> np.ndarray:
        """Word profiles of a batch of ``lang, counts``, without what is usual in their language."""
        langs = batch.column("lang").dictionary_encode()
        means = np.array([self.means[lang] for lang in langs.dictionary.to_pylist()]).reshape(-1, BINS)
        return profiles(batch) - means[langs.indices.to_numpy()]

    def of(self, profiles: np.ndarray) -> pa.Array:
        """The topic of every row of :meth:`relative`."""
        return pa.array((profiles @ self.centres.T).argmax(axis=1).astype(str).tolist(), pa.string())


def profiles(batch: pa.RecordBatch) -> np.ndarray:
    """Damped word counts of every row as a vector of length one."""
    counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<i4").reshape(-1, BINS)
    return unit(np.log1p(counts))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000)


def mean_profiles(counted: DataFrame, vectors: Callable[[pa.RecordBatch], tuple[pa.Array, np.ndarray]]) -> dict:
    """The mean vector of each key over all rows; ``vectors`` gives the keys and vectors of a batch.

    Vectors are added up as whole numbers, so the order of the rows doesn't change the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in slices(batches):
            keys, x = vectors(batch)
            keys = keys.dictionary_encode()
            one = np.zeros((len(keys.dictionary), len(x)))
            one[keys.indices.to_numpy(), np.arange(len(x))] = 1
            total = np.column_stack([one @ np.rint(x * SCALE), one.sum(axis=1)]).astype(np.int64)
            for k, row in zip(keys.dictionary.to_pylist(), total):
                sums[k] = sums.get(k, 0) + row
        for k, row in sums.items():
            at = np.flatnonzero(row)
            yield pa.record_batch({"key": pa.array([k] * len(at), pa.string()), "bin": pa.array(at, pa.int32()), "part": pa.array(row[at], pa.int64())})

    found: dict = {}
    for r in (counted.select("lang", "counts").mapInArrow(run, "key string, bin int, part bigint")
              .groupBy("key", "bin").agg(F.sum("part").alias("part")).collect()):
        found.setdefault(r.key, np.zeros(BINS + 1))[r.bin] = r.part
    return {k: row[:BINS] / SCALE / row[BINS] for k, row in found.items()}


def learn_topics(counted: DataFrame, topics: int, settled: float = 1e-3) -> Topics:
    """Means and centres of all rows of ``lang, tokens, counts``.

    Centres start at the profiles of a few different documents and move to the
    mean of their topic, until none moves by more than ``settled`` (all have length
    one). Every move brings documents closer to their centres, so this ends; if
    rounding should lead back to centres that were left before, it ends there.
    """
    learned = Topics(mean_profiles(counted, lambda batch: (batch.column("lang"), profiles(batch))))
    hashed = counted.where("tokens > 0").select("lang", "counts", F.xxhash64("lang", "counts").alias("h"))
    chosen = [r.h for r in hashed.select("h").distinct().orderBy("h").limit(topics).collect()]
    if not chosen:
        return learned
    first = hashed.where(F.col("h").isin(chosen)).groupBy("h").agg(F.first("lang").alias("lang"), F.first("counts").alias("counts")).orderBy("h")
    learned.centres = unit(learned.relative(first.toArrow().combine_chunks().to_batches()[0]))

    def by_topic(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        x = learned.relative(batch)
        return learned.of(x), x

    moved, left = np.inf, set()
    while moved > settled and learned.centres.tobytes() not in left:
        left.add(learned.centres.tobytes())
        means = mean_profiles(counted, by_topic)
        before, learned.centres = learned.centres, learned.centres.copy()
        for k, mean in means.items():
            learned.centres[int(k)] = unit(mean[None])[0]
        moved = np.linalg.norm(learned.centres - before, axis=1).max()
    return learned


def counted_words(docs: DataFrame) -> DataFrame:
    """``doc_id, source, lang, tokens, counts`` of every document; tokens are words here."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = word_counts(part.column("text"))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "source": part.column("source"), "lang": part.column("lang"),
                                   "tokens": pa.array(counts.sum(axis=1), pa.int64()),
                                   "counts": pa.array([row.tobytes() for row in counts.astype("<i4")], pa.binary())})

    plain = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("source"),
                        F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return kept_on_disk(plain.mapInArrow(count, "doc_id bigint, source string, lang string, tokens bigint, counts binary"))


def profiled(docs: DataFrame, topics: int = 8) -> DataFrame:
    """``doc_id, source, lang, topic, tokens`` of every document."""
    counted = counted_words(docs)
    learned = learn_topics(counted, topics)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "source": part.column("source"), "lang": part.column("lang"),
                                   "topic": learned.of(learned.relative(part)), "tokens": part.column("tokens")})

    return kept_on_disk(counted.mapInArrow(place, "doc_id bigint, source string, lang string, topic string, tokens bigint"))


def tempered(cells: DataFrame, temper: float) -> DataFrame:
    """Targets ``margin, value, share``: measured shares to the power ``temper``, adding up to one."""
    tables = []
    for margin in MARGINS:
        sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("part"))
        whole = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("part")).agg(F.sum("part")).first()[0]
        tables.append(sums.select(F.lit(margin).alias("margin"), "value", (F.col("part") / F.lit(whole or 1.0)).alias("share")))
    return tables[0].union(tables[1]).union(tables[2])


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-3, most: int = 2_000_000) -> DataFrame:
    """``cells`` with ``weight``, token shares that meet every target share, and ``missed``.

    Values without a target, or with one of zero, get no weight. Rounds end once
    no margin needs a correction above ``tolerance``, or once corrections no longer
    shrink, as where empty cells rule the targets out: a hundred rounds take less
    than a millionth off them. ``missed`` is the part by which the cell's source,
    language or topic is then off its target, whichever is worst. Cells are few
    beside documents, so they are raked in memory; more than ``most`` of them, as
    with a source per address, are refused with an error.
    """
    if (found := cells.count()) > most:
        raise ValueError(f"{found} combinations of source, language and topic, more than {most}: give rare sources one common name")
    table, goals = cells.toArrow(), targets.toPandas()
    margins = []
    for margin in MARGINS:
        code, values = pd.factorize(table.column(margin).to_pandas())
        share = goals[goals["margin"] == margin].set_index("value")["share"].reindex(values).fillna(0.0)
        margins.append((code, share.to_numpy(float)))
    weight = table.column("tokens").to_numpy().astype(float)
    before, worst, done = np.inf, np.inf, 0
    while worst >= tolerance:
        worst = 0.0
        for code, share in margins:
            now = np.bincount(code, weight, len(share))
            factor = np.divide(share, now, out=np.zeros(len(share)), where=now > 0)
            worst = max(worst, np.abs(factor[factor > 0] - 1).max(initial=0.0))
            weight = weight * factor[code]
        done += 1
        if done % 100 == 0:
            if worst > before * (1 - 1e-6):
                break
            before = worst
    missed = np.zeros(len(weight))
    for code, share in margins:
        now = np.bincount(code, weight, len(share))
        missed = np.maximum(missed, np.abs(np.divide(now, share, out=np.ones(len(share)), where=share > 0) - 1)[code])
    schema = StructType([*cells.schema.fields, StructField("weight", DoubleType()), StructField("missed", DoubleType())])
    return cells.sparkSession.createDataFrame(table.append_column("weight", pa.array(weight)).append_column("missed", pa.array(missed)), schema)


def sample(docs: DataFrame, targets: DataFrame | None = None, temper: float = 0.8, budget: float | None = None) -> DataFrame:
    """``doc_id, source, lang, topic, tokens, probability, sampled, copies, missed`` of every document.

    ``copies`` says how often a document is taken, so that about ``budget`` tokens
    are; ``probability`` is its chance to be taken at all. ``missed`` is above zero
    where no weights meet all targets, see :func:`rake`.
    """
    rows = profiled(docs)
    cells = kept_on_disk(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    cells = rake(cells, kept_on_disk(tempered(cells, temper)) if targets is None else targets)
    tokens, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = (tokens if budget is None else budget) / weight if weight else 0.0
    rates = cells.select(*MARGINS, F.when(F.col("tokens") > 0, F.col("weight") * F.lit(scale) / F.col("tokens")).otherwise(1.0).alias("rate"), "missed")
    dice = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) / F.lit(float(1 << 53))
    copies = (F.floor("rate") + (dice < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    return join_hot(rows, rates, list(MARGINS)).select(
        "doc_id", *MARGINS, "tokens", F.least(F.lit(1.0), "rate").alias("probability"), (copies > 0).alias("sampled"), copies.alias("copies"), "missed")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling chance and number of copies of every document, towards tempered shares."""
    return sample(read_table(spark, data_dir, "documents"))
