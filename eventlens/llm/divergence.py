"""How far the sources of each language differ in the terms they use, and by which terms.

Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased.
Each task counts the terms of its documents and writes them to a table with a
64-bit digest. From there on digests and numbers are shuffled: terms found in too
few documents drop out first, then the smallest and largest spelling of each digest
left show whether several terms share it. Such terms are counted by their spelling,
all others by digest alone. Spellings are joined back only to the terms that a
source is reported with.

A term's share in a source is ``1 + floor(SCALE * (count + 2) / (all + 2 * terms))``,
so a term that a source lacks has one too, and two shares ``p`` and ``q`` differ by
``floor((p - q)^2 / (p + q))``. All of it is whole numbers.

Null texts, languages and sources are empty ones. A source without terms is
compared like any other; a language without frequent terms has differences of 0.
Every row is a document, also where rows repeat; extra columns are ignored. An
empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import read_table
from eventlens.operators.handoff import HandOffs

TERM, GAP = re.compile(rb"[A-Za-z\x80-\xff]+"), re.compile(rb"[^A-Za-z\x80-\xff]")
SEGMENT = 1 << 20  # bytes of a text whose terms are listed at a time
HELD = 500_000     # different terms that a task counts before it writes them
BLOCK = 1_000      # terms whose shares are compared together
SCALE = 1_000_000_000


def terms(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a stretch at a time."""
    data, at = data.lower(), 0  # of bytes, this changes A-Z alone
    while at < len(data):
        gap = GAP.search(data, at + SEGMENT)
        end = gap.start() if gap else len(data)
        yield TERM.findall(data, at, end)
        at = end


def counted_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, uses, docs`` as each task counts them; every source also has a row with an empty term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = {}
        held: dict[tuple[str, str], Counter] = {}

        def written() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in uses.items():
                words, n = [b"", *found], len(found) + 1
                for at in range(0, n, 100_000):
                    part = words[at:at + 100_000]
                    yield pa.record_batch({"lang": pa.array([lang] * len(part)), "source": pa.array([source] * len(part)), "term": pa.array(part, pa.binary()),
                                           "uses": pa.array([found[w] for w in part], pa.int64()),
                                           "docs": pa.array([held[lang, source][w] for w in part], pa.int64())})
            uses.clear()
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                all_uses, seen = uses.setdefault((lang, source), Counter()), set()
                for part in terms(text.as_py()):
                    all_uses.update(part)
                    seen.update(part)
                held.setdefault((lang, source), Counter()).update(seen)
            if sum(map(len, uses.values())) > HELD:
                yield from written()
        yield from written()

    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (plain.mapInArrow(count, "lang string, source string, term binary, uses bigint, docs bigint")
            .withColumn("term", F.col("term").cast("string")))


def sent_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``table``, to be sent whole to every task if it has at most ``rows`` rows; a larger one is shuffled for its joins."""
    return F.broadcast(table) if table.count() <= rows else table


def share(uses: str, all_uses: str, n_terms: str) -> Column:
    """The share of a term, exactly."""
    return F.expr(f"1 + (cast({uses} + 2 as decimal(20,0)) * {SCALE}) div cast({all_uses} + 2 * {n_terms} as decimal(20,0))")


def pair_sums(blocks: DataFrame) -> DataFrame:
    """``lang, i, j, value``: differences of the sources with numbers ``i < j``, summed over each block of terms."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                base = batch.column("base")[row].values.to_numpy()
                entries = batch.column("entries")[row].values
                term, source, value = (entries.field(k).to_numpy() for k in range(3))
                term = np.unique(term, return_inverse=True)[1]
                p = np.tile(base[:, None], term.max() + 1)  # a row for each source
                p[source, term] = value
                for i in range(len(p) - 1):
                    other = p[i + 1:]
                    sums = ((other - p[i]) ** 2 // (other + p[i])).sum(axis=1)
                    yield pa.record_batch({"lang": pa.array([batch.column("lang")[row].as_py()] * len(sums)), "i": pa.array([i] * len(sums), pa.int32()),
                                           "j": pa.array(np.arange(i + 1, len(p), dtype=np.int32)), "value": pa.array(sums)})

    return blocks.mapInArrow(compare, "lang string, i int, j int, value bigint").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank`` of every language and source.

    Part ``pair`` ranks the other sources of the language by their difference,
    part ``term`` the ``top`` terms that the source uses more than its language.
    Terms count if at least ``least_docs`` documents of the language hold them.
    """
    tables, word = HandOffs(), ["lang", "digest"]
    found = tables.keep(counted_terms(docs).withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - digest_bits)))
    frequent = found.groupBy(*word).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select(*word)
    used = found.where("uses > 0").join(sent_if_small(tables.keep(frequent)), word)
    spelled = tables.keep(used.groupBy(*word).agg(F.min("term").alias("first"), F.max("term").alias("last")))
    clashes = tables.keep(spelled.where("first < last").select(*word))  # hardly any
    alone = used.select("source", *word, "uses", "docs").join(sent_if_small(clashes), word, "left_anti").withColumn("spelling", F.lit(""))
    clashing = used.join(sent_if_small(clashes), word).withColumnRenamed("term", "spelling")
    key = [*word, "spelling"]  # the spelling is empty unless terms share the digest
    sums = (F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    counts = tables.keep(alone.groupBy("source", *key).agg(*sums).unionByName(clashing.groupBy("source", *key).agg(*sums)))
    names = tables.keep(found.select("lang", "source").distinct())
    tables.drop(found)
    kept = counts.groupBy(*key).agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = tables.keep(kept.select(*key, "lang_uses", F.monotonically_increasing_id().alias("term")))
    counts = tables.keep(counts.drop("docs").join(kept, key))

    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_uses").alias("lang_n"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("uses").alias("n"))
    groups = tables.keep(names.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                          .fillna(0, ["n", "v", "lang_n"])
                          .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    shares = tables.keep(counts.join(groups, ["lang", "source"]).withColumn("p", share("uses", "n", "v")).withColumn("q", share("lang_uses", "lang_n", "v")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = (shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
            .withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top))
    named = best.join(spelled, ["lang", "digest"]).select(
        "lang", "source", F.lit("term").alias("part"), F.when(F.col("spelling") == "", F.col("first")).otherwise(F.col("spelling")).alias("item"), "value")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    named = named.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    base = groups.where("v > 0").withColumn("p", share("0", "n", "v")).groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("number", "p"))), lambda x: x["p"]).alias("base"))
    blocks = (shares.withColumn("block", F.expr(f"pmod(xxhash64(term), ceil(v / {BLOCK}))"))
              .groupBy("lang", "block").agg(F.collect_list(F.struct("term", "number", "p")).alias("entries")))
    sums = pair_sums(blocks.join(base, "lang").select("lang", "base", "entries"))
    one, other = groups.select("lang", "source", "number"), groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (one.join(other, "lang").where("number <> other").withColumn("i", F.least("number", "other")).withColumn("j", F.greatest("number", "other"))
             .join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.union(named)


def divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents, and the terms that mark each source."""
    return divergence(read_table(spark, data_dir, "documents"))
