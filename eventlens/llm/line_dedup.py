"""Drop lines that many documents share, keeping them in one document only.

A line's key is the line stripped of ASCII white space with A-Z lower-cased.
Keys of at least ``min_chars`` code points found in at least ``min_docs``
documents keep their lines in the largest ``doc_id`` holding them and lose
them everywhere else.

Only hashes and positions of lines move through the search. They are
range-partitioned by hash and document, so the occurrences of a line that a
third of all documents hold spread over many tasks, and sorted by document and
position, so each task streams the occurrences of a line document by document.
What comes back per document is a sparse bitmap of dropped lines; a text is
touched again only to apply its bitmap.

Null texts count as empty (one empty line). Rows that repeat a ``doc_id`` are
each answered, and count as one document; rows without a ``doc_id`` hold their
lines like a document smaller than all others. An empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import join_hot, kept_on_disk, read_table, texts

EDGE = " \t\n\x0b\x0c\r"
WORD_BITS = 63  # bits used of each signed 64-bit bitmap word


def line_key(line: Column) -> Column:
    """The line stripped at both ends with A-Z lower-cased and all else as it is."""
    bare = F.trim(line, F.lit(EDGE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Per document that loses lines: its drop bitmap and the number of lines dropped.

    Returns ``doc_id, text_hash, drop_bits map<int,bigint>, n_dropped``; bit
    ``i % 63`` of word ``i // 63`` is set when line ``i`` goes.
    """
    lines = (texts(docs)
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    held = kept_on_disk(lines.repartitionByRange("h1", "h2", "doc_id")
                        .sortWithinPartitions("h1", "h2", "doc_id", "text_hash", "pos")
                        .groupBy("h1", "h2", "doc_id", "text_hash").agg(F.collect_list("pos").alias("at")))
    shared = (held.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs))
    lost = (join_hot(held, shared, ["h1", "h2"])
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .select("doc_id", "text_hash", F.explode("at").alias("pos")))
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    return (lost.groupBy("doc_id", "text_hash", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("drop_bits"),
                 F.sum(F.bit_count("bits")).cast("bigint").alias("n_dropped")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``row, n_lines, n_dropped``: every row of ``docs`` as a struct, its ``text`` without the lines that go."""
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("of_hash", F.xxhash64(text))
    drops = dropped_lines(docs, min_chars, min_docs)
    left = F.expr(f"""array_join(filter(split(row.text, '\n'), (x, i) ->
        (coalesce(drop_bits[cast(i div {WORD_BITS} as int)], 0L) & shiftleft(1L, i % {WORD_BITS})) = 0), '\n')""")
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return (rows.join(drops, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("of_hash") == F.col("text_hash")), "left")
            .select(F.col("row").withField("text", F.when(F.col("n_dropped").isNull(), F.col("row.text")).otherwise(left)).alias("row"),
                    n_lines.cast("bigint").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what stays of every document."""
    out = drop_shared_lines(read_table(spark, data_dir, "documents"))
    kept = F.coalesce("row.text", F.lit("")).cast("binary")
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))
