"""Shared pieces of the document operators: table access, joins on hot keys, connected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared_files import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, by a path that only Spark needs to open."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so extra columns never clash; null texts are empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def kept_on_disk(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as a table below the cluster's checkpoint folder and reread.

    A table tells the planner its true size. Checkpoints keep the estimate of the
    plan they end, and loops of joins multiply estimates until planning stalls.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_hot(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``many`` rows per key with ``one`` row per key, however many rows a key has.

    Adaptive execution splits a hot key's rows over tasks, but only where both
    sides are shuffled for the join itself. Grouped tables already lie by their
    key, so a hash of the key joins the condition, which has both dealt anew.
    """
    deal = F.pmod(F.xxhash64(*keys), F.lit(1 << 20))
    return many.withColumn("deal_", deal).join(one.withColumn("deal_", deal), [*keys, "deal_"], how).drop("deal_")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` of every node of ``edges`` (``a``, ``b``) but the roots themselves.

    A root is the smallest node that links lead to. Rounds of star contraction:
    larger neighbours move to a node's smallest neighbour, then smaller ones do,
    until nothing moves; each round is written to the checkpoint folder.
    """
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before = None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = join_hot(both.where("v > u"), least, ["u"]).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = join_hot(large, least, ["hi"]).select(
            F.explode(F.array(F.struct("hi", "m"), F.struct(F.col("lo").alias("hi"), "m"))).alias("x"))
        links = kept_on_disk(small.select(F.col("x.hi").alias("hi"), F.col("x.m").alias("lo")).where("hi <> lo").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = now
