"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. :func:`run`
writes what a stage returns as Parquet in the cluster's checkpoint folder and
hands the reread table to the next one. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import line_dedup, minhash, mixing, piece_transducer, toxicity
from eventlens.llm.rows import read_table
from eventlens.llm.shared_files import new_folder


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but the rows whose ``doc_id`` is in ``ids``; rows without an id stay."""
    gone = ids.select(F.struct("doc_id").alias("gone_")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("gone_.doc_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents that score below ``threshold`` for toxicity."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), labels)
    return docs.where(toxicity.score("text", model) < threshold)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least three share; one of them keeps each."""
    out = line_dedup.drop_shared_lines(docs).select("row.*")
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that links of similarity 0.8 connect."""
    return without(docs, minhash.near_duplicates(docs).where("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled towards balanced shares of source, language and topic; scarce ones are repeated.

    Rows that share an id are taken equally often; rows without an id stay.
    """
    taken = mixing.sample(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("copies").alias("copies")).where("copies <> 1")
    return (docs.join(taken.select(F.struct("doc_id", "copies").alias("taken_")), docs["doc_id"] == F.col("taken_.doc_id"), "left")
            .withColumn("taken_", F.explode(F.array_repeat(F.lit(0), F.coalesce("taken_.copies", F.lit(1))))).select(*docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return piece_transducer.encode_texts(docs, piece_transducer.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
