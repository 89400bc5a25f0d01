"""Raw delimited text files as line tables, for the parsers in :mod:`eventlens.sources.feeds`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """Lines of text files as ``line_id, feed, line``.

    ``line_id`` is unique and follows file name, then position in the file; it is not
    dense.  Spark hands large files out in blocks, so an id is the file's place among the
    sorted names, then the block's first byte plus the line's number within the task: as a
    line takes a byte or more, no block reaches the ids of the next.  ``feed`` labels
    every line when the files hold a single feed.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.input_file_name().alias("file"),
        F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("number"))
    names = [(name, place) for place, name in enumerate(sorted(spark.read.text(path).inputFiles()))]
    files = spark.createDataFrame(names, "file string, place long")
    # A later block leaves the line that its first byte falls in to the block before.
    at = F.col("start") + (F.col("start") > 0).cast("long") + F.col("number")
    return lines.join(files, "file").select((F.shiftleft("place", 40) + at).alias("line_id"),
                                            F.lit(feed).cast("string").alias("feed"), "line")


def stream_lines(spark: SparkSession, path: str, feed: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``feed, line`` rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.lit(feed).cast("string").alias("feed"), F.col("value").alias("line"))


def stream_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path/<feed>/`` as a stream of ``feed, line`` rows, one stream for all feeds.

    Only a line feed ends a line. Spark's text reader also cuts at carriage returns and
    drops a byte-order mark at a file's start, so files are read as bytes and cut here.
    A task holds one file at a time; files are what collectors rotate, at most 2 GB each.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = F.split(F.col("content").cast("string"), "\n")
    closed = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return reader.load(f"{path}/*").select(F.element_at(F.split("path", "/"), -2).alias("feed"), F.explode(closed).alias("line"))
