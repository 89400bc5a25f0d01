"""Sinks for streaming jobs: append-only file sinks and idempotent per-batch folders."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_append(df: DataFrame, out: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append a streaming frame to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_console(df: DataFrame, label: str, output_mode: str = "append",
                  truncate: bool = False) -> StreamingQuery:
    """Print a stream's rows per micro-batch under a label, for inspection."""
    return (df.writeStream.format("console").queryName(label).outputMode(output_mode)
            .option("truncate", str(truncate).lower()).start())


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty frame that Spark knows to be empty, so that plans leave it out."""
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("_row")).select("_row.*")


def batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing a failed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def write_once(df: DataFrame, base: str, batch_id: int) -> None:
    """Like :func:`write_batch`, but leave a batch's rows alone once all are written.

    For tables that other streams read: a stream would take files written anew for further rows.
    """
    spark = df.sparkSession
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{batch_folder(base, batch_id)}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        write_batch(df, base, batch_id)


def start_foreach_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append", name: str | None = None,
                        available_now: bool = True, keep: bool = True) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch; handlers write per-batch folders
    so a retried batch overwrites its own earlier attempt.  The batch is computed once,
    however often the handler reads it, unless ``keep`` is false because it reads it once.
    What it keeps has as many partitions as its size asks for, so small batches don't
    leave hundreds of tiny files."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        if not keep:
            return handler(batch, batch_id)
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(once))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_outputs(df: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Write a stream's main and side outputs, each to its own folder ``out/<name>``.

    ``outputs`` maps a folder's name to the function that takes its rows from a micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, rows in outputs.items():
            write_batch(rows(batch), os.path.join(out, name), batch_id)

    return start_foreach_batch(df, handle, checkpoint, available_now=available_now)


def read_batches(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(base)
