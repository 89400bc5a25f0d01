"""Tables that a job writes between its steps, so that later steps don't repeat earlier ones.

Each lies in a folder of its own below the cluster's shared checkpoint folder,
where it survives lost executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import checkpoint_dir


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of what is written here at once, not when its driver next collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class HandOffs:
    """The tables of one run; :meth:`drop` removes those that no result needs any more."""

    def __init__(self) -> None:
        self.folders: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` computed once, as a table."""
        spark = df.sparkSession
        folder = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
        with shuffles_removed(spark):
            df.write.option("compression", "zstd").parquet(folder)
        table = spark.read.schema(df.schema).parquet(folder)
        self.folders[id(table)] = table, folder
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that :meth:`keep` returned."""
        remove_folder(table.sparkSession, self.folders.pop(id(table))[1])
