"""Event-time disorder per table, for choosing watermark delays.

A row is behind when its event time is earlier than the largest event time
among rows that arrived before it (smaller ``seq``).  Redelivered copies
share a ``seq``, so they are counted once for the running maximum and as
often as given for the row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.prefix import prefix_max_before
from eventlens.sources.tables import read_table

# Event tables: their event-time column and its milliseconds per unit.
EVENT_TIME_MS = {
    "behavior_log": ("event_time", 1000),
    "ad_clicks": ("event_time", 1000),
    "marketing_events": ("event_ms", 1),
    "login_events": ("event_time", 1000),
    "order_events": ("event_time", 1000),
    "pay_receipts": ("event_time", 1000),
}


def arrival_lag_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Disorder of every given event table, one row each, in one plan.

    The running maximum over strictly earlier ``seq`` values is chunked per
    table; copies share a ``seq`` and so never see each other.  An empty
    table has a row of zeros.
    """
    parts = []
    for name, df in tables.items():
        col, scale = EVENT_TIME_MS[name]
        parts.append(df.select(F.lit(name).alias("table_name"), "seq", (F.col(col) * F.lit(scale)).alias("_ms")))
    rows = reduce(DataFrame.unionByName, parts)
    marked = prefix_max_before(rows, "seq", "_ms", "_before", by=["table_name"],
                               sizing_source=rows.select("table_name", "seq"))
    behind = F.col("_ms") < F.col("_before")
    found = marked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(behind).alias("behind_rows"),
        F.coalesce(F.max(F.when(behind, F.col("_before") - F.col("_ms"))), F.lit(0)).cast("long")
        .alias("max_lag_ms"))
    names = rows.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    return names.join(found, "table_name", "left").na.fill(0)


def arrival_lag_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lag_profile({name: read_table(spark, data_dir, name) for name in EVENT_TIME_MS})
