"""A stored table of daily item statistics, kept current as actions arrive.

Every batch's actions are added to a log by day. The days on which they fall are
then counted anew from the log, so late actions correct past days, redelivered
ones count once wherever their copies came, and other days aren't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import SECONDS_PER_DAY, floor_div, utc_day
from eventlens.streaming.result_table import ResultTable
from eventlens.streaming.sinks import start_foreach_batch

ACTION = "seq long, user_id long, item_id long, behavior string, event_time long"


def item_days(actions: DataFrame) -> DataFrame:
    """Per UTC day and item: actions by kind, and the distinct users who viewed it."""
    once = actions.dropDuplicates(["seq"]).withColumn("day", utc_day(F.col("event_time")))
    users = once.groupBy("day", "item_id", "user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        *(F.count_if(F.col("behavior") == kind).alias(name) for name, kind in (("views", "pv"), ("carts", "cart"), ("favs", "fav"), ("buys", "buy"))))
    return users.groupBy("day", "item_id").agg(*(F.sum(c).alias(c) for c in ("actions", "views", "carts", "favs", "buys")),
                                               F.count_if(F.col("views") > 0).alias("visitors"))


def item_days_table(spark: SparkSession, out: str) -> ResultTable:
    """The table that :func:`start_item_days` keeps, in parts of a day."""
    return ResultTable(spark, f"{out}/daily", "day date, item_id long, actions long, views long, carts long, favs long, buys long, visitors long",
                       ["day", "item_id"], F.unix_date("day").cast("long"))


def start_item_days(spark: SparkSession, behavior: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the daily table below ``out`` current with a stream of actions."""
    table, log = item_days_table(spark, out), f"{out}/actions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = floor_div(F.col("event_time"), SECONDS_PER_DAY)
        # A retried batch replaces its own part of each day.
        (batch.withColumn("_day", day).withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_day", "_batch").parquet(log))
        days = [f"{log}/_day={r[0]}" for r in batch.select(day).distinct().collect()]
        logged = spark.read.schema(ACTION).option("basePath", log).parquet(*days) if days else batch.limit(0)
        table.revise(item_days(logged), batch_id, lambda old, new: new)

    rows = behavior.select("seq", "user_id", "item_id", "behavior", "event_time")
    return start_foreach_batch(rows, handle, checkpoint, available_now=available_now)
