"""What visitors do over time: sessions, returns by day of first visit, and the items viewed next.

Redelivered actions (equal ``seq``) count once. They share user and time, so they
meet when a user's actions are sorted and need no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, seconds_ts, utc_day
from eventlens.operators.ranking import top_n
from eventlens.operators.sequence import with_halo
from eventlens.sources.tables import read_behavior
from eventlens.plans.trending import page_view_rows

GAP = 1800
KINDS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def _once(rows: DataFrame, order: Window) -> DataFrame:
    """Rows without those that follow another delivery of theirs."""
    return rows.withColumn("_again", F.lag("seq").over(order) == F.col("seq")).where("_again is not true").drop("_again")


def _number(flag: Column) -> Column:
    return F.coalesce(flag.cast("long"), F.lit(0).cast("long"))


def user_sessions(behavior: DataFrame, gap: int = GAP, bucket: int = 3 * 3600) -> DataFrame:
    """Visits of each user: actions with at most ``gap`` seconds between them, and what they came to.

    A user's time is cut into buckets, each sorted by itself into parts of
    sessions. Parts are then joined across the edges of buckets. As parts lie more
    than ``gap`` apart or in different buckets, a user has few of them however many
    actions there are. Items are counted per session in a spread aggregation, so a
    crawler's endless session takes no single task either.
    """
    order = Window.partitionBy("user_id", "_bucket").orderBy("event_time", "seq")
    rows = _once(behavior.select("user_id", "item_id", "behavior", "event_time", "seq")
                 .withColumn("_bucket", floor_div(F.col("event_time"), bucket)), order)
    pause = F.col("event_time") - F.lag("event_time").over(order)
    rows = rows.withColumn("_new", _number(pause > gap)).withColumn("_part", F.sum("_new").over(order))
    part = ["user_id", "_bucket", "_part"]
    counts = (rows.groupBy(*part, "item_id")
              .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("actions"),
                   *(F.count_if(F.col("behavior") == value).alias(name) for name, value in KINDS.items())))

    along = Window.partitionBy("user_id").orderBy("first")
    parts = counts.groupBy(*part).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.col("first") - F.lag("last").over(along)
    begins = parts.withColumn("_begin", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    begins = begins.select(*part, F.max("_begin").over(along).alias("_start"))
    return (counts.join(begins, part).groupBy("user_id", "_start")
            .agg(F.max("last").alias("_end"), *(F.sum(c).alias(c) for c in ("actions", *KINDS)), F.count_distinct("item_id").alias("items"))
            .select("user_id", seconds_ts(F.col("_start")).alias("session_start"), seconds_ts(F.col("_end")).alias("session_end"),
                    "actions", *KINDS, "items"))


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Per day of first page view and later day, how many of that day's new visitors view pages again."""
    days = page_view_rows(behavior).select("user_id", utc_day(F.col("event_time")).alias("day")).distinct()
    own = Window.partitionBy("user_id")  # one row per day on which the user came
    visits = days.withColumn("cohort_day", F.min("day").over(own)).withColumn("day_offset", F.date_diff("day", "cohort_day"))
    counts = visits.groupBy("cohort_day", "day_offset").agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors").cast("double") / F.col("cohort_size"))


def next_items(behavior: DataFrame, n: int = 5, gap: int = GAP, bucket: int = 3 * 3600) -> DataFrame:
    """Per item, the ``n`` items that most users view directly after it, at most ``gap`` seconds later."""
    views = page_view_rows(behavior).select("user_id", "item_id", "event_time", "seq")
    order = Window.partitionBy("user_id", "_bucket").orderBy("event_time", "seq")
    rows = _once(with_halo(views, "event_time", gap, bucket), order)
    rows = rows.withColumn("_from", F.lag(F.struct("item_id", "event_time")).over(order))
    steps = rows.where(F.col("_own") & (F.col("event_time") - F.col("_from.event_time") <= gap) & (F.col("item_id") != F.col("_from.item_id")))
    pairs = steps.select(F.col("_from.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"), "user_id").distinct()
    users = pairs.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("users"))
    return top_n(users, ["item_id"], [F.col("users").desc(), F.col("next_item_id")], n).select("item_id", "rank", "next_item_id", "users")


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(read_behavior(spark, data_dir))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(read_behavior(spark, data_dir))


def next_item_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_items(read_behavior(spark, data_dir))
