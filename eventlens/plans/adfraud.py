"""Ad-click fraud capping, blacklist warnings and clicks per province and city.

A user may click one ad at most ``cap`` times per UTC day; later clicks are
dropped and the first click over the cap raises one warning.  Positions are
numbered in ``(event_time, seq)`` order with ``row_number`` filtered to the
first ``cap + 1`` rows, which Spark plans as a per-task group limit: even a
bot's group of millions of clicks ships at most ``cap + 1`` rows per task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import trim_control
from eventlens.functions.time import seconds_ts, utc_day
from eventlens.operators.windows import sliding_sums
from eventlens.sources.tables import read_ad_clicks

CAP = 100
HOUR = 3600
FIVE_SECONDS = 5
CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "event_time"]


def _positioned(clicks: DataFrame, limit: int) -> DataFrame:
    w = Window.partitionBy("user_id", "ad_id", "_day").orderBy("event_time", "seq")
    return (clicks.withColumn("_day", utc_day(F.col("event_time")))
            .withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") <= limit))


def capped_clicks(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """The first ``cap`` clicks of every user, ad and UTC day, columns as given."""
    return _positioned(clicks, cap).select(*CLICK_COLUMNS)


def blacklist_warnings(clicks: DataFrame, cap: int = CAP,
                       message: str = "Click over {cap} times today.") -> DataFrame:
    """One warning per user, ad and day over the cap, at click ``cap + 1``."""
    over = _positioned(clicks, cap + 1).where(F.col("_pos") == cap + 1)
    return over.select("user_id", "ad_id", F.col("_day").alias("day"),
                       seconds_ts(F.col("event_time")).alias("warn_time"),
                       F.lit(message.format(cap=cap)).alias("msg"))


class ProvinceCounts(NamedTuple):
    counts: DataFrame
    warnings: DataFrame


def clicks_by_province(clicks: DataFrame, cap: int = CAP, size: int = HOUR,
                       slide: int = FIVE_SECONDS) -> ProvinceCounts:
    """Capped clicks per trimmed province and sliding window, with the warnings
    as a side output."""
    kept = capped_clicks(clicks, cap).withColumn("province", trim_control(F.col("province")))
    counts = sliding_sums(kept, ["province"], F.col("event_time"), size, slide)
    counts = counts.select(seconds_ts(F.col("window_end_index") * slide).alias("window_end"), "province", "cnt")
    return ProvinceCounts(counts, blacklist_warnings(clicks, cap))


def clicks_by_city(clicks: DataFrame, cap: int = CAP, size: int = HOUR, slide: int = FIVE_SECONDS) -> DataFrame:
    """Capped clicks per trimmed province and city and sliding window: the province view
    one level finer, to see which cities an ad campaign actually reaches."""
    kept = (capped_clicks(clicks, cap).withColumn("province", trim_control(F.col("province")))
            .withColumn("city", trim_control(F.col("city"))))
    counts = sliding_sums(kept, ["province", "city"], F.col("event_time"), size, slide)
    return counts.select(seconds_ts(F.col("window_end_index") * slide).alias("window_end"),
                         "province", "city", "cnt")


def daily_fraud_summary(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """Per UTC day: clicks, kept and dropped clicks, capped pairs and capped users.

    Only group sizes matter here, so groups are counted with partial
    aggregation and never ranked.
    """
    groups = (clicks.groupBy("user_id", "ad_id", utc_day(F.col("event_time")).alias("day"))
              .agg(F.count(F.lit(1)).alias("_n")))
    over = F.col("_n") > cap
    return groups.groupBy("day").agg(
        F.sum("_n").alias("clicks"),
        F.sum(F.least(F.col("_n"), F.lit(cap))).cast("long").alias("kept_clicks"),
        F.sum(F.greatest(F.col("_n") - F.lit(cap), F.lit(0))).cast("long").alias("dropped_clicks"),
        F.count_if(over).alias("capped_pairs"),
        F.count_distinct(F.when(over, F.col("user_id"))).alias("capped_users"))


def ad_click_cap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped_clicks(read_ad_clicks(spark, data_dir))


def ad_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blacklist_warnings(read_ad_clicks(spark, data_dir))


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_by_province(read_ad_clicks(spark, data_dir)).counts


def ad_clicks_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_by_city(read_ad_clicks(spark, data_dir))


def ad_daily_fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_fraud_summary(read_ad_clicks(spark, data_dir))
