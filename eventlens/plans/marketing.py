"""App-promotion counts: sliding-hour totals, per channel and behaviour, and hourly shares.

Event times are epoch milliseconds.  Uninstalls are excluded everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, millis_ts
from eventlens.operators.windows import sliding_sums
from eventlens.sources.tables import read_marketing

HOUR_MS = 3_600_000
TEN_SECONDS_MS = 10_000


def promotion_rows(events: DataFrame) -> DataFrame:
    """Events whose behaviour is not exactly ``UNINSTALL``."""
    return events.where(F.col("behavior") != "UNINSTALL")


def _with_bounds(counts: DataFrame, size: int, slide: int) -> list:
    end = F.col("window_end_index") * slide
    return [millis_ts(end - size).alias("window_start"), millis_ts(end).alias("window_end")]


def marketing_total(events: DataFrame, size: int = HOUR_MS, slide: int = TEN_SECONDS_MS,
                    channel_label: str = "app marketing", behavior_label: str = "total") -> DataFrame:
    """Non-uninstall events per sliding window, with constant labels."""
    counts = sliding_sums(promotion_rows(events), [], F.col("event_ms"), size, slide,
                          units_per_second=1000)
    return counts.select(*_with_bounds(counts, size, slide), F.lit(channel_label).alias("channel"),
                         F.lit(behavior_label).alias("behavior"), "cnt")


def marketing_by_channel(events: DataFrame, size: int = HOUR_MS, slide: int = TEN_SECONDS_MS) -> DataFrame:
    """Non-uninstall events per channel, behaviour and sliding window."""
    counts = sliding_sums(promotion_rows(events), ["channel", "behavior"], F.col("event_ms"), size, slide,
                          units_per_second=1000)
    return counts.select(*_with_bounds(counts, size, slide), "channel", "behavior", "cnt")


def marketing_channel_share(events: DataFrame) -> DataFrame:
    """Per tumbling hour and channel: events, installs and the channel's share of the hour."""
    hourly = (promotion_rows(events)
              .withColumn("_hour", floor_div(F.col("event_ms"), HOUR_MS))
              .groupBy("_hour", "channel")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(F.col("behavior") == "INSTALL").alias("installs")))
    # One row per hour and channel: the hour's partition holds only its channels.
    total = F.sum("events").over(Window.partitionBy("_hour"))
    return hourly.select(millis_ts((F.col("_hour") + 1) * HOUR_MS).alias("window_end"), "channel",
                         "events", "installs", (F.col("events") / total).alias("share"))


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_total(read_marketing(spark, data_dir))


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_by_channel(read_marketing(spark, data_dir))


def marketing_channel_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_channel_share(read_marketing(spark, data_dir))
