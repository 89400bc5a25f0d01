"""Site traffic per tumbling UTC hour: page views and unique visitors.

Hour-level results have one row per hour, so the heavy work is always the
first, partially aggregated group-by; no job gathers an hour's rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.time import floor_div, seconds_ts
from eventlens.operators.prefix import running_total
from eventlens.operators.sketches import hll_estimate, hll_sketch
from eventlens.plans.trending import page_view_rows
from eventlens.sources.tables import read_behavior

HOUR = 3600


def _hourly(behavior: DataFrame) -> DataFrame:
    return page_view_rows(behavior).withColumn("_hour", floor_div(F.col("event_time"), HOUR))


def _hour_end(col: str = "_hour"):
    return seconds_ts((F.col(col) + 1) * HOUR).alias("window_end")


def page_views(behavior: DataFrame) -> DataFrame:
    """Page views per hour: ``window_end, pv``."""
    return _hourly(behavior).groupBy("_hour").agg(F.count(F.lit(1)).alias("pv")) \
        .select(_hour_end(), "pv")


def page_views_salted(behavior: DataFrame, k: int = 4) -> DataFrame:
    """Page views per hour counted in ``k`` hash sub-groups, then summed.

    The sub-group is a hash of the row's identity, so a hot item or user is
    spread over ``k`` groups; the sum does not depend on ``k``.
    """
    salted = _hourly(behavior).withColumn(
        "_salt", F.pmod(F.xxhash64("seq", "user_id", "item_id"), F.lit(k)))
    partial = salted.groupBy("_hour", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy("_hour").agg(F.sum("_n").alias("pv")).select(_hour_end(), "pv")


def unique_visitors(behavior: DataFrame) -> DataFrame:
    """Exact distinct page-view users per hour: ``window_end, uv``."""
    return _hourly(behavior).groupBy("_hour").agg(F.count_distinct("user_id").alias("uv")) \
        .select(_hour_end(), "uv")


def unique_visitors_incremental(behavior: DataFrame) -> DataFrame:
    """Distinct users per hour as two aggregations: one row per hour and user,
    then a count per hour.  Nothing buffers an hour's rows."""
    users = _hourly(behavior).groupBy("_hour", "user_id").agg(F.count(F.lit(1)).alias("_views"))
    return users.groupBy("_hour").agg(F.count(F.lit(1)).alias("uv")).select(_hour_end(), "uv")


def unique_visitors_bitmap(behavior: DataFrame) -> DataFrame:
    """Set bits per hour of a 2^29-bit visitor bitmap with one hash position per user.

    The bitmap is built as fixed 32768-bit slices per hour, so memory per
    group is bounded; the hour's count is the sum of the slices' set bits.
    """
    value = bitmap_offset(F.col("user_id").cast("string")) + F.lit(1)
    slices = (_hourly(behavior)
              .select("_hour", F.bitmap_bucket_number(value).alias("_slice"),
                      F.bitmap_bit_position(value).alias("_bit"))
              .groupBy("_hour", "_slice")
              .agg(F.bitmap_count(F.bitmap_construct_agg("_bit")).alias("_bits")))
    return slices.groupBy("_hour").agg(F.sum("_bits").alias("uv_bits")).select(_hour_end(), "uv_bits")


def hourly_visitor_sketches(behavior: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of page-view users per hour."""
    return _hourly(behavior).groupBy("_hour").agg(hll_sketch("user_id", lg_config_k).alias("sketch"))


def unique_visitors_approx(behavior: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per hour in fixed memory (2^14 registers, about
    0.8% relative standard error)."""
    return hourly_visitor_sketches(behavior, lg_config_k) \
        .select(_hour_end(), hll_estimate(F.col("sketch")).alias("uv_est"))


def daily_visitors_approx(behavior: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Hourly sketches merged into UTC days: ``day, uv_est``."""
    sketches = hourly_visitor_sketches(behavior, lg_config_k)
    return (sketches.groupBy(F.date_from_unix_date(floor_div(F.col("_hour"), 24).cast("int")).alias("day"))
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("day", hll_estimate(F.col("sketch")).alias("uv_est")))


def unique_visitors_running(behavior: DataFrame) -> DataFrame:
    """For each page view, distinct users of its hour up to it in (event_time, seq) order.

    Each user's first view of the hour is found by aggregation; the count of
    first views at or before each row is then a running total cut into
    one-second chunks, so no task must hold more than a second of traffic.
    """
    rows = _hourly(behavior).select("_hour", "event_time", "seq", "user_id")
    firsts = (rows.groupBy("_hour", "user_id")
              .agg(F.min(F.struct("event_time", "seq")).alias("_f"))
              .select("_hour", F.col("_f.event_time").alias("event_time"),
                      F.col("_f.seq").alias("seq"), F.lit(1).alias("_w"), F.lit(False).alias("_row")))
    marks = rows.select("_hour", "event_time", "seq", F.lit(0).alias("_w"), F.lit(True).alias("_row"))
    both = marks.unionByName(firsts)
    totals = running_total(both, ["_hour"], "event_time", ["event_time", "seq"], "_w", "uv_so_far")
    return totals.where("_row").select("seq", _hour_end(), F.col("uv_so_far").cast("long"))


def traffic_hourly_summary(behavior: DataFrame) -> DataFrame:
    """Per hour: page views, distinct users, views per user and the most viewed item."""
    hourly = _hourly(behavior)
    items = hourly.groupBy("_hour", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    views = items.groupBy("_hour").agg(
        F.sum("_n").alias("pv"),
        F.max(F.struct(F.col("_n"), (-F.col("item_id")).alias("_neg"))).alias("_top"))
    users = (hourly.groupBy("_hour", "user_id").agg(F.count(F.lit(1)).alias("_views"))
             .groupBy("_hour").agg(F.count(F.lit(1)).alias("uv")))
    return (views.join(users, "_hour")
            .select(_hour_end(), "pv", "uv", (F.col("pv") / F.col("uv")).alias("views_per_visitor"),
                    (-F.col("_top._neg")).alias("top_item")))


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(read_behavior(spark, data_dir))


def page_views_salted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views_salted(read_behavior(spark, data_dir))


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors(read_behavior(spark, data_dir))


def unique_visitors_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_incremental(read_behavior(spark, data_dir))


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_bitmap(read_behavior(spark, data_dir))


def unique_visitors_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_approx(read_behavior(spark, data_dir))


def unique_visitors_running_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_running(read_behavior(spark, data_dir))


def traffic_hourly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_hourly_summary(read_behavior(spark, data_dir))


def unique_visitors_daily_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_visitors_approx(read_behavior(spark, data_dir))
