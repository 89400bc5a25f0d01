"""Which ads lead to purchases: each purchase is credited to the buyer's last click before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.asof import latest_before
from eventlens.plans.adfraud import CAP, capped_clicks
from eventlens.sources.tables import read_ad_clicks, read_behavior

DAY = 86400


def credited_purchases(clicks: DataFrame, behavior: DataFrame, within: int = DAY) -> DataFrame:
    """``seq, user_id, event_time, latest`` of each purchase; ``latest`` is the click it is credited to, or null."""
    buys = behavior.where(F.col("behavior") == "buy").select("seq", "user_id", "event_time").dropDuplicates(["seq"])
    return latest_before(buys, clicks, "user_id", "event_time", "seq", ["ad_id"], within)


def ad_purchases(clicks: DataFrame, behavior: DataFrame, within: int = DAY, cap: int = CAP) -> DataFrame:
    """Per ad: clicks below the fraud cap, purchases credited to them, their buyers, and purchases per click."""
    kept = capped_clicks(clicks, cap)
    credited = credited_purchases(kept, behavior, within).where("latest is not null")
    per_ad = credited.groupBy(F.col("latest.ad_id").alias("ad_id")).agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    return (kept.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(per_ad, "ad_id", "left").fillna(0, ["purchases", "buyers"])
            .withColumn("conversion", F.col("purchases").cast("double") / F.col("clicks")))


def ad_purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_purchases(read_ad_clicks(spark, data_dir), read_behavior(spark, data_dir))
