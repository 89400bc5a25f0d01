"""Customers across the tables: one profile per user, and where shoppers drop out on the way to a purchase.

Redelivered events (equal ``seq``) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import trim_control
from eventlens.functions.time import floor_div, seconds_ts, utc_day
from eventlens.operators.prefix import running_max
from eventlens.sources.tables import read_ad_clicks, read_behavior, read_logins

DAY = 86400


def purchase_funnel(behavior: DataFrame, within: int = DAY, bucket: int = 3600) -> DataFrame:
    """Per category, users who viewed, then put into the cart, then bought, and the shares of viewers.

    Every step follows the view by at most ``within`` seconds. A cart action is
    judged by the latest view before it, and a purchase by the latest view that any
    cart action before it followed, so no path is missed and none is enumerated.
    Both are running maxima over hours of a user's time in a category, so a busy
    user takes no single task. Copies of an action change nothing here.
    """
    who = ["user_id", "category_id"]
    acts = (behavior.where(F.col("behavior").isin("pv", "cart", "buy") & F.col("category_id").isNotNull())
            .select(*who, "behavior", F.col("event_time").alias("t"), "seq").withColumn("_hour", floor_div(F.col("t"), bucket)))
    acts = acts.withColumn("_view", F.when(F.col("behavior") == "pv", F.col("t")))
    acts = running_max(acts, who, "_hour", ["t", "seq"], "_view", "_viewed")
    acts = acts.withColumn("_put", F.when(F.col("behavior") == "cart", F.col("_viewed")))
    acts = running_max(acts, who, "_hour", ["t", "seq"], "_put", "_carted")

    def reached(step: str, since: str) -> Column:
        return F.coalesce(F.bool_or((F.col("behavior") == step) & (F.col("t") - F.col(since) <= within)), F.lit(False))

    users = acts.groupBy(*who).agg(F.bool_or(F.col("behavior") == "pv").alias("viewer"), reached("cart", "_viewed").alias("carter"),
                                   reached("buy", "_carted").alias("buyer"))
    counts = users.where("viewer").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("carter").alias("carters"), F.count_if("buyer").alias("buyers"))
    return counts.withColumns({"cart_rate": F.col("carters") / F.col("viewers"), "buy_rate": F.col("buyers") / F.col("viewers")})


def customer_profiles(behavior: DataFrame, clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per user of any table: time span, active days, and what they viewed, bought, clicked and how they logged in.

    Events are first counted per user, day, kind and label, which leaves few rows
    of a busy user before anything is gathered by user.
    """
    def events(table: DataFrame, kind: Column, category: Column | None = None, province: Column | None = None) -> DataFrame:
        return table.dropDuplicates(["seq"]).select(
            "user_id", "event_time", kind.alias("kind"), (F.lit(None) if category is None else category).cast("int").alias("category"),
            (F.lit(None) if province is None else province).cast("string").alias("province"))

    def one_of(col: str, *values: str) -> Column:
        return F.when(F.col(col).isin(*values), F.col(col))

    parts = [events(behavior, one_of("behavior", "pv", "buy"), F.when(F.col("behavior") == "pv", F.col("category_id"))),
             events(clicks, F.lit("click"), province=trim_control(F.col("province"))),
             events(logins, one_of("event_type", "success", "fail"))]
    labels = ["kind", "category", "province"]
    daily = reduce(DataFrame.unionByName, parts).groupBy("user_id", utc_day(F.col("event_time")).alias("day"), *labels).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    # Most events first, then the smaller label: the smallest pair of a negative count and a label.
    labelled = daily.groupBy("user_id", *labels).agg(F.sum("n").alias("n"))
    top = labelled.groupBy("user_id").agg(*(
        F.min(F.when(F.col(label).isNotNull(), F.struct((-F.col("n")).alias("n"), label)))[label].alias(f"top_{label}") for label in ("category", "province")))

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))

    days = daily.groupBy("user_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *(total(kind).alias(name) for name, kind in (("views", "pv"), ("buys", "buy"), ("clicks", "click"), ("logins", "success"), ("failed_logins", "fail"))))
    users = days.groupBy("user_id").agg(
        seconds_ts(F.min("first")).alias("first_seen"), seconds_ts(F.max("last")).alias("last_seen"), F.count(F.lit(1)).alias("active_days"),
        *(F.sum(c).alias(c) for c in ("views", "buys", "clicks", "logins", "failed_logins")))
    return users.join(top, "user_id").select("user_id", "first_seen", "last_seen", "active_days", "views", "buys", "top_category",
                                             "clicks", "top_province", "logins", "failed_logins")


def purchase_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(read_behavior(spark, data_dir))


def customer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profiles(read_behavior(spark, data_dir), read_ad_clicks(spark, data_dir), read_logins(spark, data_dir))
