"""Accounts at risk: groups that share login addresses, and logins that succeed after a run of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, seconds_ts
from eventlens.operators.components import connected_groups
from eventlens.operators.prefix import running_total
from eventlens.operators.sequence import with_halo
from eventlens.sources.tables import read_behavior, read_logins

DAY = 86400


def linked_accounts(logins: DataFrame) -> DataFrame:
    """``user_id, cluster_id, accounts, addresses`` of every account that logged in from a known address.

    Accounts of an address are linked with the smallest of them, which connects the
    same accounts as linking all pairs would, with one link per account.
    """
    used = logins.where((F.col("event_type") == "success") & F.col("ip").isNotNull()).select("user_id", "ip").distinct()
    smallest = used.groupBy("ip").agg(F.min("user_id").alias("first"))
    roots = connected_groups(used.join(smallest, "ip"), "user_id", "first")
    cluster = F.coalesce("root", "user_id").alias("cluster_id")
    accounts = used.select("user_id").distinct().join(roots, F.col("user_id") == F.col("node"), "left").select("user_id", cluster)
    # All accounts of an address are in one cluster, so its first account stands for the address.
    addresses = (smallest.join(roots, F.col("first") == F.col("node"), "left").select(F.coalesce("root", "first").alias("cluster_id"))
                 .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("addresses")))
    sizes = accounts.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("accounts")).join(addresses, "cluster_id")
    return accounts.join(sizes, "cluster_id").select("user_id", "cluster_id", "accounts", "addresses")


def successes_after_fails(logins: DataFrame, fails: int = 3, within: int = 60, bucket: int = 600) -> DataFrame:
    """Successes with at least ``fails`` failures since the user's last one, at most ``within`` seconds before."""
    order = Window.partitionBy("user_id", "_bucket").orderBy("event_time", "seq")
    rows = with_halo(logins.where(F.col("event_type").isin("success", "fail")), "event_time", within, bucket)
    rows = rows.withColumn("_again", F.lag("seq").over(order) == F.col("seq")).where("_again is not true")
    success = F.col("event_type") == "success"
    # A run is what lies between two successes, together with the later of them.
    rows = rows.withColumn("_run", F.count_if(success).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - success.cast("int"))
    run = ["user_id", "_bucket", "_run"]
    rows = rows.withColumn("login", F.max(F.when(success & F.col("_own"), F.struct("event_time", "seq", "ip"))).over(Window.partitionBy(*run)))
    close = rows.where(~success & (F.col("event_time") >= F.col("login.event_time") - within))
    return (close.groupBy(*run, "login").agg(F.count(F.lit(1)).alias("fails"), F.count_distinct("ip").alias("fail_ips"))
            .where(F.col("fails") >= fails)
            .select("user_id", F.col("login.seq").alias("login_seq"), F.col("login.event_time").alias("event_time"), F.col("login.ip").alias("ip"),
                    "fails", "fail_ips"))


def purchases_after(logins: DataFrame, behavior: DataFrame, within: int = DAY) -> DataFrame:
    """``login_seq, purchases_after``: the user's purchases from a login to ``within`` seconds later.

    Both are read off a running total of the user's purchases, just before the login
    and at the end of the time, so that no login is compared with each purchase.
    """
    buys = (behavior.where(F.col("behavior") == "buy").select("user_id", "seq", "event_time")
            .join(logins.select("user_id").distinct(), "user_id", "left_semi").dropDuplicates(["seq"]))
    ends = logins.select("user_id", "login_seq", F.explode(F.array(
        F.struct((F.col("event_time") - 1).alias("at"), F.lit(-1).alias("sign")),
        F.struct((F.col("event_time") + within).alias("at"), F.lit(1).alias("sign")))).alias("end"))
    nothing = F.lit(None)
    both = (buys.select("user_id", nothing.cast("bigint").alias("login_seq"), F.col("event_time").alias("at"), nothing.cast("int").alias("sign"), F.lit(1).alias("n"))
            .union(ends.select("user_id", "login_seq", "end.at", "end.sign", F.lit(0)))
            .withColumn("hour", floor_div(F.col("at"), 3600)))
    totals = running_total(both, ["user_id"], "hour", ["at"], "n", "total").where("sign is not null")
    return totals.groupBy("login_seq").agg(F.sum(F.col("sign") * F.col("total")).alias("purchases_after"))


def account_takeovers(logins: DataFrame, behavior: DataFrame, fails: int = 3, within: int = 60, after: int = DAY) -> DataFrame:
    """Successful logins right after a run of failures, whether the address is new, and what was bought next."""
    found = successes_after_fails(logins, fails, within)
    own = F.struct("event_time", "seq")
    first = logins.where("event_type = 'success' and ip is not null").groupBy("user_id", "ip").agg(F.min(own).alias("first"))
    return (found.join(first, ["user_id", "ip"], "left").join(purchases_after(found, behavior, after), "login_seq")
            .select("user_id", "login_seq", seconds_ts(F.col("event_time")).alias("login_time"), "ip", "fails", "fail_ips",
                    (F.col("first.seq") == F.col("login_seq")).alias("new_ip"), "purchases_after"))


def linked_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_accounts(read_logins(spark, data_dir))


def account_takeovers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_takeovers(read_logins(spark, data_dir), read_behavior(spark, data_dir))
