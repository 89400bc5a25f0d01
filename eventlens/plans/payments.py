"""Payment reconciliation: payments (order rows with a transaction id) against
provider receipts of the same transaction, within a time range."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_ts
from eventlens.operators.joins import interval_match, interval_pairs
from eventlens.sources.tables import read_orders, read_receipts

RECONCILE_SECONDS = 5


def payments(orders: DataFrame) -> DataFrame:
    """Order rows that carry a transaction id (neither NULL nor empty)."""
    return (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .select("order_id", "tx_id", F.col("seq").alias("pay_seq"), F.col("event_time").alias("pay_t")))


def receipts(rcpts: DataFrame) -> DataFrame:
    return rcpts.select(F.col("tx_id").alias("r_tx_id"), F.col("seq").alias("receipt_seq"),
                        F.col("event_time").alias("receipt_t"), "pay_channel")


def _pair_columns() -> list:
    return ["order_id", "tx_id", "pay_seq", "receipt_seq",
            seconds_ts(F.col("pay_t")).alias("pay_time"), seconds_ts(F.col("receipt_t")).alias("receipt_time"),
            "pay_channel"]


def tx_interval_join(orders: DataFrame, rcpts: DataFrame, lower: int = -3, upper: int = 5) -> DataFrame:
    """Every payment and receipt of one transaction with ``lower <= receipt - pay <= upper`` seconds."""
    pairs = interval_pairs(payments(orders), receipts(rcpts), "tx_id", "r_tx_id", "pay_t", "receipt_t",
                           lower, upper)
    return pairs.select(*_pair_columns())


def unmatched_pays(orders: DataFrame, rcpts: DataFrame, within: int = RECONCILE_SECONDS) -> DataFrame:
    """Payments with no receipt of their transaction within ``within`` seconds either way."""
    left = interval_match(payments(orders), receipts(rcpts), "tx_id", "r_tx_id", "pay_t", "receipt_t",
                          -within, within, matched=False)
    return left.select("order_id", "tx_id", "pay_seq", seconds_ts(F.col("pay_t")).alias("pay_time"))


def _receipts_matching(orders: DataFrame, rcpts: DataFrame, within: int, matched: bool) -> DataFrame:
    return interval_match(receipts(rcpts), payments(orders), "r_tx_id", "tx_id", "receipt_t", "pay_t",
                          -within, within, matched=matched)


def unmatched_receipts(orders: DataFrame, rcpts: DataFrame, within: int = RECONCILE_SECONDS) -> DataFrame:
    """Receipts with no payment of their transaction within ``within`` seconds either way."""
    left = _receipts_matching(orders, rcpts, within, matched=False)
    return left.select(F.col("r_tx_id").alias("tx_id"), "receipt_seq", "pay_channel",
                       seconds_ts(F.col("receipt_t")).alias("receipt_time"))


class Reconciliation(NamedTuple):
    matched: DataFrame
    unmatched_pays: DataFrame
    unmatched_receipts: DataFrame

    def combined(self) -> DataFrame:
        """All three outputs in one frame, told apart by ``status``."""
        return self.matched.unionByName(self.unmatched_pays).unionByName(self.unmatched_receipts)

    def write(self, out_dir: str) -> None:
        """Matched pairs to ``matched``, the two side outputs to their own folders."""
        self.matched.write.mode("overwrite").parquet(f"{out_dir}/matched")
        self.unmatched_pays.write.mode("overwrite").parquet(f"{out_dir}/unmatched_pays")
        self.unmatched_receipts.write.mode("overwrite").parquet(f"{out_dir}/unmatched_receipts")


RECONCILE_COLUMNS = ["tx_id", "order_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time",
                     "pay_channel", "status"]


def tx_reconcile(orders: DataFrame, rcpts: DataFrame, within: int = RECONCILE_SECONDS) -> Reconciliation:
    """Matched pairs on the main output; unmatched payments and receipts on two side outputs."""
    matched = tx_interval_join(orders, rcpts, -within, within).withColumn("status", F.lit("matched"))
    pays = unmatched_pays(orders, rcpts, within).select(
        "tx_id", "order_id", "pay_seq", F.lit(None).cast("long").alias("receipt_seq"), "pay_time",
        F.lit(None).cast("timestamp").alias("receipt_time"), F.lit(None).cast("string").alias("pay_channel"),
        F.lit("unmatched_pay").alias("status"))
    rcpt = unmatched_receipts(orders, rcpts, within).select(
        "tx_id", F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("long").alias("pay_seq"),
        "receipt_seq", F.lit(None).cast("timestamp").alias("pay_time"), "receipt_time", "pay_channel",
        F.lit("unmatched_receipt").alias("status"))
    return Reconciliation(matched.select(*RECONCILE_COLUMNS), pays, rcpt)


def match_rate_by_channel(orders: DataFrame, rcpts: DataFrame, within: int = RECONCILE_SECONDS) -> DataFrame:
    """Per provider: receipts, receipts matching a payment within ``within`` s, and the rate."""
    total = receipts(rcpts).groupBy("pay_channel").agg(F.count(F.lit(1)).alias("receipts"))
    hit = _receipts_matching(orders, rcpts, within, matched=True) \
        .groupBy("pay_channel").agg(F.count(F.lit(1)).alias("matched"))
    joined = total.join(hit, total["pay_channel"].eqNullSafe(hit["pay_channel"]), "left")
    return joined.select(total["pay_channel"], "receipts",
                         F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
                         (F.coalesce(F.col("matched"), F.lit(0)) / F.col("receipts")).alias("match_rate"))


def tx_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx_interval_join(read_orders(spark, data_dir), read_receipts(spark, data_dir))


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx_reconcile(read_orders(spark, data_dir), read_receipts(spark, data_dir)).combined()


def tx_unmatched_pays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_pays(read_orders(spark, data_dir), read_receipts(spark, data_dir))


def tx_unmatched_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_receipts(read_orders(spark, data_dir), read_receipts(spark, data_dir))


def tx_match_rate_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_rate_by_channel(read_orders(spark, data_dir), read_receipts(spark, data_dir))
