"""Order payment outcomes: paid in time, timed out, paid late, paid without a create.

Per-order facts come from one partially aggregated group-by on ``order_id``;
the "first pay at or after the create" lookup joins pays to the one-row-per-
order create table, which adaptive execution splits if one order is hot.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_ts, utc_day
from eventlens.operators.joins import interval_match
from eventlens.plans.payments import RECONCILE_SECONDS, receipts
from eventlens.sources.tables import read_orders, read_receipts

PAY_DEADLINE = 900
PAID = "payed"
PAID_LATE = "payed but already timeout"
TIMED_OUT = "timeout"
PAID_NOT_CREATED = "payed but not created"


def _is(kind: str):
    return F.col("event_type") == kind


def order_facts(orders: DataFrame) -> DataFrame:
    """Per order: first create time ``c``, first pay time ``p`` and the first pay's tx id."""
    return orders.groupBy("order_id").agg(
        F.min(F.when(_is("create"), F.col("event_time"))).alias("c"),
        F.min(F.when(_is("pay"), F.col("event_time"))).alias("p"),
        F.min(F.when(_is("pay"), F.struct("event_time", "seq", "tx_id"))).alias("_first_pay"))


def classify(facts: DataFrame, deadline: int = PAY_DEADLINE) -> DataFrame:
    c, p = F.col("c"), F.col("p")
    status = (F.when(c.isNotNull() & p.isNotNull() & (p <= c + F.lit(deadline)), F.lit(PAID))
              .when(c.isNotNull() & p.isNotNull(), F.lit(PAID_LATE))
              .when(c.isNotNull(), F.lit(TIMED_OUT))
              .otherwise(F.lit(PAID_NOT_CREATED)))
    return facts.withColumn("status", status)


def order_status(orders: DataFrame, deadline: int = PAY_DEADLINE) -> DataFrame:
    """Every order with a create or pay, classified four ways."""
    facts = classify(order_facts(orders.where(_is("create") | _is("pay"))), deadline)
    return facts.select("order_id", "status", seconds_ts(F.col("c")).alias("create_time"),
                        seconds_ts(F.col("p")).alias("pay_time"))


class StatusOutputs(NamedTuple):
    paid: DataFrame
    others: DataFrame


def split_status(statuses: DataFrame) -> StatusOutputs:
    """Paid orders on the main output, every other status on a side output."""
    return StatusOutputs(statuses.where(F.col("status") == PAID), statuses.where(F.col("status") != PAID))


def write_status_outputs(statuses: DataFrame, out_dir: str) -> None:
    """Write the main and side outputs of :func:`split_status` to their own folders."""
    outputs = split_status(statuses)
    outputs.paid.write.mode("overwrite").parquet(os.path.join(out_dir, "paid"))
    outputs.others.write.mode("overwrite").parquet(os.path.join(out_dir, "other_status"))


def first_create_and_next_pay(orders: DataFrame) -> DataFrame:
    """Per order with a create: ``c`` (first create) and ``p`` (first pay at or after it)."""
    creates = orders.where(_is("create")).groupBy("order_id").agg(F.min("event_time").alias("c"))
    pays = orders.where(_is("pay")).select(F.col("order_id").alias("_oid"), F.col("event_time").alias("_pt"))
    nxt = (pays.join(creates, (pays["_oid"] == creates["order_id"]) & (pays["_pt"] >= creates["c"]))
           .groupBy("order_id").agg(F.min("_pt").alias("p")))
    return creates.join(nxt, "order_id", "left")


def paid_in_time(orders: DataFrame, deadline: int = PAY_DEADLINE) -> DataFrame:
    """Orders whose first create is followed by a pay in under ``deadline`` seconds."""
    rows = first_create_and_next_pay(orders)
    return rows.where(F.col("p") - F.col("c") < deadline).select(
        "order_id", seconds_ts(F.col("c")).alias("create_time"), seconds_ts(F.col("p")).alias("pay_time"),
        F.lit(PAID).alias("status"))


def timeouts(orders: DataFrame, deadline: int = PAY_DEADLINE) -> DataFrame:
    """Orders whose first create gets no pay within ``[c, c + deadline)``."""
    rows = first_create_and_next_pay(orders)
    return rows.where(F.col("p").isNull() | (F.col("p") - F.col("c") >= deadline)).select(
        "order_id", seconds_ts(F.col("c")).alias("create_time"), F.lit(TIMED_OUT).alias("status"))


def order_settlement(orders: DataFrame, rcpts: DataFrame, deadline: int = PAY_DEADLINE,
                     within: int = RECONCILE_SECONDS) -> DataFrame:
    """Per order: its status, its first pay's tx id, and whether a receipt matches that pay."""
    facts = classify(order_facts(orders.where(_is("create") | _is("pay"))), deadline) \
        .select("order_id", "status", F.col("_first_pay.tx_id").alias("tx_id"),
                F.col("_first_pay.event_time").alias("pay_t"))
    firsts = facts.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")) \
        .select(F.col("order_id").alias("_oid"), "tx_id", "pay_t")
    hit = interval_match(firsts, receipts(rcpts), "tx_id", "r_tx_id", "pay_t", "receipt_t",
                         -within, within, matched=True).select("_oid", F.lit(True).alias("_hit"))
    joined = facts.join(hit, facts["order_id"] == hit["_oid"], "left")
    receipt_status = (F.when(F.col("tx_id").isNull() | (F.col("tx_id") == ""), F.lit(None).cast("string"))
                      .when(F.col("_hit"), F.lit("matched")).otherwise(F.lit("no receipt")))
    return joined.select("order_id", "status", "tx_id", receipt_status.alias("receipt_status"))


def order_status_daily(orders: DataFrame, deadline: int = PAY_DEADLINE) -> DataFrame:
    """Orders per UTC day (of the earlier of create and pay) and status."""
    facts = classify(order_facts(orders.where(_is("create") | _is("pay"))), deadline)
    return (facts.groupBy(utc_day(F.least("c", "p")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("orders")))


def order_paid_in_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paid_in_time(read_orders(spark, data_dir))


def order_timeouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeouts(read_orders(spark, data_dir))


def order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status(read_orders(spark, data_dir))


def order_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_settlement(read_orders(spark, data_dir), read_receipts(spark, data_dir))


def order_status_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_daily(read_orders(spark, data_dir))
