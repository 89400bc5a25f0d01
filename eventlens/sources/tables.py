"""Readers for the event tables, one Parquet dataset per table under a folder.

Readers only name the dataset; column selection and filters written by the
jobs are pruned and pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The event tables and the columns each job may rely on.
TABLES = {
    "behavior_log": ["seq", "user_id", "item_id", "category_id", "behavior", "event_time"],
    "access_log": ["line_id", "received_at", "line"],
    "ad_clicks": ["seq", "user_id", "ad_id", "province", "city", "event_time"],
    "marketing_events": ["seq", "user_id", "behavior", "channel", "event_ms"],
    "login_events": ["seq", "user_id", "ip", "event_type", "event_time"],
    "order_events": ["seq", "order_id", "event_type", "tx_id", "event_time"],
    "pay_receipts": ["seq", "tx_id", "pay_channel", "event_time"],
    "feed_lines": ["line_id", "feed", "line"],
}


# Fixed schemas the jobs read with, so a changed column type fails the read.
SCHEMAS = {
    "behavior_log": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, event_time bigint",
    "access_log": "line_id bigint, received_at timestamp, line string",
    "ad_clicks": "seq bigint, user_id bigint, ad_id bigint, province string, city string, event_time bigint",
    "marketing_events": "seq bigint, user_id string, behavior string, channel string, event_ms bigint",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, event_time bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint",
    "pay_receipts": "seq bigint, tx_id string, pay_channel string, event_time bigint",
    "feed_lines": "line_id bigint, feed string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)).select(*TABLES[name])


def read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def read_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def read_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_receipts")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")
