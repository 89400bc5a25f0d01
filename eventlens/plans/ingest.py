"""Ingest jobs: raw feed lines and access lines into typed tables with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.feeds import (AD_CLICK, BEHAVIOR, LOGIN, ORDER, RECEIPT, FeedSpec, Parsed,
                                     feed_accepts, parse_access_log, parse_feed, write_parsed)
from eventlens.sources.tables import read_access_log, read_feed_lines


def ingest_feed(spark: SparkSession, data_dir: str, spec: FeedSpec, strict: bool = False) -> Parsed:
    return parse_feed(read_feed_lines(spark, data_dir), spec, strict)


def ingest_to_tables(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> None:
    """Parse every feed and the access log; write ``<out_dir>/<feed>/{accepted,quarantine}``."""
    lines = read_feed_lines(spark, data_dir)
    for spec in (BEHAVIOR, AD_CLICK, LOGIN, ORDER, RECEIPT):
        write_parsed(parse_feed(lines, spec, strict), f"{out_dir}/{spec.feed}")
    write_parsed(parse_access_log(read_access_log(spark, data_dir), strict), f"{out_dir}/access")


def feed_validation_report(lines: DataFrame) -> DataFrame:
    """Per feed: lines read, accepted and rejected by that feed's rules, in one scan."""
    return (lines.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(feed_accepts(F.col("line"), F.col("feed"))).alias("accepted"))
            .select("feed", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected")))


def ingest_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed(spark, data_dir, BEHAVIOR).accepted


def ingest_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed(spark, data_dir, AD_CLICK).accepted


def ingest_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed(spark, data_dir, LOGIN).accepted


def ingest_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed(spark, data_dir, ORDER).accepted


def ingest_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed(spark, data_dir, RECEIPT).accepted


def ingest_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_access_log(spark, data_dir)).accepted


def feed_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_validation_report(read_feed_lines(spark, data_dir))
