"""Ingest parsers, web-log lateness and the disorder profile against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ingest, ingest_sql, profile, profile_sql
from eventlens.sources.feeds import BEHAVIOR, ORDER, parse_access_log, parse_feed
from tests.compare import check_against_sql

INGESTS = [
    ("ingest_behavior_job", "INGEST_BEHAVIOR_SQL"), ("ingest_ad_clicks_job", "INGEST_AD_CLICKS_SQL"),
    ("ingest_logins_job", "INGEST_LOGINS_SQL"), ("ingest_orders_job", "INGEST_ORDERS_SQL"),
    ("ingest_receipts_job", "INGEST_RECEIPTS_SQL"), ("ingest_access_log_job", "INGEST_ACCESS_LOG_SQL"),
    ("feed_validation_report_job", "FEED_VALIDATION_REPORT_SQL"),
]


@pytest.mark.parametrize("job,sql", INGESTS)
def test_ingest(spark, duck, data_dir, job, sql):
    check_against_sql(getattr(ingest, job)(spark, data_dir), duck, getattr(ingest_sql, sql))


WEBLOGS = [
    ("url_view_counts_job", "URL_VIEW_COUNTS_SQL"), ("url_counts_with_lateness_job", "URL_COUNTS_WITH_LATENESS_SQL"),
    ("hot_urls_job", "HOT_URLS_SQL"), ("url_leaderboard_report_job", "URL_LEADERBOARD_REPORT_SQL"),
    ("late_events_job", "LATE_EVENTS_SQL"), ("url_unique_visitors_job", "URL_UNIQUE_VISITORS_SQL"),
    ("url_method_mix_job", "URL_METHOD_MIX_SQL"),
]


def test_arrival_lag_profile(spark, duck, data_dir):
    check_against_sql(profile.arrival_lag_profile_job(spark, data_dir), duck, profile_sql.ARRIVAL_LAG_PROFILE_SQL)


def test_feed_edge_lines(spark):
    # Made-up feed lines: padded fields, a byte-order mark, too few fields, "n/a",
    # an overflowing id, a trailing carriage return and an empty line.
    lines = [(1, "behavior", " 1 , 2 , 3 , pv , 100 "), (2, "behavior", "﻿1,2,3,pv,100"),
             (3, "behavior", "1,2,3,pv"), (4, "behavior", "1,2,n/a,pv,100"),
             (5, "behavior", "99999999999999999999,2,3,pv,100"), (6, "behavior", "1,2,3,pv,100\r"),
             (7, "behavior", ""), (8, "behavior", "1,2,3,pv,100,extra"),
             (9, "order", "5,pay,tx1,100\r"), (10, "order", "5,create,,100"), (11, "order", "5, pay,tx,100")]
    df = spark.createDataFrame(lines, "line_id long, feed string, line string")
    beh = parse_feed(df, BEHAVIOR)
    assert sorted(r["line_id"] for r in beh.accepted.collect()) == [1, 6, 8]
    assert sorted(r["line_id"] for r in beh.rejected.collect()) == [2, 3, 4, 5, 7]
    orders = parse_feed(df, ORDER)
    got = {r["line_id"]: (r["event_type"], r["tx_id"]) for r in orders.accepted.collect()}
    assert got == {10: ("create", ""), 11: (" pay", "tx")}
    with pytest.raises(Exception):
        parse_feed(df, BEHAVIOR, strict=True).accepted.collect()


def test_access_edge_lines(spark):
    # Made-up access lines: an offset, month 13, a bracketed common-log line and a double space.
    lines = [(1, "1.1.1.1 - - 01/03/2026:19:02:20 -0500 GET /a"),
             (2, "1.1.1.1 - - 01/13/2026:19:02:20 +0000 GET /a"),
             (3, '1.1.1.1 - - [01/03/2026:19:02:20 -0500] "GET /a"'),
             (4, "1.1.1.1 -  - 01/03/2026:19:02:20 +0000 GET /a"),
             (5, "1.1.1.1 - - 02/03/2026:00:12:27 +0000 get /b?q=1 extra")]
    df = spark.createDataFrame(lines, "line_id long, line string") \
        .withColumn("received_at", F.current_timestamp())
    got = {r["line_id"]: (r["method"], r["url"], r["ts"].isoformat())
           for r in parse_access_log(df).accepted.collect()}
    assert got == {1: ("GET", "/a", "2026-03-02T00:02:20"), 5: ("get", "/b?q=1", "2026-03-02T00:12:27")}


def test_read_text_lines_round_trip(spark, tmp_path):
    # A made-up feed file with a padded line and an empty line.
    from eventlens.sources.feeds import LOGIN
    from eventlens.sources.text import read_lines
    path = tmp_path / "login.csv"
    path.write_text("1,10.0.0.1,fail,100\n 2 , 10.0.0.2 , success , 101 \n\n3,10.0.0.3,fail,x\n")
    parsed = parse_feed(read_lines(spark, str(path), "login"), LOGIN)
    got = sorted((r["user_id"], r["event_type"]) for r in parsed.accepted.collect())
    assert got == [(1, "fail"), (2, "success")]
    assert parsed.rejected.count() == 2


def test_line_ids_follow_file_name_and_position(spark, tmp_path):
    # Made-up lines; the later file is the larger one, and both are read in several blocks.
    from eventlens.sources.text import read_lines
    (tmp_path / "a.txt").write_text("".join(f"a{i}\n" for i in range(300)))
    (tmp_path / "b c.txt").write_text("".join(f"b{i}\n" for i in range(3000)) + "\n" * 3000)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len({r.line_id for r in rows}) == len(rows)
    assert [r.line for r in sorted(rows)] == [f"a{i}" for i in range(300)] + [f"b{i}" for i in range(3000)] + [""] * 3000


def test_text_stream_is_parsed(spark, tmp_path):
    # Made-up logins, one with a time that no timestamp holds.
    from eventlens.sources.feeds import LOGIN
    from eventlens.sources.text import stream_lines
    from eventlens.streaming.sinks import start_append
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text("1,10.0.0.1,fail,100\n2,10.0.0.2,success,1511658000000000\n")
    parsed = parse_feed(stream_lines(spark, str(tmp_path / "in"), "login"), LOGIN)
    for name, df in parsed._asdict().items():
        start_append(df, str(tmp_path / name), str(tmp_path / f"{name}-log")).awaitTermination()
    assert [r.user_id for r in spark.read.parquet(str(tmp_path / "accepted")).collect()] == [1]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == ["epoch out of range"]


def test_lag_profile_has_a_row_for_an_empty_table(spark):
    from eventlens.plans.profile import arrival_lag_profile
    rows = "seq long, event_time long"
    got = arrival_lag_profile({"ad_clicks": spark.createDataFrame([], rows),
                               "login_events": spark.createDataFrame([(1, 50), (2, 20), (3, 60)], rows)}).collect()
    assert sorted(map(tuple, got)) == [("ad_clicks", 0, 0, 0), ("login_events", 3, 1, 30000)]
