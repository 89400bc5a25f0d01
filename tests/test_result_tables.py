"""Tables that streams keep: revised rows, retried batches, URL rankings and daily item statistics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventlens.plans.logins import fail_pairs
from eventlens.streaming.jobs import login_pairs_stream
from eventlens.streaming.rollups import ACTION, item_days_table, start_item_days


def _run_in_parts(rows, order, start, folder, cuts):
    """Write ``rows`` in parts, cut at ``cuts`` of ``order``, and run the job anew after each."""
    for lo, hi in zip([None, *cuts], [*cuts, None]):
        part = rows if lo is None else rows.where(F.col(order) >= lo)
        (part if hi is None else part.where(F.col(order) < hi)).write.mode("append").parquet(folder)
        start(rows.sparkSession.readStream.schema(rows.schema).parquet(folder)).awaitTermination()


def test_daily_items_don_t_depend_on_batches(spark, tmp_path):
    day = 86400  # made-up actions; number 3 is delivered again later, and number 9 is late by a day
    made_up = [(1, 1, 7, "pv", 5), (2, 1, 7, "pv", 6), (3, 2, 7, "buy", 7), (4, 2, 8, None, day), (5, 3, 7, "pv", day), (3, 2, 7, "buy", 7), (9, 5, 7, "pv", day - 1)]
    want = [(0, 7, 4, 3, 0, 0, 1, 2), (1, 7, 1, 1, 0, 0, 0, 1), (1, 8, 1, 0, 0, 0, 0, 0)]
    for name, sizes in (("one", [7]), ("many", [1, 2, 2, 1, 1])):
        at, base = 0, os.path.join(tmp_path, name)
        for size in sizes:
            spark.createDataFrame(made_up[at:at + size], ACTION).coalesce(1).write.mode("append").parquet(f"{base}/in")
            at += size
            start_item_days(spark, spark.readStream.schema(ACTION).parquet(f"{base}/in"), f"{base}/out", f"{base}/ckpt").awaitTermination()
        found = item_days_table(spark, f"{base}/out").read().withColumn("day", F.unix_date("day"))
        assert sorted(tuple(r) for r in found.collect()) == want


def test_login_pairs_of_one_busy_user_are_found_across_buckets(spark, tmp_path):
    # Made-up attempts of a user who never pauses, cut into buckets of seven seconds.
    rows = [(i, 1, "success" if i % 5 == 0 else "fail", 1000 + i + i // 3) for i in range(300)] + [(999, 2, "fail", 9_999)]
    logins = spark.createDataFrame(rows, "seq long, user_id long, event_type string, event_time long")

    def start(stream):
        pairs = login_pairs_stream(stream, 2, True, "login fail", bucket=7).select("first_seq", "last_seq")
        return pairs.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ckpt")) \
            .trigger(availableNow=True).start()

    _run_in_parts(logins, "seq", start, str(tmp_path / "in"), [100, 110])
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()) == \
        sorted((r.first_seq, r.last_seq) for r in fail_pairs(logins).collect())
