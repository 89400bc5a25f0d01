"""Streams cut into batches at any place give what the batch jobs give on all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.operators.windows import range_sums
from eventlens.plans import adfraud, logins, orders, trending
from eventlens.streaming import jobs, rankings
from eventlens.streaming.carried import start_carried
from eventlens.streaming.sinks import read_batches, start_foreach_batch, write_batch
from tests.compare import assert_same_rows
from tests.test_result_tables import _run_in_parts

END = 10**8  # far behind all made-up rows: an event then moves the watermark past them


def _streamed(rows, start, tmp_path):
    """Run a job over four batches of ``rows``; returns the folder of its results."""
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_in_parts(rows, "seq", lambda s: start(s, out, ckpt), str(tmp_path / "in"), [40, 47, 120])
    return out


def _times(n, spread, seed):
    """Made-up event times that rise, with a disorder of up to 9 seconds."""
    draw = random.Random(seed)
    return [1000 + i * spread // n + draw.randrange(10) for i in range(n)], draw


def _attempts(spark):
    times, draw = _times(200, 150, 2)
    rows = [(i, draw.randrange(2), draw.choice(["fail", "fail", "fail", "success"]), t) for i, t in enumerate(times)] + [(999, 9, "success", END)]
    return spark.createDataFrame(rows, "seq long, user_id long, event_type string, event_time long")


def test_login_bursts_go_on_across_batches(spark, tmp_path):
    attempts = _attempts(spark)
    out = _streamed(attempts, lambda *to: jobs.start_login_bursts(*to, delay=20), tmp_path)
    assert_same_rows(read_batches(spark, out).drop("batch_id").toPandas(), logins.fail_bursts(attempts).toPandas())


def _clicks(spark):
    times, draw = _times(200, 9000, 3)
    rows = [(i, draw.randrange(3), draw.randrange(3), draw.choice(["north", " south"]), "c", t + 82_000) for i, t in enumerate(times)] + [(999, 9, 9, "x", "c", END)]
    return spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, event_time long")


def test_clicks_are_capped_and_warned_of_once_a_day(spark, tmp_path):
    clicks = _clicks(spark)
    out = _streamed(clicks, lambda *to: jobs.start_click_cap(*to, cap=7, delay=20), tmp_path)
    capped, real = spark.read.parquet(out), F.col("event_time") < END
    assert_same_rows(jobs.warnings_of(capped, 7).toPandas(), adfraud.blacklist_warnings(clicks, 7).toPandas())
    assert_same_rows(capped.where(real & (F.col("kind") == "click")).select(*adfraud.CLICK_COLUMNS).toPandas(),
                     adfraud.capped_clicks(clicks, 7).where(real).toPandas())


def test_province_windows_are_counted_once(spark, tmp_path):
    clicks = _clicks(spark)
    out = _streamed(clicks.withColumn("kind", F.lit("click")), lambda *to: jobs.start_province_counts(*to, delay=20), tmp_path)
    want = adfraud.clicks_by_province(clicks, cap=1000).counts.where(F.unix_seconds("window_end") < END - 20)
    assert_same_rows(read_batches(spark, out).drop("batch_id").toPandas(), want.toPandas())


def test_login_sequences_exclude_the_bound(spark, tmp_path):
    attempts = _attempts(spark)
    out = _streamed(attempts, lambda s, *to: jobs.start_append(jobs.login_pairs_stream(s, 5, False, "login fail!", "20 seconds"), *to), tmp_path)
    want = logins.fail_sequence(attempts)
    assert_same_rows(spark.read.parquet(out).select(*want.columns).toPandas(), want.toPandas())


def _order_rows(spark):
    times, draw = _times(200, 6000, 4)
    rows = [(i, draw.randrange(60), draw.choice(["create", "pay"]), "t", t) for i, t in enumerate(times)] + [(999, 99, "create", "", END)]
    return spark.createDataFrame(rows, "seq long, order_id long, event_type string, tx_id string, event_time long")


def test_orders_are_paid_or_time_out_once(spark, tmp_path):
    rows = _order_rows(spark)
    out = _streamed(rows, lambda *to: jobs.start_order_timeouts(*to, delay=20), tmp_path)
    paid, late = (read_batches(spark, f"{out}/{name}").drop("batch_id") for name in ("paid", "timeouts"))
    assert_same_rows(paid.toPandas(), orders.paid_in_time(rows).toPandas())
    assert_same_rows(late.toPandas(), orders.timeouts(rows).where("order_id < 99").toPandas())


def _views(spark):
    times, draw = _times(200, 9000, 1)
    rows = [(i, i % 7, draw.randrange(5), 1, draw.choice(["pv", "pv", "buy"]), t) for i, t in enumerate(times)] + [(999, 0, 99, 1, "pv", END)]
    return spark.createDataFrame(rows, "seq long, user_id long, item_id long, category_id int, behavior string, event_time long")


def test_hot_items_are_ranked_once_per_window(spark, tmp_path):
    views = _views(spark)
    out = _streamed(views, lambda *to: jobs.hot_items_stream(*to, delay=20), tmp_path)
    want = trending.top_items(views).where(F.unix_seconds("window_end") < END - 20)
    assert_same_rows(read_batches(spark, out).drop("batch_id").toPandas(), want.toPandas())


def test_login_pairs_include_the_bound(spark, tmp_path):
    attempts = _attempts(spark)
    out = _streamed(attempts, lambda s, *to: jobs.start_append(jobs.login_pairs_stream(s, 2, True, "login fail", "20 seconds"), *to), tmp_path)
    want = logins.fail_pairs(attempts)
    assert_same_rows(spark.read.parquet(out).select(*want.columns).toPandas(), want.toPandas())


def test_changes_add_up_to_the_ranking(spark, tmp_path):
    views = _views(spark)
    out = _streamed(views, lambda s, *to: rankings.start_changelog(spark, s, *to, delay=20), tmp_path)
    got = rankings.apply_changelog(rankings.changelog_rows(spark, out))
    assert_same_rows(got.toPandas(), trending.top_items_sql(spark, views).toPandas())


def test_order_status_is_corrected(spark, tmp_path):
    rows = _order_rows(spark)
    out = _streamed(rows, lambda s, *to: jobs.start_order_status(spark, s, *to, delay=20), tmp_path)
    assert_same_rows(jobs.order_status_table(spark, out).read().toPandas(), orders.order_status(rows).where("order_id < 99").toPandas())


def test_kept_rows_of_a_small_batch_make_few_files(spark, tmp_path):
    views, before = _views(spark), spark.conf.get("spark.sql.shuffle.partitions")
    views.write.parquet(str(tmp_path / "in"))

    def handle(batch, batch_id):
        write_batch(batch.groupBy("seq").count().persist(), str(tmp_path / "out"), batch_id)

    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start_foreach_batch(spark.readStream.schema(views.schema).parquet(str(tmp_path / "in")), handle, str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list((tmp_path / "out").rglob("part-*.parquet"))) < 10


def test_login_pairs_are_found_in_tables_of_attempts(spark, tmp_path):
    attempts = _attempts(spark)
    out = _streamed(attempts, lambda s, *to: jobs.start_login_pairs(s, logins.fail_pairs, logins.PAIR_SECONDS, *to, delay=20), tmp_path)
    assert_same_rows(read_batches(spark, out).drop("batch_id").toPandas(), logins.fail_pairs(attempts).toPandas())


def test_login_sequences_are_found_in_tables_of_attempts(spark, tmp_path):
    attempts = _attempts(spark)
    out = _streamed(attempts, lambda s, *to: jobs.start_login_pairs(s, logins.fail_sequence, logins.SEQUENCE_SECONDS, *to, delay=20), tmp_path)
    assert_same_rows(read_batches(spark, out).drop("batch_id").toPandas(), logins.fail_sequence(attempts).toPandas())


def test_a_batch_keeps_only_what_it_gathers(spark, tmp_path):
    views, kept = _views(spark), []
    views.write.parquet(str(tmp_path / "in"))

    def tables_kept():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    def step(s):
        kept.append((tables_kept() - before, s.rows.count()))
        return {}

    before = tables_kept()
    start_carried(spark.readStream.schema(views.schema).parquet(str(tmp_path / "in")), "event_time", 20, {},
                  lambda left, rows: rows.groupBy("item_id").agg(F.max("event_time").alias("event_time")), step, str(tmp_path / "ckpt")).awaitTermination()
    assert kept == [(1, 6)]


def test_few_windows_take_few_tasks(spark):
    panes = spark.range(100).select((F.col("id") % 3).alias("k"), "id", F.lit(1).alias("cnt"))

    def sums(expected):
        return range_sums(panes, ["k"], F.col("id"), F.col("id") + 5, {"cnt": F.col("cnt")}, 50, summed=True, expected=expected)

    assert sums(300).rdd.getNumPartitions() == 1
    assert sums(None).rdd.getNumPartitions() > 8
    assert_same_rows(sums(300).toPandas(), sums(None).toPandas())
