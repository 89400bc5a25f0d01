"""Trending-item jobs against reference SQL and against each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import trending, trending_sql
from tests.compare import assert_same_rows, check_against_sql


def test_item_view_counts(spark, duck, data_dir):
    check_against_sql(trending.item_view_counts_job(spark, data_dir), duck, trending_sql.ITEM_VIEW_COUNTS_SQL)


def test_hot_items(spark, duck, data_dir):
    check_against_sql(trending.hot_items_job(spark, data_dir), duck, trending_sql.TOP3_ITEMS_SQL)


def test_hot_items_sql_and_table_agree(spark, duck, data_dir):
    sql_rows = trending.hot_items_sql_job(spark, data_dir)
    check_against_sql(sql_rows, duck, trending_sql.TOP5_ITEMS_SQL)
    table_rows = trending.hot_items_table_job(spark, data_dir).toPandas()
    assert_same_rows(table_rows, sql_rows.toPandas())


def test_leaderboard_report(spark, duck, data_dir):
    check_against_sql(trending.leaderboard_report_job(spark, data_dir), duck, trending_sql.ITEMS_REPORT_SQL)


def test_mean_event_time(spark, duck, data_dir):
    check_against_sql(trending.mean_event_time_job(spark, data_dir), duck, trending_sql.MEAN_EVENT_TIME_SQL)


def test_hot_categories(spark, duck, data_dir):
    check_against_sql(trending.hot_categories_job(spark, data_dir), duck, trending_sql.TOP3_CATEGORIES_SQL)


def test_heavy_hitters_bounds(spark, duck, data_dir):
    phi, eps = 0.01, 0.001
    got = trending.heavy_hitter_items_job(spark, data_dir).toPandas()
    exact = duck.execute("""
        SELECT day, item_id, cnt, sum(cnt) OVER (PARTITION BY day) AS n FROM (
          SELECT (to_timestamp(event_time) AT TIME ZONE 'UTC')::DATE AS day, item_id, count(*) AS cnt
          FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL)""").df()
    exact["day"] = exact["day"].astype(str)
    got["day"] = got["day"].astype(str)
    merged = exact.merge(got, on=["day", "item_id"], how="outer", indicator=True)
    assert (merged["_merge"] != "right_only").all()
    must = merged[merged["cnt"] >= phi * merged["n"]]
    assert (must["_merge"] == "both").all()
    shown = merged[merged["_merge"] == "both"]
    assert (shown["cnt"] >= (phi - eps) * shown["n"]).all()
    assert (shown["est_cnt"] <= shown["cnt"]).all()
    assert (shown["est_cnt"] >= shown["cnt"] - eps * shown["n"]).all()


def test_sliding_sums_match_native_window(spark):
    # Small rows built here: an event on a window edge, a repeat, and a long gap.
    from eventlens.operators.windows import sliding_sums
    rows = [(1, 0), (1, 10), (1, 10), (1, 25), (2, 3), (2, 1000), (1, 9999)]
    df = spark.createDataFrame(rows, "k long, t long")
    ours = sliding_sums(df, ["k"], F.col("t"), 20, 5, bucket=7) \
        .select("k", (F.col("window_end_index") * 5).alias("end"), "cnt")
    native = df.groupBy("k", F.window(F.timestamp_seconds("t"), "20 seconds", "5 seconds")) \
        .count().select("k", F.unix_seconds(F.col("window.end")).alias("end"), F.col("count").alias("cnt"))
    assert_same_rows(ours.toPandas(), native.toPandas())


def test_windows_of_the_sql_ranking_are_summed_without_a_shuffle(spark):
    views = spark.createDataFrame([(7, "pv", t) for t in (-1, 0, 299, 300)], "item_id long, behavior string, event_time long")
    ranked = trending.top_items_sql(spark, views)
    assert {(r.e // 300, r.cnt) for r in ranked.selectExpr("unix_seconds(window_end) e", "cnt").collect()} == \
        {(0, 1), (1, 3), *((e, 4) for e in range(2, 12)), (12, 3), (13, 1)}
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_id" in plan and "Expand" not in plan


def test_deltas_of_windows_are_not_shuffled(spark):
    from eventlens.operators.windows import sliding_sums

    rows = spark.range(1000).selectExpr("id % 3 as item_id", "id as t")
    plan = sliding_sums(rows, ["item_id"], F.col("t"), 60, 10)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("inline(") < plan.index("Exchange")
