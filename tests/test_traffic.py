"""Hourly traffic jobs against reference SQL and their stated equalities."""

from __future__ import annotations

from eventlens.plans import traffic, traffic_sql
from tests.compare import assert_same_rows, check_against_sql


def test_page_views_and_salted(spark, duck, data_dir):
    plain = traffic.page_views_job(spark, data_dir)
    check_against_sql(plain, duck, traffic_sql.PAGE_VIEWS_SQL)
    for k in (1, 4, 7):
        from eventlens.sources.tables import read_behavior
        salted = traffic.page_views_salted(read_behavior(spark, data_dir), k=k)
        assert_same_rows(salted.toPandas(), plain.toPandas())


def test_unique_visitors_exact_and_incremental(spark, duck, data_dir):
    exact = traffic.unique_visitors_job(spark, data_dir)
    check_against_sql(exact, duck, traffic_sql.UNIQUE_VISITORS_SQL)
    assert_same_rows(traffic.unique_visitors_incremental_job(spark, data_dir).toPandas(), exact.toPandas())


def test_unique_visitors_bitmap(spark, duck, data_dir):
    check_against_sql(traffic.unique_visitors_bitmap_job(spark, data_dir), duck,
                      traffic_sql.UNIQUE_VISITORS_BITMAP_SQL)


def test_bitmap_hash_matches_plain_python(spark):
    # Decimal ids 10..199 hashed in Spark and by a plain-Python loop of the same rule.
    from pyspark.sql import functions as F
    from eventlens.functions.hashing import bitmap_offset
    df = spark.createDataFrame([(str(i),) for i in range(10, 200)], "s string")
    got = {r["s"]: r["h"] for r in df.select("s", bitmap_offset(F.col("s")).alias("h")).collect()}
    for s, h in got.items():
        v = 0
        for c in s:
            v = (v * 61 + ord(c)) % (1 << 29)
        assert h == v


def test_unique_visitors_approx_error(spark, duck, data_dir):
    est = traffic.unique_visitors_approx_job(spark, data_dir).toPandas()
    exact = duck.execute(traffic_sql.UNIQUE_VISITORS_SQL).df()
    m = est.merge(exact, on="window_end")
    assert len(m) == len(exact) == len(est)
    assert ((m["uv_est"] - m["uv"]).abs() <= 0.04 * m["uv"]).all()
    assert (m["uv_est"] >= 1).all()


def test_unique_visitors_running(spark, duck, data_dir):
    check_against_sql(traffic.unique_visitors_running_job(spark, data_dir), duck,
                      traffic_sql.UNIQUE_VISITORS_RUNNING_SQL)


def test_traffic_hourly_summary(spark, duck, data_dir):
    check_against_sql(traffic.traffic_hourly_summary_job(spark, data_dir), duck,
                      traffic_sql.TRAFFIC_HOURLY_SUMMARY_SQL)


def test_daily_sketch_merge_error(spark, duck, data_dir):
    from eventlens.sources.tables import read_behavior
    est = traffic.daily_visitors_approx(read_behavior(spark, data_dir)).toPandas()
    exact = duck.execute("""
        SELECT DATE '1970-01-01' + floor(event_time / 86400)::INTEGER AS day, count(DISTINCT user_id) AS uv
        FROM behavior_log WHERE behavior = 'pv' GROUP BY 1""").df()
    est["day"], exact["day"] = est["day"].astype(str), exact["day"].astype(str).str[:10]
    m = est.merge(exact, on="day")
    assert len(m) == len(exact) == len(est)
    assert ((m["uv_est"] - m["uv"]).abs() <= 0.04 * m["uv"]).all()
