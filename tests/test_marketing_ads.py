"""Marketing and ad-fraud jobs against reference SQL, plus cap edge cases."""

from __future__ import annotations

from eventlens.plans import adfraud, adfraud_sql, marketing, marketing_sql
from tests.compare import check_against_sql


def test_marketing_total(spark, duck, data_dir):
    check_against_sql(marketing.marketing_total_job(spark, data_dir), duck, marketing_sql.MARKETING_TOTAL_SQL)


def test_marketing_by_channel(spark, duck, data_dir):
    check_against_sql(marketing.marketing_by_channel_job(spark, data_dir), duck,
                      marketing_sql.MARKETING_BY_CHANNEL_SQL)


def test_marketing_channel_share(spark, duck, data_dir):
    check_against_sql(marketing.marketing_channel_share_job(spark, data_dir), duck,
                      marketing_sql.MARKETING_CHANNEL_SHARE_SQL)


def test_ad_click_cap(spark, duck, data_dir):
    check_against_sql(adfraud.ad_click_cap_job(spark, data_dir), duck, adfraud_sql.AD_CLICK_CAP_SQL)


def test_ad_blacklist(spark, duck, data_dir):
    check_against_sql(adfraud.ad_blacklist_job(spark, data_dir), duck, adfraud_sql.AD_BLACKLIST_SQL)


def test_ad_clicks_by_city(spark, duck, data_dir):
    check_against_sql(adfraud.ad_clicks_by_city_job(spark, data_dir), duck, adfraud_sql.AD_CLICKS_BY_CITY_SQL)


def test_ad_clicks_by_province(spark, duck, data_dir):
    check_against_sql(adfraud.ad_clicks_by_province_job(spark, data_dir), duck,
                      adfraud_sql.AD_CLICKS_BY_PROVINCE_SQL)


def test_ad_daily_fraud_summary(spark, duck, data_dir):
    check_against_sql(adfraud.ad_daily_fraud_summary_job(spark, data_dir), duck,
                      adfraud_sql.AD_DAILY_FRAUD_SUMMARY_SQL)


def test_cap_boundaries(spark):
    # Rows built here: exactly cap clicks, cap + 1 clicks, a repeat, and a midnight crossing.
    cap = 3
    day = 86400 * 20500
    rows = []
    seq = 0
    for i in range(cap):            # user 1: exactly cap clicks, kept whole
        seq += 1
        rows.append((seq, 1, 7, "p", "c", day + i))
    for i in range(cap + 1):        # user 2: one over the cap
        seq += 1
        rows.append((seq, 2, 7, "p", "c", day + i))
    rows.append((seq, 2, 7, "p", "c", day + cap))   # a redelivered copy of the last click
    for i in range(cap):            # user 3: cap clicks before midnight, cap after
        seq += 1
        rows.append((seq, 3, 7, "p", "c", day - 1 - i))
        seq += 1
        rows.append((seq, 3, 7, "p", "c", day + i))
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, "
                                     "city string, event_time long")
    kept = adfraud.capped_clicks(df, cap).groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in kept} == {1: cap, 2: cap, 3: 2 * cap}
    warn = adfraud.blacklist_warnings(df, cap).collect()
    assert [(r["user_id"], r["msg"]) for r in warn] == [(2, "Click over 3 times today.")]
