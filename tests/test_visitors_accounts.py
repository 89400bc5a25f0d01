"""Sessions, retention, next items, ad credit and account risks against reference SQL and hand-worked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import accounts, accounts_sql, attribution, attribution_sql, propensity, visits, visits_sql
from tests.compare import check_against_sql

ACTIONS = "seq long, user_id long, item_id long, category_id int, behavior string, event_time long"
LOGINS = "seq long, user_id long, ip string, event_type string, event_time long"


def test_sessions(spark, duck, data_dir):
    check_against_sql(visits.user_sessions_job(spark, data_dir), duck, visits_sql.USER_SESSIONS_SQL)


def test_retention(spark, duck, data_dir):
    check_against_sql(visits.visitor_retention_job(spark, data_dir), duck, visits_sql.VISITOR_RETENTION_SQL)


def test_next_items(spark, duck, data_dir):
    check_against_sql(visits.next_item_suggestions_job(spark, data_dir), duck, visits_sql.NEXT_ITEM_SUGGESTIONS_SQL)


def test_ad_purchases(spark, duck, data_dir):
    check_against_sql(attribution.ad_purchase_attribution_job(spark, data_dir), duck, attribution_sql.AD_PURCHASE_ATTRIBUTION_SQL)


def test_linked_accounts(spark, duck, data_dir):
    check_against_sql(accounts.linked_accounts_job(spark, data_dir), duck, accounts_sql.LINKED_ACCOUNTS_SQL)


def test_takeovers(spark, duck, data_dir):
    check_against_sql(accounts.account_takeovers_job(spark, data_dir), duck, accounts_sql.ACCOUNT_TAKEOVERS_SQL)


def test_sessions_join_across_buckets_of_a_busy_user(spark):
    # Made-up actions. User 1 acts every 30 minutes for 20 hours, then pauses one second too long; user 2 acts all the time.
    rows = [(k, 1, k % 3, None, "pv", 1800 * k) for k in range(41)] + [(100, 1, 7, None, "buy", 1800 * 40 + 1801), (100, 1, 7, None, "buy", 1800 * 40 + 1801)]
    rows += [(1000 + k, 2, k % 50, None, ("pv", "cart", "fav", None)[k % 4], 10 * k) for k in range(5000)]
    got = visits.user_sessions(spark.createDataFrame(rows, ACTIONS), bucket=3600).collect()
    seen = sorted((r.user_id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), *r[3:]) for r in got)
    assert seen == [(1, 0, 72000, 41, 41, 0, 0, 0, 3), (1, 73801, 73801, 1, 0, 0, 0, 1, 1), (2, 0, 49990, 5000, 1250, 1250, 1250, 0, 50)]


def test_purchases_are_credited_to_the_last_click(spark):
    day = 86400  # made-up clicks and purchases; user 3 clicks every minute of two days
    clicks = [(1, 1, 10, "p", "c", 100), (2, 1, 11, "p", "c", 100), (3, 1, 12, "p", "c", 101), (4, 2, 10, "p", "c", 500)]
    clicks += [(100 + k, 3, 20 + k % 40, "p", "c", 60 * k) for k in range(2880)]
    buys = [(1, 1, 5, None, "buy", 100), (1, 1, 5, None, "buy", 100), (2, 1, 5, None, "buy", 99), (3, 1, 5, None, "buy", 101 + day),
            (4, 1, 5, None, "buy", 102 + day), (5, 2, 5, None, "pv", 500), (6, 3, 5, None, "buy", 60 * 2879 + 59), (7, 9, 5, None, "buy", 500)]
    c = spark.createDataFrame(clicks, "seq long, user_id long, ad_id long, province string, city string, event_time long")
    b = spark.createDataFrame(buys, ACTIONS)
    found = {r.seq: r.latest and r.latest.ad_id for r in attribution.credited_purchases(c, b).collect()}
    assert found == {1: 11, 2: None, 3: 12, 4: None, 6: 20 + 2879 % 40, 7: None}
    report = {r.ad_id: (r.clicks, r.purchases, r.buyers, r.conversion) for r in attribution.ad_purchases(c, b).collect()}
    assert report[11] == (1, 1, 1, 1.0) and report[10] == (2, 0, 0, 0.0) and sum(r[1] for r in report.values()) == 3


def test_accounts_linked_through_chains_and_a_busy_address(spark):
    # Made-up logins: a chain of 40 accounts in mixed order, 3,000 accounts behind one address, and accounts apart.
    chain = [(i * 37) % 41 + 1 for i in range(40)]
    rows = [(0, u, f"chain-{k + d}", "success", 0) for k, u in enumerate(chain) for d in (0, 1)]
    rows += [(0, 1000 + k, "shared", "success", 0) for k in range(3000)]
    rows += [(0, 50, "own", "success", 0), (0, 51, "own", "fail", 0), (0, 51, None, "success", 0), (0, 52, "OWN", "success", 0)]
    got = {r.user_id: tuple(r)[1:] for r in accounts.linked_accounts(spark.createDataFrame(rows, LOGINS)).collect()}
    assert {got.pop(u) for u in chain} == {(min(chain), 40, 41)}
    assert {got.pop(1000 + k) for k in range(3000)} == {(1000, 3000, 1)}
    assert got == {50: (50, 1, 1), 52: (52, 1, 1)}
    assert accounts.linked_accounts(spark.createDataFrame([], LOGINS)).count() == 0


def test_takeovers_by_hand(spark):
    t = 6000  # a bucket begins here, so the fails below lie on both sides of its edge
    made_up = [(1, 1, "a", "success", t - 500),
               (2, 1, "x", "fail", t - 30), (3, 1, "y", "fail", t - 29), (3, 1, "y", "fail", t - 29), (4, 1, None, "fail", t + 5), (5, 1, "b", "success", t + 30),
               (6, 1, "x", "fail", t + 31), (7, 1, "x", "fail", t + 32), (8, 1, "a", "success", t + 33),                  # two fails only
               (9, 2, "x", "fail", t), (10, 2, "x", "fail", t + 1), (11, 2, "x", "fail", t + 2), (12, 2, "b", "success", t + 61),  # one fail too old
               (13, 3, "x", "fail", t), (14, 3, "x", "fail", t), (15, 3, "x", "fail", t), (16, 3, "x", "locked", t), (17, 3, None, "success", t)]
    buys = [(1, 1, 1, None, "buy", t + 29), (2, 1, 1, None, "buy", t + 30), (2, 1, 1, None, "buy", t + 30), (3, 1, 1, None, "buy", t + 30 + 86400),
            (4, 1, 1, None, "buy", t + 31 + 86400), (5, 1, 1, None, "pv", t + 40)]
    got = accounts.account_takeovers(spark.createDataFrame(made_up, LOGINS), spark.createDataFrame(buys, ACTIONS))
    seen = sorted(tuple(r) for r in got.withColumn("login_time", F.unix_seconds("login_time")).collect())
    assert seen == [(1, 5, t + 30, "b", 3, 2, True, 2), (3, 17, t, None, 3, 1, None, 0)]


def test_next_items_by_hand(spark):
    made_up = [(1, 1, 10, None, "pv", 0), (2, 1, 11, None, "pv", 1800), (3, 1, 11, None, "pv", 1801), (4, 1, 12, None, "pv", 3602),  # last: too late
               (5, 2, 10, None, "pv", 5), (5, 2, 10, None, "pv", 5), (6, 2, 99, None, "buy", 6), (7, 2, 12, None, "pv", 7)]
    # a crawler makes one step often, which counts once
    made_up += [(100 + k, 3, 10 + 2 * (k % 2), None, "pv", 10 * k) for k in range(2000)]
    got = sorted(tuple(r) for r in visits.next_items(spark.createDataFrame(made_up, ACTIONS)).collect())
    assert got == [(10, 1, 12, 2), (10, 2, 11, 1), (12, 1, 10, 1)]


def test_retention_by_hand(spark):
    day = 86400
    made_up = [(1, 1, 1, None, "pv", 5), (2, 1, 1, None, "pv", 3 * day), (3, 2, 1, None, "pv", day - 1), (4, 3, 1, None, "pv", day), (5, 3, 1, None, "buy", 0)]
    got = sorted((str(r.cohort_day), *tuple(r)[1:]) for r in visits.visitor_retention(spark.createDataFrame(made_up, ACTIONS)).collect())
    assert got == [("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 3, 1, 2, 0.5), ("1970-01-02", 0, 1, 1, 1.0)]


def test_purchase_chances_come_from_earlier_days_only(spark):
    day = 86400  # made-up users: even ones buy every day, odd ones only look, and user 7 comes on the last day alone
    made_up = [(d * 1000 + u, u, 1, None, "buy" if u % 2 == 0 else "pv", d * day + u) for d in range(6) for u in range(60) if u != 7 or d == 5]
    behavior = spark.createDataFrame(made_up, ACTIONS)
    found = propensity.purchase_propensity(behavior)
    scores = {r.user_id: r.score for r in found.scores.collect()}
    assert sorted(scores) == [u for u in range(60) if u != 7] and found.auc == 1.0
    assert min(scores[u] for u in scores if u % 2 == 0) > 0.7 > 0.3 > max(scores[u] for u in scores if u % 2)
    changed = behavior.withColumn("behavior", F.expr(f"if(event_time >= {5 * day}, 'buy', behavior)"))
    again = propensity.purchase_propensity(changed)
    assert {r.user_id: r.score for r in again.scores.collect()} == scores and again.auc is None
    for rows in (behavior.limit(0), behavior.where(f"event_time < {day}")):
        assert propensity.purchase_propensity(rows).scores.count() == 0
    two_days = propensity.purchase_propensity(behavior.where(f"event_time < {2 * day}"))
    assert two_days.model_path is None and {r.score for r in two_days.scores.collect()} == {0.5}
