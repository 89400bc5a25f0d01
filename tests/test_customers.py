"""Purchase funnels and customer profiles against reference SQL and hand-worked rows."""

from __future__ import annotations

from eventlens.plans import customers, customers_sql
from eventlens.sources.tables import read_behavior
from eventlens.streaming.rollups import item_days
from tests.compare import check_against_sql

ACTIONS = "seq long, user_id long, item_id long, category_id int, behavior string, event_time long"


def test_funnel(spark, duck, data_dir):
    check_against_sql(customers.purchase_funnel_job(spark, data_dir), duck, customers_sql.PURCHASE_FUNNEL_SQL)


def test_profiles(spark, duck, data_dir):
    check_against_sql(customers.customer_profiles_job(spark, data_dir), duck, customers_sql.CUSTOMER_PROFILES_SQL)


def test_item_days(spark, duck, data_dir):
    check_against_sql(item_days(read_behavior(spark, data_dir)), duck, customers_sql.ITEM_DAYS_SQL)


def test_funnel_by_hand(spark):
    day = 86400
    paths = {  # made-up users; the same second is ordered by seq
        1: [("pv", 0), ("cart", day), ("buy", day)],                      # all at the last moment
        2: [("pv", 0), ("cart", 10), ("buy", day + 1)],                   # bought too late after the view
        3: [("pv", 0), ("cart", 10), ("pv", 20), ("buy", day + 15)],      # the later view has no cart action after it
        4: [("pv", 0), ("pv", day), ("cart", day + 5), ("buy", 2 * day)], # the second view begins the path
        5: [("cart", 5), ("pv", 5), ("buy", 6)],                          # put into the cart before the view
        6: [("cart", 0), ("buy", 1)],                                     # never viewed
        7: [("pv", 0), ("cart", day + 1)]}
    rows = [(100 * u + k, u, k, 1, kind, t) for u, path in paths.items() for k, (kind, t) in enumerate(path)]
    rows += [(1, 8, 1, 2, "pv", 0), (2, 8, 1, None, "pv", 0), (3, 8, 1, 3, "cart", 0), (4, 8, 1, 2, "PV", 0)]
    rows += [(10000 + k, 9, 1, 4, ("pv", "cart", "buy")[k % 3], k) for k in range(6000)]  # a crawler
    got = {r.category_id: tuple(r)[1:] for r in customers.purchase_funnel(spark.createDataFrame(rows, ACTIONS)).collect()}
    assert got == {1: (6, 4, 2, 4 / 6, 2 / 6), 2: (1, 0, 0, 0.0, 0.0), 4: (1, 1, 1, 1.0, 1.0)}


def test_profiles_by_hand(spark):
    # Made-up events, one of each table delivered twice.
    behavior = [(1, 1, 1, 5, "pv", 10), (1, 1, 1, 5, "pv", 10), (2, 1, 1, 4, "pv", 11), (3, 1, 1, None, "pv", 12), (4, 1, 1, 9, "buy", 13), (5, 1, 1, 9, "fav", 14)]
    clicks = [(1, 1, 1, " b\t", "c", 86400), (1, 1, 1, " b\t", "c", 86400), (2, 1, 1, "b", "c", 5), (3, 1, 1, "B", "c", 6), (4, 2, 1, None, "c", 7)]
    logins = [(1, 3, "x", "fail", 3), (1, 3, "x", "fail", 3), (2, 3, "x", "locked", 4)]
    found = customers.customer_profiles(spark.createDataFrame(behavior, ACTIONS),
                                        spark.createDataFrame(clicks, "seq long, user_id long, ad_id long, province string, city string, event_time long"),
                                        spark.createDataFrame(logins, "seq long, user_id long, ip string, event_type string, event_time long"))
    got = sorted((r.user_id, int(r.first_seen.timestamp()), int(r.last_seen.timestamp()), *tuple(r)[3:]) for r in found.collect())
    assert got == [(1, 5, 86400, 2, 3, 1, 4, 3, "b", 0, 0), (2, 7, 7, 1, 0, 0, None, 1, None, 0, 0), (3, 3, 4, 1, 0, 0, None, 0, None, 0, 1)]
