"""Order outcomes and payment reconciliation against reference SQL and edge rows."""

from __future__ import annotations

from eventlens.plans import orders, orders_sql, payments, payments_sql
from tests.compare import check_against_sql


def test_order_status(spark, duck, data_dir):
    check_against_sql(orders.order_status_job(spark, data_dir), duck, orders_sql.ORDER_STATUS_SQL)


def test_paid_in_time_and_timeouts(spark, duck, data_dir):
    check_against_sql(orders.order_paid_in_time_job(spark, data_dir), duck, orders_sql.ORDER_PAID_IN_TIME_SQL)
    check_against_sql(orders.order_timeouts_job(spark, data_dir), duck, orders_sql.ORDER_TIMEOUTS_SQL)


def test_order_settlement(spark, duck, data_dir):
    check_against_sql(orders.order_settlement_job(spark, data_dir), duck, orders_sql.ORDER_SETTLEMENT_SQL)


def test_order_status_daily(spark, duck, data_dir):
    check_against_sql(orders.order_status_daily_job(spark, data_dir), duck, orders_sql.ORDER_STATUS_DAILY_SQL)


def test_tx_interval_join(spark, duck, data_dir):
    check_against_sql(payments.tx_interval_join_job(spark, data_dir), duck, payments_sql.TX_INTERVAL_JOIN_SQL)


def test_tx_reconcile(spark, duck, data_dir):
    check_against_sql(payments.tx_reconcile_job(spark, data_dir), duck, payments_sql.TX_RECONCILE_SQL)
    check_against_sql(payments.tx_unmatched_pays_job(spark, data_dir), duck, payments_sql.TX_UNMATCHED_PAYS_SQL)
    check_against_sql(payments.tx_unmatched_receipts_job(spark, data_dir), duck,
                      payments_sql.TX_UNMATCHED_RECEIPTS_SQL)


def test_tx_match_rate(spark, duck, data_dir):
    check_against_sql(payments.tx_match_rate_by_channel_job(spark, data_dir), duck,
                      payments_sql.TX_MATCH_RATE_BY_CHANNEL_SQL)


def test_order_edges(spark):
    # Rows built here: pay at exactly 900 s, never paid, pay before create,
    # a repeated create, and a lone pay.
    rows = [
        (1, 10, "create", "", 1000), (2, 10, "pay", "a", 1900),          # exactly 900 s
        (3, 11, "create", "", 1000),                                      # never paid
        (4, 12, "pay", "b", 900), (5, 12, "create", "", 1000),            # pay before create
        (6, 13, "create", "", 1000), (7, 13, "create", "", 1500), (8, 13, "pay", "c", 1600),
        (9, 14, "pay", "d", 5000),                                        # lone pay
    ]
    df = spark.createDataFrame(rows, "seq long, order_id long, event_type string, tx_id string, event_time long")
    status = {r["order_id"]: r["status"] for r in orders.order_status(df).collect()}
    assert status == {10: "payed", 11: "timeout", 12: "payed", 13: "payed", 14: "payed but not created"}
    in_time = {r["order_id"] for r in orders.paid_in_time(df).collect()}
    timed_out = {r["order_id"] for r in orders.timeouts(df).collect()}
    assert in_time == {13}
    assert timed_out == {10, 11, 12}


def test_receipt_bounds(spark):
    # Rows built here: receipts at +5 s (kept), +6 s (unmatched) and a repeated tx id.
    pays = spark.createDataFrame([(1, 1, "pay", "t1", 100), (2, 2, "pay", "t2", 100)],
                                 "seq long, order_id long, event_type string, tx_id string, event_time long")
    rc = spark.createDataFrame([(10, "t1", "x", 105), (11, "t2", "x", 106), (12, "t1", "y", 97)],
                               "seq long, tx_id string, pay_channel string, event_time long")
    pairs = payments.tx_interval_join(pays, rc).collect()
    assert sorted(r["receipt_seq"] for r in pairs) == [10, 12]
    rec = payments.tx_reconcile(pays, rc)
    assert [r["pay_seq"] for r in rec.unmatched_pays.collect()] == [2]
    assert [r["receipt_seq"] for r in rec.unmatched_receipts.collect()] == [11]
