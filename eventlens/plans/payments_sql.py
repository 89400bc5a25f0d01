"""Reference SQL (DuckDB dialect) stating what the reconciliation jobs return."""

_PAYS = "SELECT * FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''"

TX_INTERVAL_JOIN_SQL = f"""
    SELECT p.order_id, p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq,
           make_timestamp(p.event_time * 1000000) AS pay_time,
           make_timestamp(r.event_time * 1000000) AS receipt_time, r.pay_channel
    FROM ({_PAYS}) p JOIN pay_receipts r
      ON p.tx_id = r.tx_id AND r.event_time - p.event_time BETWEEN -3 AND 5
"""

TX_UNMATCHED_PAYS_SQL = f"""
    SELECT p.order_id, p.tx_id, p.seq AS pay_seq, make_timestamp(p.event_time * 1000000) AS pay_time
    FROM ({_PAYS}) p
    WHERE NOT EXISTS (SELECT 1 FROM pay_receipts r
                      WHERE r.tx_id = p.tx_id AND abs(r.event_time - p.event_time) <= 5)
"""

TX_UNMATCHED_RECEIPTS_SQL = f"""
    SELECT r.tx_id, r.seq AS receipt_seq, r.pay_channel, make_timestamp(r.event_time * 1000000) AS receipt_time
    FROM pay_receipts r
    WHERE NOT EXISTS (SELECT 1 FROM ({_PAYS}) p
                      WHERE r.tx_id = p.tx_id AND abs(r.event_time - p.event_time) <= 5)
"""

TX_RECONCILE_SQL = f"""
    SELECT p.tx_id, p.order_id, p.seq AS pay_seq, r.seq AS receipt_seq,
           make_timestamp(p.event_time * 1000000) AS pay_time,
           make_timestamp(r.event_time * 1000000) AS receipt_time, r.pay_channel, 'matched' AS status
    FROM ({_PAYS}) p JOIN pay_receipts r
      ON p.tx_id = r.tx_id AND abs(r.event_time - p.event_time) <= 5
    UNION ALL
    SELECT tx_id, order_id, pay_seq, NULL, pay_time, NULL, NULL, 'unmatched_pay' FROM ({TX_UNMATCHED_PAYS_SQL})
    UNION ALL
    SELECT tx_id, NULL, NULL, receipt_seq, NULL, receipt_time, pay_channel, 'unmatched_receipt'
    FROM ({TX_UNMATCHED_RECEIPTS_SQL})
"""

TX_MATCH_RATE_BY_CHANNEL_SQL = f"""
    SELECT pay_channel, count(*) AS receipts, count(*) FILTER (WHERE m) AS matched,
           (count(*) FILTER (WHERE m))::DOUBLE / count(*) AS match_rate
    FROM (SELECT r.pay_channel, EXISTS (SELECT 1 FROM ({_PAYS}) p
                 WHERE r.tx_id = p.tx_id AND abs(r.event_time - p.event_time) <= 5) AS m
          FROM pay_receipts r)
    GROUP BY pay_channel
"""
