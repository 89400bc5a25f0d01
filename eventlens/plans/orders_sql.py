"""Reference SQL (DuckDB dialect) stating what the order-outcome jobs return."""

_FACTS = """
    SELECT order_id,
           min(event_time) FILTER (WHERE event_type = 'create') AS c,
           min(event_time) FILTER (WHERE event_type = 'pay') AS p,
           arg_min(tx_id, (event_time, seq)) FILTER (WHERE event_type = 'pay') AS tx_id
    FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id
"""

_STATUS = f"""
    SELECT *, CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p <= c + 900 THEN 'payed'
                   WHEN c IS NOT NULL AND p IS NOT NULL THEN 'payed but already timeout'
                   WHEN c IS NOT NULL THEN 'timeout'
                   ELSE 'payed but not created' END AS status
    FROM ({_FACTS})
"""

ORDER_STATUS_SQL = f"""
    SELECT order_id, status, make_timestamp(c * 1000000) AS create_time,
           make_timestamp(p * 1000000) AS pay_time
    FROM ({_STATUS})
"""

_NEXT_PAY = """
    SELECT c.order_id, c.c,
           (SELECT min(o.event_time) FROM order_events o
            WHERE o.order_id = c.order_id AND o.event_type = 'pay' AND o.event_time >= c.c) AS p
    FROM (SELECT order_id, min(event_time) AS c FROM order_events
          WHERE event_type = 'create' GROUP BY order_id) c
"""

ORDER_PAID_IN_TIME_SQL = f"""
    SELECT order_id, make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time,
           'payed' AS status
    FROM ({_NEXT_PAY}) WHERE p - c < 900
"""

ORDER_TIMEOUTS_SQL = f"""
    SELECT order_id, make_timestamp(c * 1000000) AS create_time, 'timeout' AS status
    FROM ({_NEXT_PAY}) WHERE p IS NULL OR p - c >= 900
"""

ORDER_SETTLEMENT_SQL = f"""
    SELECT order_id, status, tx_id,
           CASE WHEN tx_id IS NULL OR tx_id = '' THEN NULL
                WHEN EXISTS (SELECT 1 FROM pay_receipts r
                             WHERE r.tx_id = s.tx_id AND abs(r.event_time - s.pt) <= 5) THEN 'matched'
                ELSE 'no receipt' END AS receipt_status
    FROM (SELECT *, (SELECT min(o.event_time) FROM order_events o
                     WHERE o.order_id = x.order_id AND o.event_type = 'pay') AS pt
          FROM ({_STATUS}) x) s
"""

ORDER_STATUS_DAILY_SQL = f"""
    SELECT DATE '1970-01-01' + floor(least(coalesce(c, p), coalesce(p, c)) / 86400)::INTEGER AS day,
           status, count(*) AS orders
    FROM ({_STATUS}) GROUP BY ALL
"""
