"""Reference SQL (DuckDB dialect) stating what the login-failure jobs return.

The burst rule walks each user's attempts one by one with a recursive CTE.
"""

_ORDERED = """
    SELECT user_id, seq, event_time, event_type = 'fail' AS f,
           lag(seq) OVER w AS pseq, lag(event_time) OVER w AS pt, lag(event_type = 'fail') OVER w AS pf
    FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)
"""


def _pairs(msg: str, condition: str) -> str:
    return f"""
    SELECT user_id, pseq AS first_seq, seq AS last_seq, make_timestamp(pt * 1000000) AS first_fail_time,
           make_timestamp(event_time * 1000000) AS last_fail_time, '{msg}' AS msg
    FROM ({_ORDERED}) WHERE f AND pf AND {condition}
"""


LOGIN_FAIL_PAIRS_SQL = _pairs("login fail", "event_time - pt BETWEEN 0 AND 2")
LOGIN_FAIL_SEQUENCE_SQL = _pairs("login fail!", "event_time - pt < 5")
LOGIN_FAIL_REPEAT_SQL = f"""
    SELECT user_id, first_seq, last_seq, first_fail_time, last_fail_time, 2 AS fails, msg
    FROM ({_pairs("login fail!", "event_time - pt < 10")})
"""

LOGIN_FAIL_BURST_SQL = """
    WITH RECURSIVE ev AS (
        SELECT user_id, event_time AS t, event_type = 'fail' AS f,
               row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS i
        FROM login_events),
    walk(user_id, i, a, cnt, last, al_a, al_last, al_cnt) AS (
        SELECT user_id, i, CASE WHEN f THEN t END, CASE WHEN f THEN 1 ELSE 0 END, CASE WHEN f THEN t END,
               NULL::BIGINT, NULL::BIGINT, NULL::INTEGER
        FROM ev WHERE i = 1
        UNION ALL
        SELECT e.user_id, e.i,
               CASE WHEN e.f THEN coalesce(CASE WHEN w.a IS NOT NULL AND e.t > w.a + 2 THEN NULL ELSE w.a END, e.t) END,
               CASE WHEN e.f THEN (CASE WHEN w.a IS NOT NULL AND e.t > w.a + 2 THEN 0 ELSE w.cnt END) + 1 ELSE 0 END,
               CASE WHEN e.f THEN e.t END,
               CASE WHEN w.a IS NOT NULL AND e.t > w.a + 2 AND w.cnt >= 2 THEN w.a END,
               CASE WHEN w.a IS NOT NULL AND e.t > w.a + 2 AND w.cnt >= 2 THEN w.last END,
               CASE WHEN w.a IS NOT NULL AND e.t > w.a + 2 AND w.cnt >= 2 THEN w.cnt END
        FROM walk w JOIN ev e ON e.user_id = w.user_id AND e.i = w.i + 1),
    alerts AS (
        SELECT user_id, al_a AS a, al_last AS last, al_cnt AS cnt FROM walk WHERE al_a IS NOT NULL
        UNION ALL
        SELECT w.user_id, w.a, w.last, w.cnt FROM walk w
        WHERE w.i = (SELECT max(i) FROM ev WHERE ev.user_id = w.user_id) AND w.a IS NOT NULL AND w.cnt >= 2)
    SELECT user_id, make_timestamp(a * 1000000) AS first_fail_time, make_timestamp(last * 1000000) AS last_fail_time,
           cnt::INTEGER AS fails, 'login fail in 2 seconds for ' || cnt || ' times.' AS msg
    FROM alerts
"""

LOGIN_FAIL_BY_IP_SQL = """
    SELECT ip, make_timestamp(h * 3600 * 1000000) AS window_start,
           make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
           count(DISTINCT (user_id, seq)) AS fails, count(DISTINCT user_id) AS accounts
    FROM (SELECT ip, user_id, seq, floor(event_time / 3600)::BIGINT AS h
          FROM login_events WHERE event_type = 'fail')
    GROUP BY ip, h
"""
