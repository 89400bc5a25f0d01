"""Reference SQL (DuckDB dialect) stating what the account jobs return."""

LINKED_ACCOUNTS_SQL = """
    WITH RECURSIVE used AS (SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'success' AND ip IS NOT NULL),
         links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM used a JOIN used b USING (ip)),
         reached AS (SELECT user_id, user_id AS other FROM links
                     UNION SELECT r.user_id, l.other FROM reached r JOIN links l ON r.other = l.user_id),
         clusters AS (SELECT user_id, min(other) AS cluster_id, count(*) AS accounts FROM reached GROUP BY user_id)
    SELECT user_id, cluster_id, accounts, addresses FROM clusters
    JOIN (SELECT cluster_id, count(DISTINCT ip) AS addresses FROM clusters JOIN used USING (user_id) GROUP BY cluster_id) USING (cluster_id)
"""

ACCOUNT_TAKEOVERS_SQL = """
    WITH logins AS (SELECT DISTINCT ON (seq) *, (event_time, seq) AS place FROM login_events WHERE event_type IN ('success', 'fail')),
         buys AS (SELECT DISTINCT seq, user_id, event_time FROM behavior_log WHERE behavior = 'buy'),
         successes AS (SELECT *, lag(place) OVER (PARTITION BY user_id ORDER BY place) AS before FROM logins WHERE event_type = 'success'),
         found AS (SELECT s.user_id, s.seq, s.event_time, s.ip, s.place, count(*) AS fails, count(DISTINCT f.ip) AS fail_ips
                   FROM successes s JOIN logins f ON f.user_id = s.user_id AND f.event_type = 'fail' AND f.place < s.place
                        AND (s.before IS NULL OR f.place > s.before) AND f.event_time >= s.event_time - 60
                   GROUP BY ALL HAVING count(*) >= 3)
    SELECT user_id, seq AS login_seq, make_timestamp(event_time * 1000000) AS login_time, ip, fails, fail_ips,
           CASE WHEN ip IS NOT NULL THEN NOT EXISTS (SELECT 1 FROM successes e WHERE e.user_id = found.user_id AND e.ip = found.ip AND e.place < found.place)
           END AS new_ip,
           (SELECT count(*) FROM buys b WHERE b.user_id = found.user_id AND b.event_time BETWEEN found.event_time AND found.event_time + 86400) AS purchases_after
    FROM found
"""
