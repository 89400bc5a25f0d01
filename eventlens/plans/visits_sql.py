"""Reference SQL (DuckDB dialect) stating what the visit jobs return."""

_ACTIONS = "(SELECT DISTINCT ON (seq) * FROM behavior_log)"

USER_SESSIONS_SQL = f"""
    SELECT user_id, make_timestamp(min(event_time) * 1000000) AS session_start, make_timestamp(max(event_time) * 1000000) AS session_end,
           count(*) AS actions, count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
           count(*) FILTER (WHERE behavior = 'fav') AS favs, count(*) FILTER (WHERE behavior = 'buy') AS buys,
           count(DISTINCT item_id) AS items
    FROM (SELECT *, sum(CASE WHEN pause > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS session
          FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS pause FROM {_ACTIONS}))
    GROUP BY user_id, session
"""

VISITOR_RETENTION_SQL = """
    WITH days AS (SELECT DISTINCT user_id, floor(event_time / 86400)::INTEGER AS day FROM behavior_log WHERE behavior = 'pv'),
         firsts AS (SELECT user_id, min(day) AS first FROM days GROUP BY user_id),
         sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first)
    SELECT DATE '1970-01-01' + first AS cohort_day, day - first AS day_offset, count(*) AS visitors, size AS cohort_size,
           count(*)::DOUBLE / size AS retention
    FROM days JOIN firsts USING (user_id) JOIN sizes USING (first) GROUP BY first, day, size
"""

NEXT_ITEM_SUGGESTIONS_SQL = f"""
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id)::INTEGER AS rank, next_item_id, users
    FROM (SELECT item_id, next_item_id, count(DISTINCT user_id) AS users
          FROM (SELECT user_id, item_id, event_time, lead(item_id) OVER own AS next_item_id, lead(event_time) OVER own AS next_time
                FROM {_ACTIONS} WHERE behavior = 'pv' WINDOW own AS (PARTITION BY user_id ORDER BY event_time, seq))
          WHERE next_time - event_time <= 1800 AND next_item_id <> item_id GROUP BY ALL)
    QUALIFY rank <= 5
"""
