"""Reference SQL (DuckDB dialect) stating what the customer jobs and the daily item table return."""

PURCHASE_FUNNEL_SQL = """
    WITH a AS (SELECT DISTINCT ON (seq) * FROM behavior_log WHERE category_id IS NOT NULL),
         paths AS (SELECT DISTINCT v.user_id, v.category_id, b.seq IS NOT NULL AS bought
                   FROM a v JOIN a c ON c.user_id = v.user_id AND c.category_id = v.category_id AND c.behavior = 'cart'
                        AND (c.event_time, c.seq) > (v.event_time, v.seq) AND c.event_time <= v.event_time + 86400
                   LEFT JOIN a b ON b.user_id = v.user_id AND b.category_id = v.category_id AND b.behavior = 'buy'
                        AND (b.event_time, b.seq) > (c.event_time, c.seq) AND b.event_time <= v.event_time + 86400
                   WHERE v.behavior = 'pv'),
         steps AS (SELECT category_id, count(DISTINCT user_id) AS carters, count(DISTINCT user_id) FILTER (WHERE bought) AS buyers
                   FROM paths GROUP BY category_id)
    SELECT category_id, viewers, coalesce(carters, 0) AS carters, coalesce(buyers, 0) AS buyers,
           coalesce(carters, 0)::DOUBLE / viewers AS cart_rate, coalesce(buyers, 0)::DOUBLE / viewers AS buy_rate
    FROM (SELECT category_id, count(DISTINCT user_id) AS viewers FROM a WHERE behavior = 'pv' GROUP BY category_id)
    LEFT JOIN steps USING (category_id)
"""

CUSTOMER_PROFILES_SQL = """
    WITH a AS (SELECT DISTINCT ON (seq) * FROM behavior_log),
         c AS (SELECT DISTINCT ON (seq) *, trim(province, (SELECT string_agg(chr(i::INTEGER), '') FROM range(1, 33) r(i))) AS place FROM ad_clicks),
         l AS (SELECT DISTINCT ON (seq) * FROM login_events),
         seen AS (SELECT user_id, event_time FROM a UNION ALL SELECT user_id, event_time FROM c UNION ALL SELECT user_id, event_time FROM l),
         categories AS (SELECT user_id, category_id FROM a WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
                        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1),
         places AS (SELECT user_id, place FROM c WHERE place IS NOT NULL GROUP BY user_id, place
                    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, place) = 1)
    SELECT user_id, make_timestamp(min(event_time) * 1000000) AS first_seen, make_timestamp(max(event_time) * 1000000) AS last_seen,
           count(DISTINCT floor(event_time / 86400)) AS active_days,
           coalesce(any_value(views), 0) AS views, coalesce(any_value(buys), 0) AS buys, any_value(category_id) AS top_category,
           coalesce(any_value(clicks), 0) AS clicks, any_value(place) AS top_province,
           coalesce(any_value(logins), 0) AS logins, coalesce(any_value(failed_logins), 0) AS failed_logins
    FROM seen
    LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS buys
               FROM a GROUP BY user_id) USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) AS clicks FROM c GROUP BY user_id) USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE event_type = 'success') AS logins, count(*) FILTER (WHERE event_type = 'fail') AS failed_logins
               FROM l GROUP BY user_id) USING (user_id)
    LEFT JOIN categories USING (user_id) LEFT JOIN places USING (user_id)
    GROUP BY user_id
"""

ITEM_DAYS_SQL = """
    SELECT DATE '1970-01-01' + floor(event_time / 86400)::INTEGER AS day, item_id, count(*) AS actions,
           count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
           count(*) FILTER (WHERE behavior = 'fav') AS favs, count(*) FILTER (WHERE behavior = 'buy') AS buys,
           count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS visitors
    FROM (SELECT DISTINCT ON (seq) * FROM behavior_log) GROUP BY ALL
"""
