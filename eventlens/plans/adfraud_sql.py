"""Reference SQL (DuckDB dialect) stating what the ad-fraud jobs return."""

_POSITIONS = """
    SELECT *, DATE '1970-01-01' + floor(event_time / 86400)::INTEGER AS day,
           row_number() OVER (PARTITION BY user_id, ad_id, floor(event_time / 86400)
                              ORDER BY event_time, seq) AS pos
    FROM ad_clicks
"""

AD_CLICK_CAP_SQL = f"""
    SELECT seq, user_id, ad_id, province, city, event_time FROM ({_POSITIONS}) WHERE pos <= 100
"""

AD_BLACKLIST_SQL = f"""
    SELECT user_id, ad_id, day, make_timestamp(event_time * 1000000) AS warn_time,
           'Click over 100 times today.' AS msg
    FROM ({_POSITIONS}) WHERE pos = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
    SELECT make_timestamp(e * 5 * 1000000) AS window_end, province, count(*) AS cnt
    FROM (SELECT regexp_replace(province, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS province,
                 floor(event_time / 5)::BIGINT + k AS e
          FROM ({_POSITIONS}) CROSS JOIN range(1, 721) t(k) WHERE pos <= 100)
    GROUP BY e, province
"""

AD_CLICKS_BY_CITY_SQL = f"""
    SELECT make_timestamp(e * 5 * 1000000) AS window_end, province, city, count(*) AS cnt
    FROM (SELECT regexp_replace(province, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS province,
                 regexp_replace(city, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS city,
                 floor(event_time / 5)::BIGINT + k AS e
          FROM ({_POSITIONS}) CROSS JOIN range(1, 721) t(k) WHERE pos <= 100)
    GROUP BY e, province, city
"""

AD_DAILY_FRAUD_SUMMARY_SQL = """
    SELECT day, sum(n)::BIGINT AS clicks, sum(least(n, 100))::BIGINT AS kept_clicks,
           sum(greatest(n - 100, 0))::BIGINT AS dropped_clicks,
           count(*) FILTER (WHERE n > 100) AS capped_pairs,
           count(DISTINCT user_id) FILTER (WHERE n > 100) AS capped_users
    FROM (SELECT user_id, ad_id, DATE '1970-01-01' + floor(event_time / 86400)::INTEGER AS day,
                 count(*) AS n FROM ad_clicks GROUP BY ALL)
    GROUP BY day
"""
