"""Reference SQL (DuckDB dialect) stating what the attribution job returns."""

AD_PURCHASE_ATTRIBUTION_SQL = """
    WITH clicks AS (SELECT * FROM ad_clicks
                    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, floor(event_time / 86400) ORDER BY event_time, seq) <= 100),
         buys AS (SELECT DISTINCT seq, user_id, event_time FROM behavior_log WHERE behavior = 'buy'),
         credited AS (SELECT b.seq, b.user_id, arg_max(c.ad_id, (c.event_time, c.seq)) AS ad_id
                      FROM buys b JOIN clicks c ON b.user_id = c.user_id AND c.event_time BETWEEN b.event_time - 86400 AND b.event_time
                      GROUP BY b.seq, b.user_id)
    SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers, coalesce(purchases, 0)::DOUBLE / clicks AS conversion
    FROM (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id)
    LEFT JOIN (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id) USING (ad_id)
"""
