"""Reference SQL (DuckDB dialect) stating what the hourly traffic jobs return."""

PAGE_VIEWS_SQL = """
    SELECT make_timestamp((floor(event_time / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           count(*) AS pv
    FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
    SELECT make_timestamp((floor(event_time / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           count(DISTINCT user_id) AS uv
    FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_SQL = """
    WITH RECURSIVE users AS (
        SELECT DISTINCT floor(event_time / 3600)::BIGINT AS h, user_id::VARCHAR AS s
        FROM behavior_log WHERE behavior = 'pv'),
    steps(h, s, i, v) AS (
        SELECT h, s, 0, 0::BIGINT FROM users
        UNION ALL
        SELECT h, s, i + 1, (v * 61 + ascii(substr(s, i + 1, 1))) % 536870912
        FROM steps WHERE i < length(s))
    SELECT make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(DISTINCT v) AS uv_bits
    FROM steps WHERE i = length(s) GROUP BY h
"""

UNIQUE_VISITORS_RUNNING_SQL = """
    WITH pv AS (SELECT seq, user_id, event_time, floor(event_time / 3600)::BIGINT AS h
                FROM behavior_log WHERE behavior = 'pv'),
    firsts AS (SELECT h, user_id, min((event_time, seq)) AS f FROM pv GROUP BY h, user_id)
    SELECT p.seq, make_timestamp((p.h + 1) * 3600 * 1000000) AS window_end,
           (SELECT count(*) FROM firsts f WHERE f.h = p.h AND f.f <= (p.event_time, p.seq)) AS uv_so_far
    FROM pv p
"""

TRAFFIC_HOURLY_SUMMARY_SQL = """
    WITH pv AS (SELECT user_id, item_id, floor(event_time / 3600)::BIGINT AS h
                FROM behavior_log WHERE behavior = 'pv'),
    items AS (SELECT h, item_id, count(*) AS n FROM pv GROUP BY h, item_id),
    top AS (SELECT h, arg_min(item_id, (-n, item_id)) AS top_item FROM items GROUP BY h),
    agg AS (SELECT h, count(*) AS pv, count(DISTINCT user_id) AS uv FROM pv GROUP BY h)
    SELECT make_timestamp((agg.h + 1) * 3600 * 1000000) AS window_end, pv, uv,
           pv / uv AS views_per_visitor, top_item
    FROM agg JOIN top USING (h)
"""
