"""Reference SQL (DuckDB dialect) stating what the web-log jobs return.

Marks are computed with a plain window over arrival order; each request is
expanded into its 120 windows explicitly.
"""

from eventlens.plans.ingest_sql import INGEST_ACCESS_LOG_SQL

_REQ = f"SELECT *, epoch(ts)::BIGINT AS t FROM ({INGEST_ACCESS_LOG_SQL})"

_MARKED = f"""
    SELECT *, max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
    FROM ({_REQ})
"""

URL_VIEW_COUNTS_SQL = f"""
    SELECT url, make_timestamp(e * 5 * 1000000) AS window_end, count(*) AS cnt
    FROM (SELECT url, floor(t / 5)::BIGINT + k AS e FROM ({_REQ}) CROSS JOIN range(1, 121) r(k))
    GROUP BY url, e
"""

_PER_WINDOW = f"""
    SELECT url, e, wm IS NULL OR wm < e * 5 AS on_time, wm IS NULL OR wm < e * 5 + 60 AS counted
    FROM (SELECT url, wm, floor(t / 5)::BIGINT + k AS e FROM ({_MARKED}) CROSS JOIN range(1, 121) r(k))
"""

URL_COUNTS_WITH_LATENESS_SQL = f"""
    SELECT url, make_timestamp(e * 5 * 1000000) AS window_end,
           count(*) FILTER (WHERE on_time) AS cnt_on_time, count(*) FILTER (WHERE counted) AS cnt_final
    FROM ({_PER_WINDOW}) GROUP BY url, e HAVING count(*) FILTER (WHERE counted) >= 1
"""

HOT_URLS_SQL = f"""
    SELECT window_end, rank::INTEGER AS rank, url, cnt FROM (
      SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
      FROM (SELECT url, window_end, cnt_final AS cnt FROM ({URL_COUNTS_WITH_LATENESS_SQL})))
    WHERE rank <= 5
"""

URL_LEADERBOARD_REPORT_SQL = f"""
    SELECT window_end,
           'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
           string_agg('NO' || rank || ':' || ' URL=' || url || ' count=' || cnt, chr(10) ORDER BY rank)
           || chr(10) || repeat('=', 29) AS report
    FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""

LATE_EVENTS_SQL = f"""
    SELECT line_id, url, ts, make_timestamp(wm * 1000000) AS wm
    FROM ({_MARKED}) WHERE wm >= floor(t / 5)::BIGINT * 5 + 600 + 60
"""

URL_METHOD_MIX_SQL = f"""
    SELECT url, make_timestamp((floor(t / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           method, count(*) AS requests
    FROM ({_REQ}) GROUP BY url, floor(t / 3600), method
"""

URL_UNIQUE_VISITORS_SQL = f"""
    SELECT url, make_timestamp((floor(t / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           count(*) AS requests, count(DISTINCT ip) AS visitors
    FROM ({_REQ}) GROUP BY url, floor(t / 3600)
"""
