"""Reference SQL (DuckDB dialect) stating what the marketing jobs return."""

_WINDOWS = """
    SELECT channel, behavior, floor(event_ms / 10000)::BIGINT + k AS e
    FROM marketing_events CROSS JOIN range(1, 361) t(k)
    WHERE behavior <> 'UNINSTALL'
"""

MARKETING_TOTAL_SQL = f"""
    SELECT make_timestamp((e - 360) * 10000 * 1000) AS window_start,
           make_timestamp(e * 10000 * 1000) AS window_end,
           'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt
    FROM ({_WINDOWS}) GROUP BY e
"""

MARKETING_BY_CHANNEL_SQL = f"""
    SELECT make_timestamp((e - 360) * 10000 * 1000) AS window_start,
           make_timestamp(e * 10000 * 1000) AS window_end,
           channel, behavior, count(*) AS cnt
    FROM ({_WINDOWS}) GROUP BY e, channel, behavior
"""

MARKETING_CHANNEL_SHARE_SQL = """
    SELECT make_timestamp((h + 1) * 3600 * 1000000) AS window_end, channel, events, installs,
           events / sum(events) OVER (PARTITION BY h) AS share
    FROM (SELECT floor(event_ms / 3600000)::BIGINT AS h, channel, count(*) AS events,
                 count(*) FILTER (WHERE behavior = 'INSTALL') AS installs
          FROM marketing_events WHERE behavior <> 'UNINSTALL' GROUP BY h, channel)
"""
