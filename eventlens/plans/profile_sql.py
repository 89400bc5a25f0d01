"""Reference SQL (DuckDB dialect) stating what the disorder profile returns."""


def _one(table: str, ms: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows,
           count(*) FILTER (WHERE ms < before) AS behind_rows,
           coalesce(max(before - ms) FILTER (WHERE ms < before), 0)::BIGINT AS max_lag_ms
    FROM (SELECT ms, max(ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM (SELECT seq, {ms} AS ms FROM {table}))
"""


ARRIVAL_LAG_PROFILE_SQL = " UNION ALL ".join(
    _one(t, "event_ms" if t == "marketing_events" else "event_time * 1000")
    for t in ["behavior_log", "ad_clicks", "marketing_events", "login_events", "order_events", "pay_receipts"])
