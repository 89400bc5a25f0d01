"""Reference SQL (DuckDB dialect) stating which lines the ingest jobs accept."""

_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int(expr: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {kind}) END"


def _feed(feed: str, fields: list[tuple[str, str]], trimmed: bool) -> str:
    parts = []
    for i, (name, kind) in enumerate(fields, 1):
        raw = f"p[{i}]"
        if trimmed:
            raw = _TRIM.format(raw)
        if kind == "string":
            parts.append(f"{raw} AS {name}")
        else:
            parts.append(f"{_int(raw, 'INTEGER' if kind == 'int' else 'BIGINT')} AS {name}")
    checks = " AND ".join(f"{name} IS NOT NULL" for name, kind in fields if kind != "string")
    names = ", ".join(name for name, _ in fields if name != "epoch")
    return f"""
    SELECT line_id, {names}, make_timestamp(epoch * 1000000) AS event_time FROM (
      SELECT line_id, line, len(p) AS n, {', '.join(parts)}
      FROM (SELECT line_id, line, string_split(line, ',') AS p FROM feed_lines WHERE feed = '{feed}'))
    WHERE line <> '' AND n >= {len(fields)} AND {checks}
"""


INGEST_BEHAVIOR_SQL = _feed("behavior", [("user_id", "long"), ("item_id", "long"), ("category_id", "int"),
                                         ("behavior", "string"), ("epoch", "long")], True)
INGEST_AD_CLICKS_SQL = _feed("ad_click", [("user_id", "long"), ("ad_id", "long"), ("province", "string"),
                                          ("city", "string"), ("epoch", "long")], True)
INGEST_LOGINS_SQL = _feed("login", [("user_id", "long"), ("ip", "string"), ("event_type", "string"),
                                    ("epoch", "long")], True)
INGEST_ORDERS_SQL = _feed("order", [("order_id", "long"), ("event_type", "string"), ("tx_id", "string"),
                                    ("epoch", "long")], False)
INGEST_RECEIPTS_SQL = _feed("receipt", [("tx_id", "string"), ("pay_channel", "string"), ("epoch", "long")], False)

_ACCESS = f"""
    SELECT line_id, line, n, f1, f2, f6, f7,
           CASE WHEN regexp_full_match(f4, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 AND regexp_full_match(f5, '[+-][0-9]{{4}}')
                 AND substr(f5, 4, 2)::INTEGER < 60
                 AND substr(f5, 2, 2)::INTEGER * 60 + substr(f5, 4, 2)::INTEGER <= 18 * 60
                THEN try_strptime(f4 || f5, '%d/%m/%Y:%H:%M:%S%z')::TIMESTAMP END AS ts
    FROM (SELECT line_id, line, len(p) AS n,
                 {_TRIM.format('p[1]')} AS f1, {_TRIM.format('p[2]')} AS f2, {_TRIM.format('p[4]')} AS f4,
                 {_TRIM.format('p[5]')} AS f5, {_TRIM.format('p[6]')} AS f6, {_TRIM.format('p[7]')} AS f7
          FROM (SELECT line_id, line, string_split(line, ' ') AS p FROM access_log))
"""

INGEST_ACCESS_LOG_SQL = f"""
    SELECT line_id, f1 AS ip, f2 AS user_id, ts, f6 AS method, f7 AS url
    FROM ({_ACCESS}) WHERE line <> '' AND n >= 7 AND ts IS NOT NULL
"""

FEED_VALIDATION_REPORT_SQL = f"""
    WITH accepted AS (
        SELECT 'behavior' AS feed, count(*) AS n FROM ({INGEST_BEHAVIOR_SQL})
        UNION ALL SELECT 'ad_click', count(*) FROM ({INGEST_AD_CLICKS_SQL})
        UNION ALL SELECT 'login', count(*) FROM ({INGEST_LOGINS_SQL})
        UNION ALL SELECT 'order', count(*) FROM ({INGEST_ORDERS_SQL})
        UNION ALL SELECT 'receipt', count(*) FROM ({INGEST_RECEIPTS_SQL}))
    SELECT f.feed, f.lines, coalesce(a.n, 0) AS accepted, f.lines - coalesce(a.n, 0) AS rejected
    FROM (SELECT feed, count(*) AS lines FROM feed_lines GROUP BY feed) f LEFT JOIN accepted a USING (feed)
"""
