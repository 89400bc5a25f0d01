"""Reference SQL (DuckDB dialect) stating what the trending jobs return.

Each statement reads the event tables as views named after them and expands
every row into each of its windows explicitly, the simplest correct form.
Tests compare the Spark jobs against these on small data.
"""

_ITEM_WINDOWS = """
    SELECT item_id, category_id, floor(event_time / 300)::BIGINT + k AS e
    FROM behavior_log CROSS JOIN range(1, 13) t(k)
    WHERE behavior = 'pv'
"""

ITEM_VIEW_COUNTS_SQL = f"""
    SELECT item_id, make_timestamp(e * 300 * 1000000) AS window_end, count(*) AS cnt
    FROM ({_ITEM_WINDOWS}) GROUP BY item_id, e
"""

TOP3_ITEMS_SQL = f"""
    SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
      SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
      FROM ({ITEM_VIEW_COUNTS_SQL}))
    WHERE rank <= 3
"""

TOP5_ITEMS_SQL = f"""
    SELECT item_id, window_end, cnt, row_num::BIGINT AS row_num FROM (
      SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
      FROM ({ITEM_VIEW_COUNTS_SQL}))
    WHERE row_num <= 5
"""

ITEMS_REPORT_SQL = f"""
    SELECT window_end,
           'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
           string_agg('NO:' || rank || ':' || ' item=' || item_id || ' count=' || cnt, chr(10) ORDER BY rank)
           || chr(10) || repeat('=', 30) AS report
    FROM ({TOP3_ITEMS_SQL}) GROUP BY window_end
"""

MEAN_EVENT_TIME_SQL = """
    SELECT item_id, make_timestamp(e * 300 * 1000000) AS window_end, count(*) AS cnt,
           trunc(sum(event_time) / count(*))::DOUBLE AS mean_trunc,
           (sum(event_time)::DOUBLE / count(*)) AS mean_exact
    FROM (SELECT item_id, event_time, floor(event_time / 300)::BIGINT + k AS e
          FROM behavior_log CROSS JOIN range(1, 13) t(k) WHERE behavior = 'pv')
    GROUP BY item_id, e
"""

TOP3_CATEGORIES_SQL = f"""
    SELECT window_end, rank::INTEGER AS rank, category_id, cnt FROM (
      SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rank
      FROM (SELECT category_id, make_timestamp(e * 300 * 1000000) AS window_end, count(*) AS cnt
            FROM ({_ITEM_WINDOWS}) WHERE category_id IS NOT NULL GROUP BY category_id, e))
    WHERE rank <= 3
"""
