"""Trending items: page views per item in sliding windows and per-window top-N.

Counting uses :func:`eventlens.operators.windows.sliding_sums`, so a row is
never copied into each of its overlapping windows; ranking uses a
``row_number`` group limit per window.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_ts, utc_text
from eventlens.operators.ranking import leaderboard_text, top_n
from eventlens.operators.sketches import misra_gries_heavy_hitters
from eventlens.operators.windows import sliding_sums
from eventlens.sources.tables import read_behavior

HOUR = 3600
FIVE_MINUTES = 300
_view_ids = itertools.count()


def page_view_rows(behavior: DataFrame) -> DataFrame:
    """Behaviour rows that are page views (``behavior`` exactly ``pv``)."""
    return behavior.where(F.col("behavior") == "pv")


def item_view_counts(behavior: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Page views per item and sliding window: ``item_id, window_end, cnt``."""
    counts = sliding_sums(page_view_rows(behavior), ["item_id"], F.col("event_time"), size, slide)
    return counts.select("item_id", seconds_ts(F.col("window_end_index") * slide).alias("window_end"), "cnt")


def top_items(behavior: DataFrame, n: int = 3, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Top ``n`` items per window by views, ties by smaller ``item_id``."""
    counts = item_view_counts(behavior, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def items_report(ranked: DataFrame, time_label: str = "time: ", rank_label: str = "NO:",
                 item_label: str = " item=", count_label: str = " count=",
                 rule: str = "=" * 30) -> DataFrame:
    """One printable leaderboard per window of a ``top_items`` ranking."""
    header = F.concat(F.lit(time_label), utc_text(F.unix_seconds(F.col("window_end"))))
    line = F.concat(F.lit(rank_label), F.col("rank").cast("string"), F.lit(":"),
                    F.lit(item_label), F.col("item_id").cast("string"),
                    F.lit(count_label), F.col("cnt").cast("string"))
    return leaderboard_text(ranked, "window_end", "rank", header, line, rule)


def write_hot_items(behavior: DataFrame, out_dir: str, n: int = 3) -> None:
    """Write the ranking table and one text report per window under ``out_dir``."""
    ranked = top_items(behavior, n)
    ranked.write.mode("overwrite").parquet(f"{out_dir}/ranking")
    items_report(ranked).write.mode("overwrite").parquet(f"{out_dir}/report")


def top_items_sql(spark: SparkSession, behavior: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` items per sliding hour, as one SQL statement with ``ROW_NUMBER``.

    Views are first counted per item and 5-minute pane.  Pane counts are dealt out
    by item and then expanded into the twelve windows that end after the pane, so
    the many more expanded rows are summed where they arise and never shuffled.
    """
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # each holds twelve times the groups it reads
    view = f"behavior_rows_{next(_view_ids)}"
    behavior.select("item_id", "behavior", "event_time").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT item_id, window_end, cnt, row_num FROM (
          SELECT item_id, window_end, cnt,
                 ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
          FROM (SELECT item_id, timestamp_seconds(window_end_index * 300) AS window_end, sum(views) AS cnt
                FROM (SELECT /*+ REPARTITION({tasks}, item_id) */ * FROM (
                        SELECT item_id, floor(event_time / 300) AS pane, count(*) AS views
                        FROM {view}
                        WHERE behavior = 'pv'
                        GROUP BY item_id, floor(event_time / 300)))
                LATERAL VIEW explode(sequence(pane + 1, pane + 12)) AS window_end_index
                GROUP BY item_id, window_end_index))
        WHERE row_num <= {int(n)}
    """).select("item_id", "window_end", F.col("cnt").cast("long").alias("cnt"),
                F.col("row_num").cast("long").alias("row_num"))


def top_items_from_view(spark: SparkSession, behavior: DataFrame, n: int = 5,
                        view: str | None = None) -> DataFrame:
    """Top ``n`` items: counts registered as a named view, then ranked in SQL."""
    view = view or f"item_window_counts_{next(_view_ids)}"
    item_view_counts(behavior).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT item_id, window_end, cnt, row_num FROM (
          SELECT item_id, window_end, cnt,
                 ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
          FROM {view})
        WHERE row_num <= {int(n)}
    """).select("item_id", "window_end", "cnt", F.col("row_num").cast("long").alias("row_num"))


def trunc_div(num, den):
    """Integer quotient rounded toward zero, for long columns."""
    q = (F.abs(num) - F.pmod(F.abs(num), den)) / den
    return F.signum(num) * q


def mean_event_time(behavior: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Per item and window: views, the truncated integer mean time and the exact mean."""
    sums = sliding_sums(page_view_rows(behavior), ["item_id"], F.col("event_time"), size, slide,
                        measures={"cnt": F.lit(1).cast("long"), "total": F.col("event_time").cast("long")})
    return sums.select(
        "item_id", seconds_ts(F.col("window_end_index") * slide).alias("window_end"), "cnt",
        trunc_div(F.col("total"), F.col("cnt")).cast("double").alias("mean_trunc"),
        (F.col("total").cast("double") / F.col("cnt")).alias("mean_exact"))


def top_categories(behavior: DataFrame, n: int = 3, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Top ``n`` categories per sliding window by page views."""
    rows = page_view_rows(behavior).where(F.col("category_id").isNotNull())
    counts = sliding_sums(rows, ["category_id"], F.col("event_time"), size, slide)
    counts = counts.select("category_id", seconds_ts(F.col("window_end_index") * slide).alias("window_end"), "cnt")
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("category_id")], n)
    return ranked.select("window_end", "rank", "category_id", "cnt")


def daily_heavy_hitters(behavior: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Items with at least ``phi`` of a UTC day's page views, estimated in bounded memory.

    Per task and day a Misra-Gries summary of ``ceil(1/eps)`` counters is
    kept; summaries are merged by summing per item.  Every estimate is at
    most the true count and at least the true count minus ``eps`` of the
    day's views, so reporting estimates of at least ``(phi - eps)`` of the
    day finds every item of share ``phi`` and none below ``phi - eps``.
    """
    rows = page_view_rows(behavior).select(
        F.date_from_unix_date(F.floor(F.col("event_time") / 86400).cast("int")).alias("day"), "item_id")
    return misra_gries_heavy_hitters(rows, "day", "item_id", phi, eps)


# Path-level jobs: read the behaviour table under ``data_dir`` and run one job.

def item_view_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_view_counts(read_behavior(spark, data_dir))


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items(read_behavior(spark, data_dir), n=3)


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_sql(spark, read_behavior(spark, data_dir), n=5)


def hot_items_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_from_view(spark, read_behavior(spark, data_dir), n=5)


def leaderboard_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_report(top_items(read_behavior(spark, data_dir), n=3))


def mean_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_event_time(read_behavior(spark, data_dir))


def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories(read_behavior(spark, data_dir), n=3)


def heavy_hitter_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_heavy_hitters(read_behavior(spark, data_dir))
