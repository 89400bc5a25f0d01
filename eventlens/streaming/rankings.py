"""A live top-N item ranking per window as rows to retract and add.

Views are counted per item and pane, and these counts are kept while a window that
they belong to is open. A batch ranks the open windows that its views fall into and
compares them with the present rankings, a stored table, of which it reads and
writes only the days of its windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import SECONDS_PER_DAY, floor_div
from eventlens.operators.ranking import top_n
from eventlens.streaming.carried import Step, pane_schema, start_carried, window_counts, with_panes
from eventlens.streaming.result_table import ResultTable
from eventlens.streaming.sinks import write_batch

RANK_COLUMNS = ["window_end", "row_num", "item_id", "cnt"]


def item_rankings_table(spark: SparkSession, out: str) -> ResultTable:
    """The present top items of every window, as :func:`start_changelog` keeps them."""
    return ResultTable(spark, f"{out}/rankings", "window_end timestamp, row_num long, item_id long, cnt long", ["window_end"],
                       floor_div(F.unix_seconds("window_end"), SECONDS_PER_DAY))


def start_changelog(spark: SparkSession, behavior: DataFrame, out: str, checkpoint: str, n: int = 5,
                    delay: int = 7 * 3600, size: int = 3600, slide: int = 300, available_now: bool = True) -> StreamingQuery:
    """Start the item-ranking changelog query over a behaviour stream."""
    table = item_rankings_table(spark, out)

    def step(s: Step) -> dict[str, DataFrame]:
        panes, ends = s.rows.drop("event_time"), size // slide
        low, high = s.rows.where("event_time is not null").agg(F.min("pane"), F.max("pane")).first()
        if low is not None:
            counts = window_counts(panes, ["item_id"], size, slide, low + 1, high + ends)
            new = top_n(counts, ["window_end_index"], [F.col("cnt").desc(), F.col("item_id")], n, "row_num")
            new = s.keep(new.select(F.timestamp_seconds(F.col("window_end_index") * slide).alias("window_end"), F.col("row_num").cast("long").alias("row_num"),
                                    "item_id", "cnt"))
            days = {r[0] for r in new.select(table.part).distinct().collect()}
            old = table.read(days.__contains__, s.batch_id).join(new.select("window_end").distinct(), "window_end", "left_semi").select(*RANK_COLUMNS)
            retract = old.exceptAll(new).withColumn("is_add", F.lit(False))
            add = new.exceptAll(old).withColumn("is_add", F.lit(True))
            write_batch(retract.unionByName(add), f"{out}/changes", s.batch_id)
            table.revise(new, s.batch_id)
        return {"panes": panes.where(F.col("pane") + ends > s.now // slide)}

    return start_carried(behavior.where(F.col("behavior") == "pv").select("item_id", "event_time"), "event_time", delay,
                         {"panes": pane_schema({"item_id": "long"})}, with_panes(["item_id"], "event_time", slide), step, checkpoint, available_now)


def changelog_rows(spark: SparkSession, out: str) -> DataFrame:
    """All add and retract rows: ``batch_id, is_add, window_end, row_num, item_id, cnt``."""
    return spark.read.parquet(f"{out}/changes").select("batch_id", "is_add", *RANK_COLUMNS)


def apply_changelog(changes: DataFrame) -> DataFrame:
    """The ranking a consumer holds after applying every add and retract row."""
    signed = changes.withColumn("_w", F.when(F.col("is_add"), 1).otherwise(-1))
    net = signed.groupBy(*RANK_COLUMNS).agg(F.sum("_w").alias("_net"))
    return net.where("_net > 0").select("item_id", "window_end", "cnt", "row_num")
