"""Raw text files of all feeds into typed tables and one quarantine, as a stream.

One query reads the files of every feed, so its checkpoint alone says which files
are done. A micro-batch writes each table's rows to a folder of their own, named
by the batch. A batch that failed half-way is repeated with the same files and
replaces these folders, so no line is lost or stored twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.feeds import FEEDS, FeedSpec, parse_feed, parse_feed_columns
from eventlens.streaming.sinks import start_outputs


def checked_lines(lines: DataFrame) -> DataFrame:
    """``feed, line, reason, event_time``: why a line is rejected, or the time of what it tells."""
    reason, time = F.lit("unknown feed"), F.lit(None).cast("timestamp")
    for name, spec in FEEDS.items():
        typed, why = parse_feed_columns(F.col("line"), spec)
        epoch = typed[[f.name for f in spec.fields].index(spec.time_field)]
        mine = F.col("feed") == name
        reason, time = F.when(mine, why).otherwise(reason), F.when(mine & why.isNull(), F.timestamp_seconds(epoch)).otherwise(time)
    return lines.select("feed", "line", reason.alias("reason"), time.alias("event_time"))


def typed_rows(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    return parse_feed(lines, spec).accepted


# Folder of each table: the typed rows of a feed, rejected lines with their reason, and the log of all lines read.
OUTPUTS = {name: partial(typed_rows, spec=spec) for name, spec in FEEDS.items()} | {
    "quarantine": lambda lines: checked_lines(lines).where("reason is not null").select("feed", "line", "reason"),
    "lines": lambda lines: checked_lines(lines).select("feed", "line", F.col("reason").isNull().alias("accepted"), "event_time"),
}


def start_feed_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream of ``feed, line`` rows to the tables of :data:`OUTPUTS` below ``out``."""
    return start_outputs(lines, OUTPUTS, out, checkpoint, available_now)
