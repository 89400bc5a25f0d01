"""Login-failure alerts over each user's attempts in ``(event_time, seq)`` order.

Pair and run patterns look back a bounded time and use the halo-bucketed
partitions of :mod:`eventlens.operators.sequence`.  The burst rule is
sequential: each window's start depends on where the previous one closed. So
every hour of a user is walked by itself, once for each way in which a window of
the hour before may reach into it, and the walks that fit together are picked
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, seconds_ts
from eventlens.operators.sequence import consecutive_runs
from eventlens.sources.tables import read_logins

FAIL = "fail"
PAIR_SECONDS = 2
SEQUENCE_SECONDS = 5
REPEAT_SECONDS = 10
BURST_SECONDS = 2
ANY = -1  # a walk that comes out alike however far an earlier window reaches


def _is_fail():
    return F.coalesce(F.col("event_type") == FAIL, F.lit(False))


def _alerts(runs: DataFrame, msg: str) -> DataFrame:
    return runs.select("user_id", "first_seq", "last_seq",
                       seconds_ts(F.col("first_t")).alias("first_fail_time"),
                       seconds_ts(F.col("last_t")).alias("last_fail_time"), F.lit(msg).alias("msg"))


def fail_pairs(logins: DataFrame, bound: int = PAIR_SECONDS, bucket: int = 600) -> DataFrame:
    """A fail directly after another fail of the user at most ``bound`` s earlier."""
    runs = consecutive_runs(logins, "user_id", "event_time", "seq", _is_fail(), 2, bound, True, bucket)
    return _alerts(runs, "login fail")


def fail_sequence(logins: DataFrame, bound: int = SEQUENCE_SECONDS, bucket: int = 600) -> DataFrame:
    """Two consecutive fails under ``bound`` s apart; overlapping matches all count."""
    runs = consecutive_runs(logins, "user_id", "event_time", "seq", _is_fail(), 2, bound, False, bucket)
    return _alerts(runs, "login fail!")


def fail_repeat(logins: DataFrame, n: int = 2, bound: int = REPEAT_SECONDS, bucket: int = 600) -> DataFrame:
    """``n`` consecutive fails spanning under ``bound`` s; overlapping runs all count."""
    runs = consecutive_runs(logins, "user_id", "event_time", "seq", _is_fail(), n, bound, False, bucket)
    alerts = _alerts(runs, "login fail!")
    return alerts.select("user_id", "first_seq", "last_seq", "first_fail_time", "last_fail_time",
                         F.lit(n).alias("fails"), "msg")


def _walk(seconds: list[tuple], end: int, window: int, covered: int) -> tuple[int, list[tuple]]:
    """The windows with two or more fails that start before ``end``, and how many seconds after it the last one covers.

    An earlier window takes the fails up to the second ``covered``, unless a non-fail discards it.
    """
    closed, first, last, fails, reach = [], 0, 0, 0, None
    for t, n, reset in seconds:
        if t >= end and reach is None:
            reach = first + window - end + 1 if fails else 0
        if fails and t > first + window:
            if fails >= 2:
                closed.append((first, last, fails))
            fails = 0
        if reset:
            fails, covered = 0, t - 1
        if t >= end and not fails:
            break
        if n and t > covered:
            first = first if fails else t
            last, fails = t, fails + n
    if reach is None:
        reach = first + window - end + 1 if fails else 0
    if fails >= 2:
        closed.append((first, last, fails))
    return max(0, reach), closed


def _walk_buckets(window: int, bucket: int):
    """Walks each user's bucket of sorted seconds, for every number of seconds an earlier window may cover.

    It keeps the seconds of one bucket at a time.
    """
    def walks(key: tuple, seconds: list[tuple]) -> Iterator[tuple]:
        start = key[1] * bucket
        found = [_walk(seconds, start + bucket, window, start - 1 + covered)
                 for covered in range(window + 1 if seconds[0][0] < start + window else 1)]
        if all(f == found[0] for f in found):
            found = found[:1] if found[0] != (0, []) else []
        for covered, (reach, closed) in enumerate(found):
            yield *key, covered if len(found) > 1 else ANY, reach, closed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seconds = None, []
        for batch in batches:
            out, kind = [], batch.schema.field(0).type
            for user, own, *second in zip(*(c.to_pylist() for c in batch.columns)):
                if seconds and (user, own) != key:
                    out += walks(key, seconds)
                    seconds = []
                key = user, own
                seconds.append(second)
            yield _walks_table(out, kind)
        if seconds:
            yield _walks_table(list(walks(key, seconds)), kind)

    return run


def _walks_table(rows: list[tuple], user_type: pa.DataType) -> pa.RecordBatch:
    alerts = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("fails", pa.int64())]))
    columns = {"user_id": user_type, "_bucket": pa.int64(), "covered": pa.int32(), "reach": pa.int32(), "alerts": alerts}
    values = list(zip(*rows)) or [()] * len(columns)
    as_structs = [[dict(zip(("first", "last", "fails"), a)) for a in closed] for closed in values[-1]]
    return pa.record_batch([pa.array(v, t) for v, t in zip([*values[:-1], as_structs], columns.values())], names=list(columns))


def _fitting_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted walks, those that start where the walk of the user's bucket before left off."""
    bucket, reach = (None, None), 0
    before, left = bucket, 0
    for batch in batches:
        fits = []
        for user, own, covered, after in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if (user, own) != bucket:
                before, left, bucket = bucket, reach, (user, own)
            enters = left if before == (user, own - 1) else 0
            fits.append(covered in (ANY, enters))
            reach = after if fits[-1] else reach
        yield batch.filter(pa.array(fits, pa.bool_()))


def fail_bursts(logins: DataFrame, window: int = BURST_SECONDS, bucket: int = 3600) -> DataFrame:
    """Alerts when fails within ``window`` s of a first fail reach two, unless a non-fail intervenes.

    A fail opens a window at its time ``t0`` if none is open; later fails up
    to ``t0 + window`` join it; a non-fail in that time discards it; the
    first event after ``t0 + window`` closes it, alerting at two or more fails.

    All that a second of a user's attempts does to the windows is told by two values:
    whether it holds a non-fail, and how many fails follow the last one. Attempts are
    reduced to these first, and seconds that can't affect an alert are dropped. Each
    ``bucket`` of a user's seconds is then walked in a task of its own, together with
    the ``window`` seconds after it; only one row for each busy bucket, with its alerts,
    is put in order per user. Attempts without a time are ignored.
    """
    if bucket <= window:
        raise ValueError("bucket must be longer than window")
    second = Window.partitionBy("user_id", "event_time")
    events = logins.where(F.col("event_time").isNotNull()).select("user_id", "event_time", "seq", _is_fail().alias("_fail"))
    marked = events.withColumn("_other", F.max(F.when(~F.col("_fail"), F.col("seq"))).over(second))
    follows = F.col("_fail") & (F.col("_other").isNull() | (F.col("seq") > F.col("_other")))
    seconds = marked.groupBy("user_id", "event_time").agg(
        F.count_if(follows).alias("_n"), F.max("_other").isNotNull().alias("_reset"))
    t = F.col("event_time")
    dealt = seconds.withColumn("_bucket", F.explode(F.sequence(floor_div(t - window, bucket), floor_div(t, bucket))))
    history = Window.partitionBy("user_id", "_bucket").orderBy("event_time")
    after = F.coalesce(F.lag("event_time").over(history) >= t - window, t < F.col("_bucket") * bucket + window)
    before = F.coalesce(F.lead("event_time").over(history) <= t + window, F.lit(False))
    told = (dealt.withColumn("_after", after).withColumn("_before", before)
            .where((F.col("_n") > 1) | F.col("_after") | ((F.col("_n") > 0) & F.col("_before")))
            .sortWithinPartitions("user_id", "_bucket", "event_time").select("user_id", "_bucket", "event_time", "_n", "_reset"))
    walked = (f"user_id {logins.schema['user_id'].dataType.simpleString()}, _bucket bigint, covered int, reach int, "
              "alerts array<struct<first: bigint, last: bigint, fails: bigint>>")
    walks = told.mapInArrow(_walk_buckets(window, bucket), walked)
    closed = (walks.repartition("user_id").sortWithinPartitions("user_id", "_bucket", "covered")
              .mapInArrow(_fitting_walks, walked).select("user_id", F.inline("alerts")))
    return closed.select("user_id", seconds_ts(F.col("first")).alias("first_fail_time"),
                         seconds_ts(F.col("last")).alias("last_fail_time"), F.col("fails").cast("int").alias("fails"),
                         F.format_string(f"login fail in {window} seconds for %d times.", "fails").alias("msg"))


def fails_by_source(logins: DataFrame, hour: int = 3600) -> DataFrame:
    """Failed logins per client address and hour, with the number of accounts they targeted.

    A redelivered attempt (a repeated ``seq``) counts once.  The first aggregation keys on
    address, hour and account, so one address attacking many accounts spreads over many
    tasks; the second sums the per-account counts, combined map-side before its shuffle.
    Attempts with no address form their own group.
    """
    # A plain equality (nulls drop out) so the filter reaches the Parquet scan.
    fails = logins.where(F.col("event_type") == FAIL).withColumn("_h", floor_div(F.col("event_time"), hour))
    per_account = fails.groupBy("ip", "_h", "user_id").agg(F.count_distinct("seq").alias("_n"))
    per_source = per_account.groupBy("ip", "_h").agg(F.sum("_n").alias("fails"),
                                                     F.count(F.lit(1)).alias("accounts"))
    return per_source.select("ip", seconds_ts(F.col("_h") * hour).alias("window_start"),
                             seconds_ts((F.col("_h") + 1) * hour).alias("window_end"), "fails", "accounts")


def login_fail_by_ip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fails_by_source(read_logins(spark, data_dir))


def login_fail_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_bursts(read_logins(spark, data_dir))


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_pairs(read_logins(spark, data_dir))


def login_fail_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_sequence(read_logins(spark, data_dir))


def login_fail_repeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_repeat(read_logins(spark, data_dir))
