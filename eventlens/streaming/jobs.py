"""Structured Streaming versions of the jobs.

Every function takes streaming DataFrames with the event tables' columns and
returns a streaming DataFrame to append to a sink, or starts a query whose
``foreachBatch`` handler writes idempotent per-batch folders.  Windows are
emitted once, after the watermark passes their end; with a watermark delay
at least the input's disorder the final output equals the batch job's.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import trim_control
from eventlens.functions.time import SECONDS_PER_DAY, floor_div
from eventlens.operators.ranking import top_n
from eventlens.operators.sequence import with_halo
from eventlens.plans import orders as batch_orders
from eventlens.plans.logins import fail_bursts
from eventlens.streaming.carried import Step, start_carried, start_window_counts
from eventlens.streaming.result_table import ResultTable
from eventlens.streaming.sinks import start_append, write_batch, write_once

DEFAULT_DELAY = "7 hours"


def _seconds(df: DataFrame, col: str = "event_time", delay: str = DEFAULT_DELAY) -> DataFrame:
    return df.withColumn("ts", F.timestamp_seconds(F.col(col))).withWatermark("ts", delay)


# Windowed counts -----------------------------------------------------------

def page_views_stream(behavior: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Page views per hour, each hour appended once the watermark passes its end."""
    pv = _seconds(behavior.where(F.col("behavior") == "pv"), delay=delay)
    return pv.groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("pv")) \
        .select(F.col("window.end").alias("window_end"), "pv")


def unique_visitors_stream(behavior: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Exact distinct users per hour as two chained aggregations in append mode."""
    pv = _seconds(behavior.where(F.col("behavior") == "pv"), delay=delay)
    users = pv.groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    hours = users.groupBy(F.window(F.window_time("w"), "1 hour")).agg(F.count(F.lit(1)).alias("uv"))
    return hours.select(F.col("window.end").alias("window_end"), "uv")


def start_marketing(events: DataFrame, by_channel: bool, out: str, checkpoint: str, delay: int = 7 * 3600,
                    size: int = 3_600_000, slide: int = 10_000, available_now: bool = True) -> StreamingQuery:
    """Write non-uninstall promotion events per sliding window (and channel, behaviour) to ``out`` as windows close."""
    labels = ([F.col("channel"), F.col("behavior")] if by_channel
              else [F.lit("app marketing").alias("channel"), F.lit("total").alias("behavior")])
    end = F.col("window_end_index") * slide

    def closed(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.select(F.timestamp_millis(end - size).alias("window_start"), F.timestamp_millis(end).alias("window_end"),
                                  *labels, "cnt"), out, batch_id)

    return start_window_counts(events.where(F.col("behavior") != "UNINSTALL"), {"channel": "string", "behavior": "string"} if by_channel else {},
                               "event_ms", size, slide, delay, closed, checkpoint, units_per_second=1000, available_now=available_now)


def hot_items_stream(behavior: DataFrame, out: str, checkpoint: str, n: int = 3, delay: int = 7 * 3600,
                     size: int = 3600, slide: int = 300, available_now: bool = True) -> StreamingQuery:
    """Rank each window's items in the micro-batch that closes it; each batch writes its own folder."""
    def closed(counts: DataFrame, batch_id: int) -> None:
        ranked = top_n(counts, ["window_end_index"], [F.col("cnt").desc(), F.col("item_id")], n)
        write_batch(ranked.select(F.timestamp_seconds(F.col("window_end_index") * slide).alias("window_end"), "rank", "item_id", "cnt"), out, batch_id)

    return start_window_counts(behavior.where(F.col("behavior") == "pv"), {"item_id": "long"}, "event_time", size, slide, delay,
                               closed, checkpoint, available_now=available_now)


# Detectors ------------------------------------------------------------------

_ATTEMPTS = "user_id long, seq long, event_type string, event_time long"


def _with_attempts(left: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    return left["attempts"].unionByName(rows)


def login_pairs_stream(logins: DataFrame, bound: int, inclusive: bool, msg: str,
                       delay: str = "5 seconds", bucket: int = 60) -> DataFrame:
    """Alerts on consecutive fails of a user within ``bound`` seconds.

    A user's attempts are gathered per ``bucket`` seconds and compared in order once the
    watermark passes the bucket, so a busy user spreads over tasks. Attempts near the end
    of a bucket are also in the next one, to be looked back at.
    """
    rows = with_halo(logins.select("user_id", "seq", "event_type", "event_time"), "event_time", bound, bucket)
    attempt = F.struct(F.col("event_time").alias("t"), "seq", F.coalesce(F.col("event_type") == "fail", F.lit(False)).alias("fail"),
                       F.col("_own").alias("own"))
    # a copy counts from the start of the bucket it was copied to, up to ``bound`` seconds after the attempt
    rows = rows.select("user_id", attempt.alias("attempt"), F.timestamp_seconds(F.greatest("event_time", F.col("_bucket") * bucket)).alias("at"))
    gathered = (rows.withWatermark("at", f"{delay} {bound} seconds").groupBy(F.window("at", f"{bucket} seconds"), "user_id")
                .agg(F.sort_array(F.collect_list("attempt")).alias("a")))
    pairs = F.expr(f"""filter(transform(slice(a, 2, size(a) - 1), (x, i) -> struct(a[i] as p, x as q)),
        s -> s.q.own and s.q.fail and s.p.fail and s.q.t - s.p.t {'<=' if inclusive else '<'} {int(bound)})""")
    return gathered.select("user_id", F.inline(pairs)).select(
        "user_id", F.col("p.seq").alias("first_seq"), F.col("q.seq").alias("last_seq"), F.timestamp_seconds("p.t").alias("first_fail_time"),
        F.timestamp_seconds("q.t").alias("last_fail_time"), F.lit(msg).alias("msg"))


def start_login_pairs(logins: DataFrame, find: Callable[[DataFrame], DataFrame], bound: int, out: str, checkpoint: str, delay: int = 5,
                      available_now: bool = True) -> StreamingQuery:
    """Write the alerts of ``find`` on pairs of attempts up to ``bound`` s apart to ``out``, once the watermark is beyond the later one.

    Unlike :func:`login_pairs_stream` it keeps no state per user: each batch searches its
    attempts as a table, together with those from ``bound`` seconds before the watermark on.
    """
    def step(s: Step) -> dict[str, DataFrame]:
        last = F.unix_seconds("last_fail_time")
        write_batch(find(s.rows).where((last < s.now) & (F.lit(True) if s.before is None else last >= s.before)), out, s.batch_id)
        return {"attempts": s.rows.where(F.col("event_time") >= s.now - bound)}

    return start_carried(logins.select("user_id", "seq", "event_type", "event_time"), "event_time", delay, {"attempts": _ATTEMPTS},
                         _with_attempts, step, checkpoint, available_now)


def start_login_bursts(logins: DataFrame, out: str, checkpoint: str, window: int = 2, delay: int = 5,
                       available_now: bool = True) -> StreamingQuery:
    """Write burst alerts to ``out``: fails within ``window`` s of a first fail, once the watermark is beyond them.

    Attempts that the next batch still needs are those of the last ``window`` seconds
    before the watermark and all later ones, without those that a closed alert covers:
    what is open at the watermark began no earlier.
    """
    def step(s: Step) -> dict[str, DataFrame]:
        rows = s.rows
        alerts = s.keep(fail_bursts(rows, window).where(F.unix_seconds("first_fail_time") + window < s.now))
        write_batch(alerts, out, s.batch_id)
        t, first = F.col("event_time"), F.unix_seconds("first_fail_time")
        covers = alerts.where(first + 2 * window >= s.now).select(F.col("user_id").alias("_user"), first.alias("_first"))
        recent = rows.where((t >= s.now - window) & (t < s.now)).join(
            covers, F.col("user_id").eqNullSafe(F.col("_user")) & t.between(F.col("_first"), F.col("_first") + window), "left_anti")
        return {"attempts": recent.unionByName(rows.where(t >= s.now))}

    return start_carried(logins.select("user_id", "seq", "event_type", "event_time"), "event_time", delay,
                         {"attempts": _ATTEMPTS}, _with_attempts, step, checkpoint, available_now)


def order_status_table(spark: SparkSession, out: str) -> ResultTable:
    """The present status of every order, in parts of a million order ids, as :func:`start_order_status` keeps it."""
    return ResultTable(spark, f"{out}/status", "order_id long, status string, create_time timestamp, pay_time timestamp",
                       ["order_id"], floor_div(F.col("order_id"), 1_000_000))


def _time_of(kind: str) -> Column:
    return F.when(F.col("event_type") == kind, F.col("event_time"))


def _order_events(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("event_type").isin("create", "pay")).select("order_id", "event_type", "event_time")


def start_order_status(spark: SparkSession, orders: DataFrame, out: str, checkpoint: str, delay: int = 7 * 3600,
                       retention_s: int = 7 * 3600, deadline: int = batch_orders.PAY_DEADLINE, available_now: bool = True) -> StreamingQuery:
    """Write decisions and corrections to ``out/emitted`` as they happen and keep each order's latest one in a table.

    An order's first create ``c`` and first pay ``p`` are known until the watermark is
    ``retention_s`` seconds past its last event; ``version`` numbers its decisions, the
    last of which was made from ``told_c`` and ``told_p``.
    """
    table = order_status_table(spark, out)

    def gather(left: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
        new = rows.select("order_id", _time_of("create").alias("c"), _time_of("pay").alias("p"), "event_time")
        known = left["orders"].unionByName(new, allowMissingColumns=True).groupBy("order_id")
        return known.agg(F.min("c").alias("c"), F.min("p").alias("p"), F.max("event_time").alias("event_time"),
                         F.coalesce(F.max("version"), F.lit(0).cast("long")).alias("version"), F.max("told_c").alias("told_c"), F.max("told_p").alias("told_p"))

    def step(s: Step) -> dict[str, DataFrame]:
        c, p = F.col("c"), F.col("p")
        decided = (c.isNotNull() & (p.isNotNull() | (c + deadline < s.now))) | (c.isNull() & (p < s.now))
        changed = (F.col("version") == 0) | ~c.eqNullSafe(F.col("told_c")) | ~p.eqNullSafe(F.col("told_p"))
        new = F.coalesce(decided, F.lit(False)) & changed
        rows = batch_orders.classify(s.rows.where(new), deadline).select(
            "order_id", "status", F.timestamp_seconds("c").alias("create_time"), F.timestamp_seconds("p").alias("pay_time"), (F.col("version") + 1).alias("version"))
        write_batch(rows, f"{out}/emitted", s.batch_id)
        table.revise(rows.drop("version"), s.batch_id)
        return {"orders": s.rows.where(F.col("event_time") + retention_s >= s.now).select(
            "order_id", "c", "p", "event_time", (F.col("version") + new.cast("long")).alias("version"),
            F.when(new, c).otherwise(F.col("told_c")).alias("told_c"), F.when(new, p).otherwise(F.col("told_p")).alias("told_p"))}

    schema = "order_id long, c long, p long, event_time long, version long, told_c long, told_p long"
    return start_carried(_order_events(orders), "event_time", delay, {"orders": schema}, gather, step, checkpoint, available_now)


#: Paid orders are the main output of :func:`start_order_timeouts`, timeouts its side output.
ORDER_OUTPUTS = {
    "paid": lambda rows: rows.where(F.col("status") == batch_orders.PAID),
    "timeouts": lambda rows: rows.where(F.col("status") == batch_orders.TIMED_OUT).drop("pay_time"),
}


def start_order_timeouts(orders: DataFrame, out: str, checkpoint: str, delay: int = 7 * 3600, retention_s: int = 7 * 3600,
                         deadline: int = batch_orders.PAY_DEADLINE, available_now: bool = True) -> StreamingQuery:
    """Decide every created order once: paid in under ``deadline`` s (main output) or timed out (side output).

    The decision waits until the watermark has passed the create and the pay, so that no
    earlier one can still come, or the deadline.
    """
    def gather(left: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
        new = rows.select("order_id", _time_of("create").alias("c"), _time_of("pay").alias("pay"), "event_time")
        pays = F.array_distinct(F.concat(F.flatten(F.collect_list("pays")), F.collect_set("pay")))
        return (left["orders"].unionByName(new, allowMissingColumns=True).groupBy("order_id")
                .agg(F.min("c").alias("c"), pays.alias("pays"), F.max("event_time").alias("event_time"), F.coalesce(F.max("done"), F.lit(False)).alias("done")))

    def step(s: Step) -> dict[str, DataFrame]:
        facts = s.rows.withColumn("p", F.array_min(F.filter("pays", lambda p: p >= F.col("c"))))
        paid = (F.col("p") - F.col("c") < deadline) & (F.col("p") < s.now)
        status = F.when(paid, F.lit(batch_orders.PAID)).when(F.col("c") + deadline < s.now, F.lit(batch_orders.TIMED_OUT))
        facts = facts.withColumn("status", F.when(~F.col("done") & (F.col("c") < s.now), status))
        rows = facts.where("status is not null").select(
            "order_id", F.timestamp_seconds("c").alias("create_time"), F.timestamp_seconds("p").alias("pay_time"), "status")
        for name, take in ORDER_OUTPUTS.items():
            write_batch(take(rows), f"{out}/{name}", s.batch_id)
        return {"orders": facts.where(F.col("event_time") + retention_s >= s.now).select(
            "order_id", "c", "pays", "event_time", (F.col("done") | F.col("status").isNotNull()).alias("done"))}

    schema = "order_id long, c long, pays array<bigint>, event_time long, done boolean"
    return start_carried(_order_events(orders), "event_time", delay, {"orders": schema}, gather, step, checkpoint, available_now)


_AD_DAY = ["user_id", "ad_id", "day"]
_CLICKS = "seq long, user_id long, ad_id long, province string, city string, event_time long, day long"
CAPPED_CLICKS = f"{_CLICKS}, kind string, batch_id int"


def start_click_cap(clicks: DataFrame, out: str, checkpoint: str, cap: int = 100, delay: int = 7 * 3600,
                    available_now: bool = True) -> StreamingQuery:
    """Write capped clicks (``kind = 'click'``) and warnings (``kind = 'warning'``) to the table ``out``.

    Clicks are numbered per user, ad and UTC day in (event_time, seq) order once the
    watermark passes them. How many a day has had is known until the day is over.
    """
    def step(s: Step) -> dict[str, DataFrame]:
        # clicks still to come can only push these back, so those beyond the cap are not needed again
        first = top_n(s.rows, _AD_DAY, [F.col("event_time"), F.col("seq")], cap + 1, "_rank")
        had = s.left["had"].select(*(F.col(c).alias(f"_{c}") for c in _AD_DAY), "clicks")
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _AD_DAY))
        place = F.col("_rank") + F.coalesce("clicks", F.lit(0))
        first = s.keep(first.join(had, same, "left").withColumn("_place", place).where(F.col("_place") <= cap + 1).select(*s.rows.columns, "_place"))
        passed = first.where(F.col("event_time") < s.now)
        write_once(passed.select(*s.rows.columns, F.when(F.col("_place") <= cap, "click").otherwise("warning").alias("kind")), out, s.batch_id)
        counts = s.left["had"].unionByName(passed.groupBy(*_AD_DAY).agg(F.count(F.lit(1)).alias("clicks")))
        return {"waiting": first.where(F.col("event_time") >= s.now).drop("_place"),
                "had": counts.where((F.col("day") + 1) * SECONDS_PER_DAY >= s.now).groupBy(*_AD_DAY).agg(F.sum("clicks").alias("clicks"))}

    rows = clicks.select("seq", "user_id", "ad_id", "province", "city", "event_time", floor_div(F.col("event_time"), SECONDS_PER_DAY).alias("day"))
    return start_carried(rows, "event_time", delay, {"waiting": _CLICKS, "had": "user_id long, ad_id long, day long, clicks long"},
                         lambda left, new: left["waiting"].unionByName(new), step, checkpoint, available_now)


def warnings_of(capped: DataFrame, cap: int = 100) -> DataFrame:
    """Blacklist warnings from a capped-click table or stream."""
    return capped.where(F.col("kind") == "warning").select(
        "user_id", "ad_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.timestamp_seconds("event_time").alias("warn_time"), F.lit(f"Click over {cap} times today.").alias("msg"))


def start_province_counts(capped: DataFrame, out: str, checkpoint: str, delay: int = 7 * 3600, size: int = 3600, slide: int = 5,
                          available_now: bool = True) -> StreamingQuery:
    """Write clicks per trimmed province and sliding hour (every 5 s) to ``out``, from the capped-click table."""
    kept = capped.where(F.col("kind") == "click").withColumn("province", trim_control(F.col("province")))

    def closed(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.select(F.timestamp_seconds(F.col("window_end_index") * slide).alias("window_end"), "province", "cnt"), out, batch_id)

    return start_window_counts(kept, {"province": "string"}, "event_time", size, slide, delay, closed, checkpoint, available_now=available_now)


def start_click_outputs(capped: DataFrame, out: str, checkpoint: str, delay: int = 7 * 3600,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Stream the capped-click table into ``out/counts`` (clicks per province) and ``out/warnings``.

    Each output has a checkpoint of its own below ``checkpoint``, so either can stop and resume alone.
    """
    return [start_province_counts(capped, f"{out}/counts", f"{checkpoint}/counts", delay, available_now=available_now),
            start_append(warnings_of(capped), f"{out}/warnings", f"{checkpoint}/warnings", available_now=available_now)]


# Joins ---------------------------------------------------------------------

def _pays(orders: DataFrame, delay: str) -> DataFrame:
    return (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .select("order_id", "tx_id", F.col("seq").alias("pay_seq"),
                    F.timestamp_seconds("event_time").alias("pay_time"))
            .withWatermark("pay_time", delay))


def _receipts(rcpts: DataFrame, delay: str) -> DataFrame:
    return (rcpts.select(F.col("tx_id").alias("r_tx_id"), F.col("seq").alias("receipt_seq"), "pay_channel",
                         F.timestamp_seconds("event_time").alias("receipt_time"))
            .withWatermark("receipt_time", delay))


def _range(lower: int, upper: int):
    return (F.col("tx_id") == F.col("r_tx_id")) & (
        F.col("receipt_time") >= F.col("pay_time") + F.expr(f"INTERVAL {lower} SECONDS")) & (
        F.col("receipt_time") <= F.col("pay_time") + F.expr(f"INTERVAL {upper} SECONDS"))


def tx_interval_join_stream(orders: DataFrame, rcpts: DataFrame, lower: int = -3, upper: int = 5,
                            delay: str = DEFAULT_DELAY) -> DataFrame:
    """Stream-stream range join; state older than the range behind the watermark is dropped."""
    joined = _pays(orders, delay).join(_receipts(rcpts, delay), _range(lower, upper), "inner")
    return joined.select("order_id", "tx_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel")


def tx_reconcile_stream(orders: DataFrame, rcpts: DataFrame, within: int = 5,
                        delay: str = DEFAULT_DELAY) -> DataFrame:
    """Full outer range join: pairs at once, unmatched rows once the watermark passes them by ``within``."""
    joined = _pays(orders, delay).join(_receipts(rcpts, delay), _range(-within, within), "full_outer")
    status = (F.when(F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull(), F.lit("matched"))
              .when(F.col("receipt_seq").isNull(), F.lit("unmatched_pay")).otherwise(F.lit("unmatched_receipt")))
    return joined.select(F.coalesce("tx_id", "r_tx_id").alias("tx_id"), "order_id", "pay_seq", "receipt_seq",
                         "pay_time", "receipt_time", "pay_channel", status.alias("status"))


#: Pairs are the main output of :func:`tx_reconcile_stream`, rows without a partner its two side outputs.
RECONCILE_OUTPUTS = {
    "matched": lambda rows: rows.where("status = 'matched'"),
    "unmatched_pays": lambda rows: rows.where("status = 'unmatched_pay'"),
    "unmatched_receipts": lambda rows: rows.where("status = 'unmatched_receipt'"),
}
