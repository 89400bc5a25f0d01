"""Column expressions over epoch times.

All arithmetic is on epoch numbers, so results never depend on the session
time zone: days are UTC days, and text renderings are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def floor_div(col: Column, n: int) -> Column:
    """Integer floor of ``col / n`` for a positive constant ``n``."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def seconds_ts(col: Column) -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(col)


def millis_ts(col: Column) -> Column:
    """Epoch milliseconds as a timestamp instant."""
    return F.timestamp_millis(col)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def utc_text(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.S`` of a whole-second epoch value, in UTC."""
    secs = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    return F.concat(
        utc_day(epoch_seconds).cast("string"), F.lit(" "),
        F.lpad(floor_div(secs, 3600).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(floor_div(F.pmod(secs, F.lit(3600)), 60).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"), F.lit(".0"),
    )


def ts_seconds(ts: Column) -> Column:
    """A timestamp instant as whole epoch seconds."""
    return F.unix_seconds(ts)
