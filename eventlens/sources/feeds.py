"""Parsers for raw delimited lines: the five CSV feeds and web-server access lines.

Every parser is a column expression over the whole table, so parsing runs
inside whole-stage code generation.  A parser returns the typed fields and a
``reason`` that is NULL for accepted lines; :func:`parse_feed` and
:func:`parse_access_log` separate accepted rows from the quarantine, and
strict mode fails the job on the first rejected line instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, strict_integer, trim_control


@dataclass(frozen=True)
class Field:
    name: str
    kind: str          # "long", "int" or "string"


@dataclass(frozen=True)
class FeedSpec:
    """A comma-separated feed: field order and types, and whether fields are trimmed."""
    feed: str
    fields: tuple[Field, ...]
    trimmed: bool
    time_field: str = "epoch"


# The five feeds and their field order.
BEHAVIOR = FeedSpec("behavior", (Field("user_id", "long"), Field("item_id", "long"),
                                 Field("category_id", "int"), Field("behavior", "string"),
                                 Field("epoch", "long")), trimmed=True)
AD_CLICK = FeedSpec("ad_click", (Field("user_id", "long"), Field("ad_id", "long"), Field("province", "string"),
                                 Field("city", "string"), Field("epoch", "long")), trimmed=True)
LOGIN = FeedSpec("login", (Field("user_id", "long"), Field("ip", "string"), Field("event_type", "string"),
                           Field("epoch", "long")), trimmed=True)
ORDER = FeedSpec("order", (Field("order_id", "long"), Field("event_type", "string"), Field("tx_id", "string"),
                           Field("epoch", "long")), trimmed=False)
RECEIPT = FeedSpec("receipt", (Field("tx_id", "string"), Field("pay_channel", "string"),
                               Field("epoch", "long")), trimmed=False)
FEEDS = {spec.feed: spec for spec in (BEHAVIOR, AD_CLICK, LOGIN, ORDER, RECEIPT)}

_TYPES = {"long": "bigint", "int": "int"}
# The last whole second that a timestamp of microseconds can hold, before or after 1970.
LAST_SECOND = (2**63 - 1) // 1_000_000


class Parsed(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def parse_feed_columns(line: Column, spec: FeedSpec) -> tuple[list[Column], Column]:
    """Typed field columns for ``spec`` and the rejection reason (NULL when accepted)."""
    parts = split_fields(line, ",")
    raw = [F.get(parts, i) for i in range(len(spec.fields))]
    if spec.trimmed:
        raw = [trim_control(c) for c in raw]
    typed, reasons = [], [F.when(F.coalesce(line == "", F.lit(True)), F.lit("empty line")),
                          F.when(F.size(parts) < len(spec.fields),
                                 F.lit(f"fewer than {len(spec.fields)} fields"))]
    for field, col in zip(spec.fields, raw):
        if field.kind == "string":
            typed.append(col.alias(field.name))
        else:
            value = strict_integer(col, _TYPES[field.kind])
            typed.append(value.alias(field.name))
            reasons.append(F.when(value.isNull(), F.lit(f"bad {field.kind} in {field.name}")))
            if field.name == spec.time_field:
                reasons.append(F.when(~value.between(-LAST_SECOND, LAST_SECOND), F.lit(f"{field.name} out of range")))
    return typed, F.coalesce(*reasons)


def _line_id(lines: DataFrame) -> list[str]:
    """The id column of a line table; lines read from a text stream have none."""
    return [c for c in lines.columns if c == "line_id"]


def _reject(what: str, ids: list[str]) -> Column:
    """Fail the job on a rejected line, naming its id, or its text where it has none."""
    return F.raise_error(F.concat(F.lit(f"rejected {what} line "), F.coalesce(F.col((ids or ["line"])[0]).cast("string"), F.lit("")),
                                  F.lit(": "), F.col("reason")))


def parse_feed(lines: DataFrame, spec: FeedSpec, strict: bool = False) -> Parsed:
    """Parse the ``spec`` feed's rows of ``feed_lines`` (``line_id, feed, line``).

    Accepted rows carry ``line_id``, the typed fields and ``event_time``
    (epoch seconds as a UTC timestamp); rejected rows carry ``line_id,
    line, reason``.  With ``strict`` the job raises on a rejected line.
    ``line_id`` may be missing, as in a text stream.
    """
    rows = lines.where(F.col("feed") == spec.feed)
    typed, reason = parse_feed_columns(F.col("line"), spec)
    ids = _line_id(lines)
    parsed = rows.select(*ids, "line", *typed, reason.alias("reason"))
    if strict:
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), _reject(spec.feed, ids))
                                   .otherwise(F.col("reason")))
    names = [f.name for f in spec.fields if f.name != spec.time_field]
    accepted = parsed.where(F.col("reason").isNull()).select(
        *ids, *names, F.timestamp_seconds(F.col(spec.time_field)).alias("event_time"))
    rejected = parsed.where(F.col("reason").isNotNull()).select(*ids, "line", "reason")
    return Parsed(accepted, rejected)


def feed_accepts(line: Column, feed: Column) -> Column:
    """True when the line parses under its feed's rules; False for unknown feeds."""
    expr = F.lit(False)
    for name, spec in FEEDS.items():
        _, reason = parse_feed_columns(line, spec)
        expr = F.when(feed == name, reason.isNull()).otherwise(expr)
    return expr


# Access lines: ``ip user - dd/MM/yyyy:HH:mm:ss +hhmm METHOD url`` split on single spaces.
# Local time ``dd/MM/yyyy:HH:mm:ss`` directly followed by its offset ``+hhmm``.
ACCESS_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z"


def parse_access_columns(line: Column) -> tuple[list[Column], Column]:
    """Request fields of an access line (``ts`` in UTC) and the rejection reason."""
    parts = split_fields(line, " ")
    f = [trim_control(F.get(parts, i)) for i in range(7)]
    stamp = F.concat(f[3], f[4])
    shaped = F.coalesce(stamp.rlike(ACCESS_TIME_PATTERN), F.lit(False))
    ts = F.when(shaped, F.try_to_timestamp(stamp, F.lit("dd/MM/yyyy:HH:mm:ssZ")))
    fields = [f[0].alias("ip"), f[1].alias("user_id"), ts.alias("ts"), f[5].alias("method"), f[6].alias("url")]
    reason = F.coalesce(
        F.when(F.coalesce(line == "", F.lit(True)), F.lit("empty line")),
        F.when(F.size(parts) < 7, F.lit("fewer than 7 fields")),
        F.when(ts.isNull(), F.lit("bad time or offset")))
    return fields, reason


def parse_access_log(lines: DataFrame, strict: bool = False) -> Parsed:
    """Parse ``access_log`` rows into ``line_id, ip, user_id, ts, method, url``."""
    fields, reason = parse_access_columns(F.col("line"))
    ids = _line_id(lines)
    parsed = lines.select(*ids, "line", *fields, reason.alias("reason"))
    if strict:
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), _reject("access", ids))
                                   .otherwise(F.col("reason")))
    accepted = parsed.where(F.col("reason").isNull()).select(*ids, "ip", "user_id", "ts", "method", "url")
    rejected = parsed.where(F.col("reason").isNotNull()).select(*ids, "line", "reason")
    return Parsed(accepted, rejected)


def write_parsed(parsed: Parsed, out_dir: str, mode: str = "overwrite") -> None:
    """Write accepted rows as a typed Parquet table and rejects to a quarantine table."""
    parsed.accepted.write.mode(mode).parquet(f"{out_dir}/accepted")
    parsed.rejected.write.mode(mode).parquet(f"{out_dir}/quarantine")
