"""Patterns over consecutive events of a key, in ``(time, seq)`` order.

A window function partitioned by the key alone would sort a hot key's whole
history in one task.  These patterns only look back a bounded time, so the
time axis is cut into buckets of ``bucket`` seconds and each row is also
copied, as a read-only halo row, into the following buckets that start
within ``bound`` seconds after it.  A partition is one key and one bucket,
and every row sees all events of its key up to ``bound`` seconds earlier.

If an event's true predecessor is older than ``bound`` it is absent from the
partition, so a lag returns NULL (or an event further than ``bound`` away)
exactly when no pattern within ``bound`` could use it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div


def with_halo(df: DataFrame, t: str, bound: int, bucket: int) -> DataFrame:
    """Add ``_bucket`` (one row per bucket copy) and ``_own`` (the row's own bucket)."""
    if bound < 0 or bucket <= 0:
        raise ValueError("bound must be >= 0 and bucket > 0")
    own = floor_div(F.col(t), bucket)
    last = floor_div(F.col(t) + F.lit(bound), bucket)
    return (df.withColumn("_home", own)
            .withColumn("_bucket", F.explode(F.sequence(own, last)))
            .withColumn("_own", F.col("_bucket") == F.col("_home"))
            .drop("_home"))


def consecutive_runs(df: DataFrame, key: str, t: str, seq: str, hit: Column, n: int,
                     bound: int, inclusive: bool, bucket: int = 600) -> DataFrame:
    """Runs of ``n`` consecutive events of a key that all satisfy ``hit`` and
    span ``last - first`` at most (``inclusive``) or under ``bound`` seconds.

    Overlapping runs each match.  Output: ``key, first_seq, last_seq,
    first_t, last_t`` with times as given in ``t``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = with_halo(df.select(key, t, seq, hit.alias("_hit")), t, bound, bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(t, seq)
    prior = [F.lag(F.struct(F.col(t).alias("t"), F.col(seq).alias("s"), F.col("_hit").alias("h")), k).over(w)
             for k in range(1, n)]
    rows = rows.select(key, t, seq, "_hit", "_own", *[p.alias(f"_p{k}") for k, p in enumerate(prior, 1)])
    first_t = F.col(f"_p{n - 1}.t") if n > 1 else F.col(t)
    first_s = F.col(f"_p{n - 1}.s") if n > 1 else F.col(seq)
    span = F.col(t) - first_t
    within = span <= bound if inclusive else span < bound
    all_hit = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"_p{k}.h"), F.lit(False)) for k in range(1, n)],
                     F.col("_hit"))
    return (rows.where(F.col("_own") & all_hit & within)
            .select(key, first_s.alias("first_seq"), F.col(seq).alias("last_seq"),
                    first_t.alias("first_t"), F.col(t).alias("last_t")))


def previous_within(df: DataFrame, key: str, t: str, seq: str, carry: list[str],
                    bound: int, bucket: int = 600) -> DataFrame:
    """Add ``_prev``: the immediately preceding event of the key (a struct of
    ``t`` and ``carry`` columns) when it is at most ``bound`` seconds earlier,
    else NULL.  Rows keep all their columns."""
    rows = with_halo(df, t, bound, bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(t, seq)
    prev = F.lag(F.struct(F.col(t).alias("t"), *[F.col(c) for c in carry]), 1).over(w)
    rows = rows.withColumn("_prev", prev)
    keep = F.when(F.col("_prev.t") >= F.col(t) - F.lit(bound), F.col("_prev"))
    return rows.where("_own").withColumn("_prev", keep).drop("_bucket", "_own")
