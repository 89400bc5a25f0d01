"""Sliding-window aggregation without copying each row into every window.

``F.window(ts, size, slide)`` emits one copy of a row per window it belongs
to, ``size / slide`` copies in all (720 for an hour sliding every 5 s).  Here
every row instead contributes to a contiguous range of window-end indexes,
and additive measures are summed over those ranges with a running sum of
deltas:

* a row adding ``v`` to indexes ``[lo, hi]`` emits ``+v`` at ``lo`` and ``-v``
  at ``hi + 1``;
* rows of one key and range are added up first, with map-side partial
  aggregation, so hot keys collapse before the shuffle; these sums are dealt out
  by key, and the more numerous deltas are made where they lie;
* a running sum over the sorted deltas gives each index's total, which holds
  until the next index with a delta, so constant runs are expanded at the end.

The index axis is cut into buckets of ``bucket`` indexes and each bucket is a
separate window partition (ranges crossing a boundary are clipped into both
buckets).  A partition therefore never holds more than two deltas for each
distinct range in ``bucket`` indexes of one key, however long the history or hot
the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div

_LO, _HI, _B, _IDX = "_lo", "_hi", "_bucket", "_idx"
_ROWS_PER_TASK = 250_000


def range_sums(df: DataFrame, keys: Sequence[str], lo: Column, hi: Column,
               measures: Mapping[str, Column], bucket: int,
               present: str | None = None, index_name: str = "idx",
               check_bounds: bool = True, summed: bool = False, expected: int | None = None) -> DataFrame:
    """Sum ``measures`` of every row over each integer index in ``[lo, hi]``.

    Returns one row per key and index where the ``present`` measure (the
    first one by default) is positive: ``keys..., index_name, measures...``.
    Rows with ``lo > hi`` or a null bound contribute nothing.  Callers whose
    bounds are never inverted pass ``check_bounds=False``: the check would be
    pushed into the scan and repeat every expression the bounds derive from.
    ``summed`` tells that few rows share both key and range, and ``expected`` about how
    many rows will come out at most, so that a small result takes few tasks.
    """
    names = list(measures)
    present = present or names[0]
    rows = df.select(*keys, lo.alias(_LO), hi.alias(_HI), *[measures[n].alias(n) for n in names])
    if check_bounds:
        rows = rows.where(F.col(_LO).isNotNull() & F.col(_HI).isNotNull() & (F.col(_LO) <= F.col(_HI)))
    if not summed:
        rows = rows.groupBy(*keys, _LO, _HI).agg(*[F.sum(n).alias(n) for n in names])
    rows = rows.withColumn(
        _B, F.explode(F.sequence(floor_div(F.col(_LO), bucket), floor_div(F.col(_HI), bucket))))
    # Deltas and windows multiply the rows dealt out here, by up to the window overlap. An
    # explicit partition count keeps adaptive execution from coalescing that stage into a
    # handful of tasks, and more of them than usual keep each one's share small.
    tasks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = tasks if expected is None else max(1, min(tasks, expected // _ROWS_PER_TASK + 1))
    rows = rows.repartition(tasks, *keys, _B)
    start = F.col(_B) * F.lit(bucket)
    clip_lo = F.greatest(F.col(_LO), start)
    clip_hi_next = F.least(F.col(_HI), start + F.lit(bucket - 1)) + F.lit(1)
    deltas = F.array(
        F.struct(clip_lo.alias(_IDX), *[F.col(n).alias(n) for n in names]),
        F.struct(clip_hi_next.alias(_IDX), *[(-F.col(n)).alias(n) for n in names]),
    )
    w = Window.partitionBy(*keys, _B).orderBy(_IDX)
    running = rows.select(*keys, _B, F.inline(deltas)).select(
        *keys, _IDX,
        F.lead(_IDX).over(w).alias("_next"),
        *[F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(n)
          for n in names],
    )
    # of several deltas at one index, the last has the sum of them all
    return (running.where((F.col(present) > 0) & (F.col("_next") > F.col(_IDX)))
            .select(*keys, F.explode(F.sequence(F.col(_IDX), F.col("_next") - 1)).alias(index_name),
                    *names))


def default_bucket(size: int, slide: int, span: int = 86400) -> int:
    """Bucket width in window indexes: about ``span`` of time, at least one window."""
    per_span = -(-span // slide)
    return max(size // slide, per_span)


def window_indexes(t: Column, size: int, slide: int) -> tuple[Column, Column]:
    """First and last window-end index of windows ``[s, s + size)`` holding ``t``.

    Window starts are multiples of ``slide``; the window with end index ``e``
    ends at ``e * slide``.  ``size`` must be a multiple of ``slide``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    pane = floor_div(t, slide)
    return pane + F.lit(1), pane + F.lit(size // slide)


def sliding_sums(df: DataFrame, keys: Sequence[str], t: Column, size: int, slide: int,
                 measures: Mapping[str, Column] | None = None,
                 bucket: int | None = None, units_per_second: int = 1) -> DataFrame:
    """Per key and sliding window ``[start, start + size)`` the summed measures.

    ``t`` and ``size``/``slide`` share one unit, ``units_per_second`` of them
    to a second (1 for epoch seconds, 1000 for milliseconds).  Output:
    ``keys..., window_end_index, measures...`` where the window ends at
    ``window_end_index * slide``.  ``measures`` defaults to a row count
    ``cnt``.  Only windows with a positive first measure are returned.
    """
    measures = measures or {"cnt": F.lit(1).cast("long")}
    lo, hi = window_indexes(t, size, slide)
    bucket = bucket or default_bucket(size, slide, 86400 * units_per_second)
    # lo = pane + 1 <= hi = pane + size / slide, and a NULL time explodes to no rows.
    return range_sums(df, keys, lo, hi, measures, bucket, index_name="window_end_index", check_bounds=False)
