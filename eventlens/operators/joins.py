"""Equi-joins with a bounded time range, keyed by time bucket as well.

Matching rows must share a key and satisfy ``lower <= right_t - left_t <= upper``.
Joining on the key alone would put every row of a hot key into one task
and compare all of its pairs.  Instead the join key also carries a bucket of
``bucket`` seconds: one side keeps the bucket of its own time, the other is
copied into each bucket its matching range overlaps (one or two when the
range is shorter than the bucket).  Each matching pair then meets in exactly
one bucket, and only rows close in time are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div

_BK = "_time_bucket"


def _covering_buckets(t: Column, lo: int, hi: int, bucket: int) -> Column:
    return F.explode(F.sequence(floor_div(t + F.lit(lo), bucket), floor_div(t + F.lit(hi), bucket)))


def _condition(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               left_t: str, right_t: str, lower: int, upper: int) -> Column:
    d = right[right_t] - left[left_t]
    return ((left[left_key] == right[right_key]) & (left[_BK] == right[_BK])
            & (d >= F.lit(lower)) & (d <= F.lit(upper)))


def interval_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   left_t: str, right_t: str, lower: int, upper: int,
                   bucket: int = 60) -> DataFrame:
    """Every pair with equal keys and ``lower <= right_t - left_t <= upper``.

    Column names of the two sides must be distinct; times are epoch seconds.
    """
    lb = left.withColumn(_BK, _covering_buckets(F.col(left_t), lower, upper, bucket))
    rb = right.withColumn(_BK, floor_div(F.col(right_t), bucket))
    joined = lb.join(rb, _condition(lb, rb, left_key, right_key, left_t, right_t, lower, upper), "inner")
    return joined.select(*[lb[c] for c in left.columns], *[rb[c] for c in right.columns])


def interval_match(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   left_t: str, right_t: str, lower: int, upper: int,
                   matched: bool, bucket: int = 60) -> DataFrame:
    """Rows of ``left`` that have (``matched``) or lack a partner in ``right``.

    Each left row is kept once, in the bucket of its own time; right rows
    are copied to the buckets of the left times they can match.
    """
    lb = left.withColumn(_BK, floor_div(F.col(left_t), bucket))
    rb = right.withColumn(_BK, _covering_buckets(F.col(right_t), -upper, -lower, bucket))
    how = "left_semi" if matched else "left_anti"
    return lb.join(rb, _condition(lb, rb, left_key, right_key, left_t, right_t, lower, upper), how) \
        .select(*left.columns)
