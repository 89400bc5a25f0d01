"""Backward as-of joins: the latest fact of a key before each of its events.

Sorting a busy key's whole history in one task doesn't scale, so time is cut into
buckets. Within a bucket a running maximum finds the latest fact. What earlier
buckets hold is summed up in one row per key and bucket, whose running maximum is
carried over. The rows sorted together are those of one key and bucket, or one
row per bucket of a key, whose number depends on the time covered alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div


def latest_before(events: DataFrame, facts: DataFrame, key: str, t: str, order: str, carry: list[str],
                  within: int, bucket: int = 3600) -> DataFrame:
    """``events`` with ``latest``: the last fact of the same ``key`` at or before the event.

    ``latest`` is a struct of ``t``, ``order`` and the ``carry`` columns, and null if
    no fact lies within ``within`` seconds. Among facts at the same time the one with
    the largest ``order`` counts.
    """
    fact = F.struct(t, order, *carry)
    both = (facts.select(key, t, fact.alias("_fact"), F.lit(False).alias("_event"))
            .unionByName(events.withColumn("_event", F.lit(True)), allowMissingColumns=True)
            .withColumn("_bucket", floor_div(F.col(t), bucket)))
    so_far = Window.partitionBy(key, "_bucket").orderBy(t, "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "_bucket").agg(F.max("_fact").alias("_last")).withColumn("_carried", F.max("_last").over(earlier))
    found = both.withColumn("_here", F.max("_fact").over(so_far)).where("_event")
    latest = F.coalesce("_here", "_carried")
    return (found.join(carried.select(key, "_bucket", "_carried"), [key, "_bucket"])
            .select(*events.columns, F.when(F.col(t) - latest[t] <= within, latest).alias("latest")))
