"""Bounded-memory summaries: Misra-Gries heavy hitters and distinct-count sketches."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries_partition(group: str, item: str, k: int):
    """Per-partition Misra-Gries summaries, one of at most ``k`` counters per group.

    Batches are counted exactly, added to the summary, and when more than
    ``k`` counters remain the (k+1)-th largest count is subtracted from all
    and non-positive counters are dropped.  Each pruning removes at least
    ``k + 1`` times the subtracted amount, so no counter falls more than
    ``n / (k + 1)`` below its true count for ``n`` summarised rows.
    """
    def summarize(batches):
        state: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby([group, item], sort=False).size()
            for key, vc in counts.groupby(level=0, sort=False):
                vc = vc.droplevel(0)
                cur = state.get(key)
                merged = vc if cur is None else cur.add(vc, fill_value=0)
                if len(merged) > k:
                    cut = merged.nlargest(k + 1).iloc[-1]
                    merged = merged - cut
                    merged = merged[merged > 0]
                state[key] = merged
        for key, summary in state.items():
            if len(summary):
                yield pd.DataFrame({group: [key] * len(summary),
                                    item: summary.index.to_numpy(),
                                    "cnt": summary.to_numpy().astype("int64")})
    return summarize


def misra_gries_heavy_hitters(rows: DataFrame, group: str, item: str,
                              phi: float, eps: float) -> DataFrame:
    """Items with share at least ``phi`` of their group, estimated within ``eps``.

    Output ``group, item, est_cnt`` where ``true - eps * n <= est_cnt <= true``
    for a group of ``n`` rows; items with ``est_cnt >= (phi - eps) * n`` are
    reported, which includes every item of share ``phi`` and none of share
    below ``phi - eps``.  Memory per task and group is ``ceil(1 / eps)``
    counters; the merge is a distributed sum per item.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1 / eps)
    fields = {f.name: f.dataType for f in rows.schema.fields}
    schema = T.StructType([T.StructField(group, fields[group]), T.StructField(item, fields[item]),
                           T.StructField("cnt", T.LongType())])
    partial = rows.select(group, item).mapInPandas(_misra_gries_partition(group, item, k), schema)
    estimates = partial.groupBy(group, item).agg(F.sum("cnt").alias("est_cnt"))
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    return (estimates.join(totals, group)
            .where(F.col("est_cnt") >= F.lit(phi - eps) * F.col("_n"))
            .select(group, item, "est_cnt"))


def hll_sketch(col: str, lg_config_k: int = 14):
    """Mergeable HyperLogLog sketch aggregate; 2^lg_config_k registers per group."""
    return F.hll_sketch_agg(F.col(col), lg_config_k)


def hll_estimate(sketch) -> F.Column:
    """Distinct-count estimate of a sketch, at least 1 for a non-empty sketch."""
    return F.greatest(F.lit(1), F.round(F.hll_sketch_estimate(sketch)).cast("long"))
