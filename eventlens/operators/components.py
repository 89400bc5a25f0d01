"""Connected groups of an undirected graph given by its links.

Links are rewritten until each node points at the smallest one of its group. In
a round, every node passes its larger neighbours on to its smallest neighbour,
then its smaller ones, so long chains shrink to stars in few rounds. A node with
very many links is only ever aggregated over, and the joins spread its links
over tasks; no group is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.handoff import HandOffs


def _star(links: DataFrame, moved: str, own: bool) -> DataFrame:
    """Point neighbours (``other``) of each ``node`` at the smallest of the node and its neighbours.

    ``moved`` says which links move; with ``own`` the node itself moves as well.
    """
    least = links.groupBy("node").agg(F.min("other").alias("to")).select("node", F.least("node", "to").alias("to"))
    # Both sides are shuffled by this extra key, which lets adaptive execution split a busy node's links.
    spread = F.pmod(F.xxhash64("node"), F.lit(1 << 20))
    pairs = links.where(moved).withColumn("spread", spread).join(least.withColumn("spread", spread), ["node", "spread"])
    froms = F.array("node", "other") if own else F.array("other")
    return pairs.select(F.explode(froms).alias("node"), F.col("to").alias("other")).where("node <> other")


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` of every node linked with another one, the smallest of each group left out."""
    tables = HandOffs()
    links = tables.keep(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    before = None
    while True:
        larger = _star(links.union(links.select("other", "node")), "other > node", own=False)
        used, links = links, tables.keep(_star(larger, "true", own=True).distinct())
        tables.drop(used)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("root"))
        before = now
