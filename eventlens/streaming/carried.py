"""Micro-batches that take up what earlier ones left undecided.

A result is final once the watermark, the largest event time so far less the
allowed delay, has passed all that could change it. Each batch works on its new
rows together with the stored tables of the batch before it, gives the results that
have become final, and stores what later results still need. All of this is ordinary
Spark work on whole tables, spread over tasks like a batch job's, however many keys
there are.

The tables of a batch lie in a folder of its own beside the checkpoint's files. A
retried batch starts from the tables of the batch before it, so it gives the same
results again. They are removed two batches later if the same run wrote them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import floor_div
from eventlens.operators.handoff import remove_folder
from eventlens.operators.windows import default_bucket, range_sums
from eventlens.streaming.sinks import batch_folder, no_rows, start_foreach_batch, write_batch


@dataclass
class Step:
    """What a batch works on: its gathered rows, the tables left to it, the watermark before and after it, and what was measured of the rows."""
    rows: DataFrame
    left: dict[str, DataFrame]
    before: int | None
    now: int
    batch_id: int
    measured: tuple
    kept: list[DataFrame] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` computed once, until the batch is done."""
        self.kept.append(df.persist())
        return df


def start_carried(events: DataFrame, time: str, delay: int, tables: dict[str, str], gather: Callable[[dict[str, DataFrame], DataFrame], DataFrame],
                  step: Callable[[Step], dict[str, DataFrame]], checkpoint: str, available_now: bool = True, measures: Sequence[Column] = ()) -> StreamingQuery:
    """Run ``step`` on every micro-batch; it returns the tables that the next batch finds in ``left``.

    ``time`` is a long column, and ``delay`` is in its unit. Rows behind the watermark
    of the batches before are left out. ``tables`` gives the schema of each table.
    ``gather`` brings the tables left and the new rows into one, with the latest time of
    what it sums up in column ``time``. Only this table is kept while the batch runs, not
    the rows themselves, so a batch needs memory for what it is about and no more.
    ``measures`` are aggregates of this table that ``step`` wants to know.
    """
    made: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, base = batch.sparkSession, f"{checkpoint}/carried"

        def stored(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(batch_folder(f"{base}/{name}", batch_id - 1)) if batch_id else no_rows(spark, schema)

        top = stored("top", "top long").first()["top"] if batch_id else None
        before = None if top is None else top - delay
        left, kept = {name: stored(name, schema) for name, schema in tables.items()}, []
        rows = gather(left, batch.where(F.col(time).isNotNull() if before is None else F.col(time) >= before)).persist()
        try:
            latest, *measured = rows.agg(F.max(time), *measures).first()
            reached = max((t for t in (top, latest) if t is not None), default=None)
            if reached is not None:
                left |= step(Step(rows, left, before, reached - delay, batch_id, tuple(measured), kept))
            for name, table in (left | {"top": spark.range(1, numPartitions=1).select(F.lit(reached).cast("long").alias("top"))}).items():
                write_batch(table, f"{base}/{name}", batch_id)
        finally:
            for df in (rows, *kept):
                df.unpersist()
        made.append(batch_id)
        if len(made) > 2:
            for name in ("top", *tables):
                remove_folder(spark, batch_folder(f"{base}/{name}", made[0]))
            del made[0]

    return start_foreach_batch(events, handle, checkpoint, available_now=available_now, keep=False)


def pane_schema(keys: dict[str, str]) -> str:
    """The schema of a table of counts per key and pane, a pane being one slide of time."""
    return ", ".join([*(f"{k} {kind}" for k, kind in keys.items()), "pane long", "cnt long"])


def with_panes(keys: list[str], time: str, slide: int) -> Callable[[dict[str, DataFrame], DataFrame], DataFrame]:
    """Gather rows per key and pane, those left over and those of the new rows; ``time`` is null where no new rows came."""
    def gather(left: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
        new = rows.select(*keys, floor_div(F.col(time), slide).alias("pane"), F.lit(1).cast("long").alias("cnt"), time)
        return (new.unionByName(left["panes"], allowMissingColumns=True).groupBy(*keys, "pane")
                .agg(F.sum("cnt").alias("cnt"), F.max(time).alias(time)))

    return gather


def window_counts(panes: DataFrame, keys: list[str], size: int, slide: int, first: int | None, last: int | None,
                  units_per_second: int = 1, expected: int | None = None) -> DataFrame:
    """``keys..., window_end_index, cnt`` of the windows with end indexes from ``first`` to ``last``, ``expected`` about at most."""
    lo, hi = F.col("pane") + 1, F.col("pane") + size // slide
    lo = lo if first is None else F.greatest(lo, F.lit(first))
    hi = hi if last is None else F.least(hi, F.lit(last))
    return range_sums(panes, keys, lo, hi, {"cnt": F.col("cnt")}, default_bucket(size, slide, 86400 * units_per_second),
                      index_name="window_end_index", summed=True, expected=expected)


def start_window_counts(rows: DataFrame, keys: dict[str, str], time: str, size: int, slide: int, delay: int,
                        closed: Callable[[DataFrame, int], None], checkpoint: str, units_per_second: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Count rows per key and sliding window, and give ``closed`` each window once, in the batch that closes it.

    ``keys`` maps the key columns to their types; ``time``, ``size`` and ``slide`` share
    one unit, ``delay`` is in seconds. Rows are counted per pane first, so neither rows
    nor stored counts are copied into the windows still open. ``closed`` gets ``keys...,
    window_end_index, cnt`` and the batch's number.
    """
    # few keys have few windows, however many panes they come from
    bucket = default_bucket(size, slide, 86400 * units_per_second)
    measures = [F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(*keys, floor_div(F.col("pane"), bucket)))]

    def step(s: Step) -> dict[str, DataFrame]:
        panes, last, (found, spans) = s.rows.drop(time), s.now // slide, s.measured
        closed(window_counts(panes, [*keys], size, slide, None if s.before is None else s.before // slide + 1, last, units_per_second,
                             min(found * (size // slide), 2 * spans * bucket)), s.batch_id)
        return {"panes": panes.where(F.col("pane") + size // slide > last)}

    return start_carried(rows.select(*keys, time), time, delay * units_per_second, {"panes": pane_schema(keys)},
                         with_panes([*keys], time, slide), step, checkpoint, available_now, measures)
