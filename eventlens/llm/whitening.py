"""Whitened embeddings: the leading principal components, each scaled to variance one.

Components are found by Chebyshev-filtered subspace iteration. One pass over the
vectors multiplies a block of directions by their covariance. A polynomial of the
covariance, built up pass by pass with the Chebyshev recurrence, damps all
directions whose variance lies in the unwanted range. QR makes the block
orthonormal again, and Rayleigh-Ritz turns it to the best components it holds and
shows the range still unwanted. This ends once every wanted component ``v`` with
variance ``e`` is certified: the covariance times ``v`` differs from ``e * v`` by
rounding errors only. Tasks hold one batch of vectors and the block, and what
reaches the driver has the size of the block, whatever the number of vectors.

Vectors are centred in whole numbers before anything is multiplied, so a large
common offset costs no precision. Rows are dropped if their vector is null or
empty or holds an entry that is null, not finite or beyond ``LARGEST``, as are
vectors of another length than most (of the longest of these on ties). Repeated
rows count each time; extra columns are ignored. Directions in which the vectors
don't vary have no component, so one row or equal rows alone, like an empty
table, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import kept_on_disk, read_table

GRID, LARGEST = 64, 1e9  # steps per unit that entries are rounded down to; largest entry
DEGREE = 8               # of the polynomial between two orthonormal blocks
PRECISION = 1e-12        # largest certified error, in parts of the largest variance


class Fit:
    """What centring needs: the number of vectors, and the whole and remaining part of ``sums / n``."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.mean, self.rest = (np.array(part, np.int64) for part in zip(*(divmod(s, n) for s in sums)))

    def spread(self, batch: pa.RecordBatch) -> np.ndarray:
        """``n * x - sums`` of every vector, exactly."""
        x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(self.sums))
        return self.n * (x - self.mean) - self.rest

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.spread(batch) / self.n


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4000):
            yield batch.slice(at, 4000)


def summed(vectors: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all batches of the matrix that ``part`` makes of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slices(batches):
            total += part(batch)
        yield pa.record_batch({"at": pa.array(np.arange(total.size)), "v": pa.array(total.ravel())})

    out = np.zeros(shape)
    for r in vectors.select("x").mapInArrow(run, "at bigint, v double").groupBy("at").agg(F.sum("v").alias("v")).collect():
        out.flat[r.at] = r.v
    return out


def leading_components(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their vectors (columns) of the matrix that ``product`` multiplies blocks by.

    The block holds half as many directions again as are wanted. ``low`` to ``high``
    is the unwanted range: it ends at the block's least value, and begins where
    the values seen so far, less their error, allow it to.
    """
    wanted = min(wanted, dims)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, min(dims, wanted + (wanted + 1) // 2))))[0]
    low, best, stuck = np.inf, np.inf, 0
    while True:
        image = product(block)
        value, turn = np.linalg.eigh(block.T @ image)
        value, turn = value[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * value, axis=0)
        worst = error[:wanted].max()
        if worst <= PRECISION * max(value[0], 0) or value[0] <= 0:
            return value[:wanted], block[:, :wanted]
        stuck = stuck + 1 if worst > best / 2 else 0
        if stuck == 20:
            raise ArithmeticError(f"components are certified to {worst / value[0]:.1e} only")
        best = min(best, worst)
        low, high = max(0.0, min(low, (value - error).min())), value[-1]
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-3 * high, PRECISION * value[0])
        reach = half / (value[0] - middle)  # scales the recurrence so that the first component keeps its length
        before, factor = block, reach
        now = (image - middle * block) * (factor / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / reach - factor)
            before, now = now, 2 * following / half * (product(now) - middle * now) - factor * following * before
            factor = following
        block = np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, components: int = 32, offset: int = 0) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every vector and component.

    Entries ``c`` are used as whole numbers, ``floor(64 * c) + offset``. ``deviation``
    is the sum of squares of ``n * x - sums``, ``explained`` the component's part of
    the whole variance, and ``identity_error`` how far the covariance of all whitened
    vectors is from the identity at most.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("c")).where(
        f"size(c) > 0 and forall(c, v -> v is not null and not isnan(v) and abs(v) <= {LARGEST})")
    rows = kept_on_disk(rows.select("vec_id", F.transform("c", lambda v: F.floor(v * GRID) + F.lit(offset).cast("bigint")).alias("x")))
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sizes = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims, n = sizes
    rows = rows.where(F.size("x") == dims)
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).orderBy("pos").collect()
    fit = Fit(n, [int(r.s) for r in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            x = fit.centred(batch)
            return x.T @ (x @ block)
        return summed(rows, part, block.shape) / n

    whole = summed(rows, lambda batch: np.square(fit.centred(batch)).sum(keepdims=True), (1, 1))[0, 0] / n
    value, vector = leading_components(product, dims, components)
    real = value > 10 * PRECISION * max(value[0], 0)
    value, scaled = value[real], vector[:, real] / np.sqrt(value[real])
    k = len(value)

    def spread_of_whitened(batch: pa.RecordBatch) -> np.ndarray:
        w = fit.centred(batch) @ scaled
        return w.T @ w
    off = float(np.abs(summed(rows, spread_of_whitened, (k, k)) / n - np.eye(k)).max(initial=0.0))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            d = fit.spread(batch)
            exact = d if np.square(d.astype(float)).sum(axis=1).max(initial=0) < 2 ** 62 else d.astype(object)
            deviation = pa.array(map(Decimal, (exact * exact).sum(axis=1).tolist()), pa.decimal128(38, 0))
            each, size = np.repeat(np.arange(len(d)), k), len(d) * k
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(d))),
                "n": pa.array(np.full(size, n)), "deviation": deviation.take(pa.array(each)), "whitened": pa.array((d / n @ scaled).ravel()),
                "explained": pa.array(np.tile(value / whole, len(d))), "identity_error": pa.array(np.full(size, off))})

    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInArrow(finish, schema)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all embeddings; a deviation too large for a bigint is null."""
    out = whiten(read_table(spark, data_dir, "embeddings"), components=32, offset=1_000_000)
    return out.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
