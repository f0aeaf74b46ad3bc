"""Whitening of embeddings through the distinct vectors of a table.

Vectors are rounded to a grid and equal ones grouped, so all arithmetic runs once per distinct vector, with the
number of its rows as weight.  Sums are exact integers; the covariance is a weighted product of centred
vectors, summed over tasks.  Every distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir, shuffle_partitions

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
#: Components whose variance is below this share of the whole are rounding noise and left out.
LEAST_SHARE = 1e-13
#: Values beyond this size are drawn to it, so that they stay 64-bit integers.
_LARGEST = float(1 << 61)
_SAFE = 1 << 62


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``projection`` maps centred vectors to whitened ones."""

    n: int
    sums: list[int]
    weight: int
    projection: np.ndarray
    explained: list[float]

    def numerators(self, x: np.ndarray) -> np.ndarray:
        """``weight * x - sums`` without rounding; Python integers where 64 bits could overflow."""
        largest = int(np.abs(x).max(initial=0)) * self.weight + max(map(abs, self.sums), default=0)
        if largest < _SAFE:
            return x * self.weight - np.array(self.sums, dtype=np.int64)
        return x.astype(object) * self.weight - np.array(self.sums, dtype=object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.numerators(x) / self.weight).astype(np.float64)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``weight * x`` from ``sums``; None beyond 64 bits."""
        far = self.numerators(x)
        if far.dtype == object or int(np.abs(far).max(initial=0)) ** 2 * far.shape[1] >= _SAFE:
            exact = (far.astype(object) ** 2).sum(axis=1)
            return [int(v) if v < 1 << 63 else None for v in exact]
        return (far * far).sum(axis=1).tolist()


def on_grid(vector: Column) -> Column:
    """Every entry as a whole number of 1/64, moved up by a million."""
    steps = lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(_LARGEST)), F.lit(-_LARGEST)))
    return F.transform(vector, lambda c: steps(c) + SHIFT)


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=dtype).reshape(len(column), width)


def _summed(frame: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: pa.DataType) -> list:
    """Sum the arrays of ``size`` numbers that ``partial`` makes of each batch; only the sums reach the driver."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(batch) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.record_batch({"at": pa.array(range(size), pa.int32()), "part": pa.array(total.tolist(), kind)})

    name = "double" if kind == pa.float64() else "decimal(38,0)"
    parts = frame.mapInArrow(add_up, f"at int, part {name}").groupBy("at").agg(F.sum("part").alias("sum"))
    return [row["sum"] for row in parts.orderBy("at").collect()]


def _covariance(frame: DataFrame, vectors: Callable[[pa.RecordBatch], np.ndarray], size: int, weight: int) -> np.ndarray:
    """Weighted covariance of ``vectors``, which are centred already; what rounding left of their mean is taken off."""

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        rows = vectors(batch)
        rows = np.hstack([rows, np.ones((len(rows), 1))])
        return (rows.T @ (rows * np.asarray(batch["weight"], dtype=np.float64)[:, None])).ravel()

    total = np.array(_summed(frame, scatter, (size + 1) ** 2, pa.float64())).reshape(size + 1, size + 1) / weight
    return total[:size, :size] - np.outer(total[:size, size], total[size, :size])


def _fit(distinct: DataFrame, width: int, components: int) -> Whitening | None:
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = _matrix(batch["x"], width, np.int64), np.asarray(batch["weight"], dtype=np.int64)
        if int(np.abs(x).max()) * int(weight.sum()) >= _SAFE:
            x, weight = x.astype(object), weight.astype(object)
        return np.append(weight @ x, weight.sum()).astype(object)

    *totals, weight = map(int, _summed(distinct.select("x", "weight"), sums, width + 1, pa.decimal128(38, 0)))
    n = distinct.agg(F.sum("copies")).first()[0]
    plain = Whitening(n, totals, weight, np.empty((width, 0)), [])
    spread = _covariance(distinct.select("x", "weight"), lambda b: plain.centred(_matrix(b["x"], width, np.int64)), width, weight)
    values, axes = np.linalg.eigh((spread + spread.T) / 2)
    whole = float(np.trace(spread))
    kept = [i for i in range(width - 1, -1, -1) if values[i] > LEAST_SHARE * whole][:components]
    return Whitening(n, totals, weight, axes[:, kept] / np.sqrt(values[kept]), [float(values[i]) / whole for i in kept])


def _keys(x: str) -> list[Column]:
    """128 bits that stand for a vector in joins."""
    return [F.xxhash64(x).alias("k1"), F.xxhash64(F.lit(1), x).alias("k2")]


def whiten(frame: DataFrame, components: int = COMPONENTS, weights: str = "copies", id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Whitened vectors: ``id_col, n, deviation, whitened, explained, identity_error`` for every usable row.

    ``whitened`` and ``explained`` hold one entry for each of the first ``components`` principal components, by
    falling variance; ``explained`` is its share of the variance.  ``deviation`` is the squared distance of n
    times the vector from the sum of all n (null beyond 64 bits).  ``identity_error`` says how far the covariance
    of the result is from the identity.  With ``weights="one"`` distinct vectors count once in the fit.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are vectors of
    another length than most (of equally frequent lengths the longest stays).  Directions without variance have
    no component: equal vectors only give empty arrays.  Repeated ids keep a row each; other columns are ignored.
    """
    if weights not in ("copies", "one"):
        raise ValueError(f"weights must be 'copies' or 'one', not {weights!r}")
    spark = frame.sparkSession
    schema = (f"`{id_col}` {frame.schema[id_col].dataType.simpleString()}, n long, deviation long, whitened array<double>, "
              "explained array<double>, identity_error double")
    usable = frame.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(
        "v is not null and size(v) > 0").where(
        ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    lengths = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    width = lengths["width"]
    rows = usable.where(F.size("v") == width).select("id", on_grid(F.col("v")).alias("x"))

    path = fresh_dir(spark, "distinct-vectors")
    rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).write.parquet(path)
    distinct = spark.read.parquet(path).withColumn("weight", F.col("copies") if weights == "copies" else F.lit(1).cast("long"))
    model = _fit(distinct, width, components)
    # The distance is always from the sum over all rows, whatever the fit's weights.
    everyone = model if weights == "copies" else _fit(distinct.withColumn("weight", F.col("copies")), width, 0)
    found = len(model.explained)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width, np.int64)
            white = model.centred(x) @ model.projection
            ends = pa.array(np.arange(len(x) + 1) * found, pa.int32())
            yield pa.record_batch({**{c: batch[c] for c in ("k1", "k2", "copies", "weight")},
                                   "deviation": pa.array(everyone.deviations(x), pa.int64()),
                                   "whitened": pa.ListArray.from_arrays(ends, pa.array(white.ravel()))})

    path = fresh_dir(spark, "whitened-vectors")
    distinct.select("x", "copies", "weight", *_keys("x")).mapInArrow(
        apply, "k1 long, k2 long, copies long, weight long, deviation long, whitened array<double>").write.parquet(path)
    white = spark.read.parquet(path)
    off = _covariance(white.select("whitened", "weight"), lambda b: _matrix(b["whitened"], found, np.float64), found,
                      model.weight) - np.eye(found)

    # A vector with more rows than a task's fair part is joined in several shares.  There are fewer such vectors
    # than tasks, so their list is small whatever the data.
    parts = shuffle_partitions(spark)
    shares = F.ceil(F.col("copies") * parts / model.n).cast("int")
    hot = white.select("k1", "k2", shares.alias("shares")).where("shares > 1")
    dealt = rows.select("id", *_keys("x")).join(F.broadcast(hot), ["k1", "k2"], "left").withColumn(
        "share", F.pmod(F.xxhash64("id"), F.coalesce("shares", F.lit(1))).cast("int"))
    copies = white.select("k1", "k2", "deviation", "whitened", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    return dealt.join(copies, ["k1", "k2", "share"]).select(
        F.col("id").alias(id_col), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained).cast("array<double>").alias("explained"),
        F.lit(float(np.abs(off).max(initial=0))).alias("identity_error"))
