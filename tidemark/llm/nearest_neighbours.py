"""Approximate nearest neighbours by adaptive dimension scans of inverted lists.

Vectors are assigned to the nearest of a set of centroids, and a query scans the lists of its nearest
centroids.  In many dimensions its neighbours are spread over a share of all lists that hardly shrinks as the
table grows, so it scans a share of the lists, not a number.  Every task holds a part of each list, so a list
of any length is spread evenly and a query goes once to each task, however many lists it scans.  All vectors are turned by one random rotation, after which any first d of D dimensions are a fair
sample of a distance.  The scan goes through the dimensions in column blocks and drops a candidate as soon as
a hypothesis test on its partial distance says that it is farther than the neighbours found so far.  Those
that remain are measured exactly, on the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The index is fitted on at most this many vectors, those with the smallest hash of their id.
TRAINING_VECTORS = 20_000
LIST_SIZE = 250
MOST_LISTS = 4096
#: A query scans this share of the lists, but at least so many.
PROBED_SHARE = 0.6
LEAST_PROBES = 40
#: The vectors are dealt into so many parts, or more where a part would get longer than this.
PARTS = 64
PART_SIZE = 50_000
BLOCK = 16
#: Strictness of the test: a larger value keeps more candidates.
CONFIDENCE = 2.1


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """K-means from evenly spaced starts; an empty cluster keeps its centre."""
    distinct = np.unique(sample, axis=0)
    centres = distinct[np.random.default_rng(3).permutation(len(distinct))[:lists]].astype(float)
    for _ in range(rounds):
        own = _distances(distinct, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, distinct)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def scan(query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, turned: np.ndarray,
         ids: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and exact distances of the ``k`` nearest vectors among the rows ``alive``."""
    dims = len(query)
    partial = np.zeros(len(alive))
    bound = np.inf
    for at in range(0, dims, BLOCK):
        gap = turned[alive, at:at + BLOCK] - turned_query[at:at + BLOCK]
        partial = partial + (gap * gap).sum(axis=1)
        seen = min(at + BLOCK, dims)
        if len(alive) > k and seen < dims:
            if at == 0:
                first = alive[np.argpartition(partial, k - 1)[:k]]
                bound = ((vectors[first] - query) ** 2).sum(axis=1).max()
            keep = partial * dims / seen <= bound * (1 + CONFIDENCE / np.sqrt(seen)) ** 2
            alive, partial = alive[keep], partial[keep]
    exact = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[alive], exact))[:k]
    return alive[order], exact[order]


def _as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", probed_share: float = PROBED_SHARE) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; ties go to the
    smaller id.  Vectors that are null, zero or have null or non-finite components take no part, nor do those
    of another length than the first id's.  With ``k`` or fewer candidates in all, a query gets all of them.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(F.col("vector")))
    about = rows.agg(F.count("*").alias("n"), F.min_by(F.size("vector"), "id").alias("dims")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not about["n"]:
        return spark.createDataFrame([], result)
    dims = about["dims"]
    rows = rows.where(F.size("vector") == dims)
    sample = rows.select("vector", F.xxhash64("id").alias("h"), "id").orderBy("h", "id").limit(TRAINING_VECTORS)
    lists = int(np.clip(about["n"] // LIST_SIZE, 1, MOST_LISTS))
    centres = fit_centroids(_as_matrix(sample.select("vector").toArrow().column(0)), lists)

    probes = min(lists, max(LEAST_PROBES, math.ceil(probed_share * lists)))
    parts = max(PARTS, math.ceil(about["n"] / PART_SIZE))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = _distances(_as_matrix(batch.column("vector")), centres)
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            scanned = np.zeros((len(asks), len(centres)), dtype=bool)
            np.put_along_axis(scanned, np.argsort(far[asks], axis=1)[:, :probes], True, axis=1)
            bits = np.full(len(far), None, dtype=object)
            for row, packed in zip(asks, np.packbits(scanned, axis=1)):
                bits[row] = packed.tobytes()
            yield pa.record_batch([*batch.columns[:2], pa.array(far.argmin(axis=1).astype(np.int32)), pa.array(bits, pa.binary())],
                                  names=["id", "vector", "list", "probes"])

    # ``probes`` has a bit for each list, so at most MOST_LISTS; only queries have it.
    placed = rows.mapInArrow(assign, "id long, vector array<double>, list int, probes binary").checkpoint()
    stored = placed.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "vector", "list",
                           F.lit(None).cast("binary").alias("probes"))
    asking = placed.where("probes IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector", "list", "probes")
    turn = rotation(dims)

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("probes").is_valid().to_numpy()
        ids, matrix = group.column("id").to_numpy(), _as_matrix(group.column("vector"))
        own, data, place = ids[~asks], matrix[~asks], group.column("list").to_numpy()[~asks]
        turned, out = matrix @ turn, []
        turned_data = turned[~asks]
        for query, vector, turned_vector, bits in zip(ids[asks], matrix[asks], turned[asks],
                                                      group.column("probes").drop_null().to_pylist()):
            scanned = np.unpackbits(np.frombuffer(bits, dtype=np.uint8)).astype(bool)
            alive = np.flatnonzero(scanned[place] & (own != query))
            found, far = scan(vector, turned_vector, data, turned_data, own, alive, k)
            out += [(query, own[i], d) for i, d in zip(found, far)]
        queries, near, far = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(far, pa.float64())})

    found = stored.union(asking).groupBy("part").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
