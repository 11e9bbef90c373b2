"""Centroid clustering of integer vectors, with exact distances behind a bound from rotated coordinates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import materialize

#: Integer components are held within this size, so that squared distances of 64 of them fit a long.
LARGEST = 1 << 27
#: Leading rotated coordinates that the bound compares.
LEADING = 12
#: The bound is taken this much lower, relative to the vectors' lengths, against rounding.
SLACK = 1e-9


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """(id, vector) of rows with ``size`` finite components, each turned into floor(scale * x)."""
    inf = float("inf")
    sound = (F.size(vector_col) == size) & F.forall(
        vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < inf), F.lit(False)))
    # held within LARGEST before the cast, which larger values would not survive
    whole = F.transform(vector_col, lambda x: F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.greatest(
            F.lit(-2.0 * LARGEST), F.least(F.lit(2.0 * LARGEST), scale * x.cast("double")))))).cast("int"))
    return vectors.where(sound).select(F.col(id_col).alias("id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors with the smallest sha256 of ``seed``, a colon and their id, in that order.

    Rows that share an id follow each other by components; rows without an id come last.
    """
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def rotation(vectors: DataFrame, size: int, leading: int = LEADING) -> np.ndarray:
    """The directions of highest variance, one per column."""
    leading = min(leading, size)
    if len(vectors.take(2)) < 2:  # no variance: any directions bound the distance as well
        return np.eye(size, leading)
    found = PCA(k=leading, inputCol="v", outputCol="w").fit(
        vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("v")))
    return found.pc.toArray()


def _rotated(whole: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates, and the length of what they leave of each vector."""
    lead = whole @ axes
    rest = (whole.astype(np.float64) ** 2).sum(1) - (lead ** 2).sum(1)
    return lead, np.sqrt(np.maximum(rest, 0))


def _matrix(column: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(dtype)


def with_rotated(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add ``lead``, the leading rotated coordinates, and ``rest``, the length of the remainder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead, rest = _rotated(_matrix(batch.column(1), len(axes), np.int64), axes)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(lead), pa.list_(pa.float64())), pa.array(rest)],
                    ["id", "vector", "lead", "rest"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id {id_type}, vector array<int>, lead array<double>, rest double")


def nearest(whole: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            centre_lead: np.ndarray, centre_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller one) and the squared distance.

    The squared distance of the leading coordinates plus the squared difference of the
    remainders' lengths never exceeds the true one. Centroids whose bound lies above the
    exact distance to the most promising centroid are passed over.
    """
    rows = np.arange(len(whole))
    low = ((lead[:, None, :] - centre_lead) ** 2).sum(2) + (rest[:, None] - centre_rest) ** 2
    guess = low.argmin(1)
    upper = ((whole - centroids[guess]) ** 2).sum(1)
    length = (lead ** 2).sum(1) + rest ** 2
    slack = SLACK * (length[:, None] + (centre_lead ** 2).sum(1) + centre_rest ** 2 + 1)
    row, centre = np.nonzero(low - slack <= upper[:, None])
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[rows, guess] = upper
    exact[row, centre] = ((whole[row] - centroids[centre]) ** 2).sum(1)
    cluster = exact.argmin(1)
    return cluster, exact[rows, cluster]


def _assign(rotated: DataFrame, centroids: np.ndarray, axes: np.ndarray, schema: str,
            emit: Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``emit`` over (ids, vectors, clusters, distances) of each batch."""
    centre_lead, centre_rest = _rotated(centroids, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for at in range(0, batch.num_rows, 2048):
                    part = batch.slice(at, 2048)
                    whole = _matrix(part.column(1), len(axes), np.int64)
                    yield part.column(0), whole, *nearest(
                        whole, _matrix(part.column(2), axes.shape[1], np.float64),
                        part.column(3).to_numpy(zero_copy_only=False), centroids, centre_lead, centre_rest)
        return emit(found())

    return rotated.mapInArrow(run, schema)


def moved_centroids(rotated: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The floored means of the vectors nearest to each centroid; centroids without vectors stay.

    Each task sends one row per centroid and component; only their totals reach the driver.
    """
    k, size = centroids.shape

    def sums(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, whole, cluster, _ in found:
            np.add.at(total, cluster, whole)
            count += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
             pa.array(total[used].ravel()), pa.array(np.repeat(count[used], size))], ["cluster", "place", "total", "n"])

    moved = centroids.copy()
    parts = _assign(rotated, centroids, axes, "cluster bigint, place bigint, total bigint, n bigint", sums)
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.cluster, row.place] = row.total // row.n
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 16,
                    rounds: int = 3, size: int = 64, scale: int = 64, seed: str = "1") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every sound vector.

    Vectors of another length than ``size``, or with null or non-finite components, have no
    row. Components become integers floor(``scale`` * x), so every distance, mean and tie is
    exact and the same on any cluster; values beyond 2**27 are held there. A vector as near
    to two centroids goes to the smaller number. Repeated rows and ids count as often as they
    occur; a null id is kept. With fewer vectors than ``k`` there are as many centroids as
    vectors, and an empty table gives an empty one. An inertia beyond a long is null.
    Other columns are not read.
    """
    whole = integer_vectors(vectors, id_col, vector_col, size, scale)
    axes = rotation(whole, size)
    rotated = materialize(with_rotated(whole, axes))
    centroids = first_centroids(rotated, k, seed).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(rotated, centroids, axes)

    def rows(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in found:
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    assigned = materialize(_assign(rotated, centroids, axes, f"id {id_type}, cluster int, distance bigint", rows))
    inertia = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    told = vectors.sparkSession.createDataFrame(
        [(c, fits(n), fits(sum(inertia.values())), centroids[c].tolist()) for c, n in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(told), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
