"""K-means on whole numbers, exact at any scale, by bit planes.

The 64 components of a vector are stored as bit planes: plane i is one 64-bit
word with bit i of every component. The dot product of two vectors is then a
weighted sum of population counts of ANDed planes, a whole number without
rounding, and so is the squared distance. Tasks read the packed planes, assign
their vectors, and return one row of sums per centroid component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.llm.checkpoints import checkpointed

#: Components of a vector: the bits of a plane.
WIDTH = 64
#: Components beyond plus or minus this, after scaling, would overflow a squared distance.
LARGEST = 1 << 27
#: Vectors handled at once.
SLICE = 2048


def planes_of(values: np.ndarray, count: int) -> np.ndarray:
    """``count`` planes for each row of non-negative whole numbers."""
    bits = (values[:, None, :] >> np.arange(count)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def values_of(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``planes_of`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npd,p->nd", bits, 1 << np.arange(planes.shape[1]), dtype=np.int64)


def squared_distances(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between every vector and every centroid, both as planes."""
    count = planes.shape[1]

    def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total = 0
        for i in range(count):
            for j in range(count):
                total = total + (np.bitwise_count(left[..., i] & right[..., j]).astype(np.int64) << (i + j))
        return total

    dots = products(planes[:, None, :], centroids[None, :, :])
    return products(planes, planes)[:, None] - 2 * dots + products(centroids, centroids)[None, :]


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id, vector``: components times ``scale``, rounded down; rows without 64 finite components are left out.

    Vectors with a component too large for exact distances are left out too.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double") * scale)
    usable = (F.size(vector_column) == WIDTH) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return vectors.where(usable).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x)).alias("vector"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def pack(whole: DataFrame, lowest: int, count: int) -> DataFrame:
    """``id, planes``: the vectors less ``lowest``, in ``count`` planes."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH) - lowest
            packed = planes_of(values, count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in packed], pa.binary())], names=["id", "planes"])

    return whole.mapInArrow(apply, f"id {whole.schema['id'].dataType.simpleString()}, planes binary")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Slices of a packed table with each vector's planes, nearest centroid and distance."""
    for batch in _slices(batches):
        planes = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8").reshape(batch.num_rows, -1)
        distances = squared_distances(planes, centroids)
        nearest = distances.argmin(axis=1)
        yield batch, planes, nearest, distances[np.arange(len(nearest)), nearest]


def cluster_sums(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster, position, total, rows`` over the vectors nearest to each centroid."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
        for _, planes, nearest, _ in _assigned(batches, centroids):
            order = np.argsort(nearest, kind="stable")
            found, starts = np.unique(nearest[order], return_index=True)
            totals[found] += np.add.reduceat(values_of(planes)[order], starts, axis=0)
            rows += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, WIDTH)), pa.array(np.tile(np.arange(WIDTH), len(used))),
            pa.array(totals[used].ravel()), pa.array(np.repeat(rows[used], WIDTH))],
            names=["cluster", "position", "total", "rows"])

    sums = packed.mapInArrow(apply, "cluster long, position long, total long, rows long")
    return sums.groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))


def assign(packed: DataFrame, centroids: np.ndarray, lowest: int) -> DataFrame:
    """``id, cluster, distance, centroid_sha256`` of every packed vector."""
    digests = pa.array([hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
                        for row in (values_of(centroids) + lowest).tolist()], pa.string())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest, pa.int32()), pa.array(distances), digests.take(pa.array(nearest))],
                names=["id", "cluster", "distance", "centroid_sha256"])

    kind = packed.schema["id"].dataType.simpleString()
    return packed.mapInArrow(apply, f"id {kind}, cluster int, distance long, centroid_sha256 string")


def cluster(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = 40,
            rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """The nearest centroid of every vector after ``rounds`` of k-means, with exact squared distances.

    Components count in steps of 1/``scale``. The first centroids are the
    vectors whose ids have the smallest hashes; centroids are rounded down after
    each round, and one without vectors stays. With fewer vectors than
    ``clusters``, each begins as a centroid; equal centroids leave all their vectors to
    the first. Vectors that aren't 64 finite numbers, or hold one of 2**27 steps
    or more, get no row. Repeated rows and ids count one by one.

    Columns: the id, ``cluster``, ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond the
    range of a long) and ``centroid_sha256``.
    """
    whole = whole_vectors(vectors, id_column, vector_column, scale)
    lowest, highest = whole.select(F.array_min("vector").alias("a"), F.array_max("vector").alias("b")).agg(
        F.min("a"), F.max("b")).first()
    lowest, highest = lowest or 0, highest or 0
    count = max(int(highest - lowest).bit_length(), 1)
    packed = checkpointed(pack(whole, lowest, count))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(F.asc_nulls_last(hashed), "planes").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(bytes(r.planes) for r in first), "<u8").reshape(-1, count)
    if len(centroids):
        for _ in range(rounds):
            means = values_of(centroids)
            for row in cluster_sums(packed, centroids).collect():  # at most clusters x 64 rows
                means[row.cluster, row.position] = row.total // row.rows
            centroids = planes_of(means, count)
    assigned = checkpointed(assign(packed, centroids, lowest))
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance")).first()[0]
    return assigned.join(inertia, "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia",
        F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
