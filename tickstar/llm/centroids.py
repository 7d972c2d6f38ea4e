"""Exact k-means clustering of integer vectors, with heaps of bounds.

For every vector the gap is known by which its own centroid was nearer than any other when it
was last compared. When centroids move, a gap shrinks by at most its own centroid's step plus
the longest step of another one. Each cluster adds up these losses and keeps its vectors in a
heap, ordered by gap plus the losses before it was measured. A round pops the vectors whose gap
is used up and compares only those with all centroids again; the others stay where they are.

Vectors stay in blocks on the executors. Only centroids and sums of moved vectors travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.tables import read, stored

# Up to this size of a component, float64 holds all sums of squares below exactly.
LARGEST = 1 << 22
# Gaps this small may be rounding errors of the bounds.
_ROUNDING = 1e-6

Heaps = list[list[tuple[float, int]]]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all centroids; both hold integers as float64."""
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(axis=1)


def compare(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every point's nearest centroid, the first of equals, and how much nearer it is than the next."""
    distances = squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(points), np.inf)
    two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2])
    return nearest, two[:, 1] - two[:, 0]


def reassign(points: np.ndarray, heaps: Heaps, centroids: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """Pop the vectors whose gap is used up and push them where they belong now.

    Returns, for every cluster, the sums of the components and the number of vectors gained.
    """
    rows, left = [], []
    for cluster, heap in enumerate(heaps):
        used_up = losses[cluster] + _ROUNDING
        while heap and heap[0][0] <= used_up:
            rows.append(heappop(heap)[1])
            left.append(cluster)
    gained = np.zeros((len(centroids), points.shape[1] + 1), dtype=np.int64)
    if rows:
        popped = points[rows]
        nearest, gaps = compare(popped, centroids)
        for cluster, key, row in zip(nearest.tolist(), (gaps + losses[nearest]).tolist(), rows, strict=True):
            heappush(heaps[cluster], (key, row))
        moved = nearest != left
        changes = np.column_stack([popped[moved], np.ones(moved.sum())]).astype(np.int64)
        np.add.at(gained, nearest[moved], changes)
        np.subtract.at(gained, np.array(left)[moved], changes)
    return gained


def _heaps_as_columns(heaps: Heaps) -> list[pa.Array]:
    entries = [entry for heap in heaps for entry in heap]
    return [pa.array([[key for key, _ in entries]], pa.list_(pa.float64())), pa.array([[row for _, row in entries]], pa.list_(pa.int32())),
            pa.array([list(map(len, heaps))], pa.list_(pa.int32()))]


def _heaps_of(block: dict) -> Heaps:
    keys, rows, sizes = (block[name].values.to_numpy() for name in ("gaps", "rows", "sizes"))
    bounds = [0, *np.cumsum(sizes).tolist()]
    entries = list(zip(keys.tolist(), rows.tolist(), strict=True))
    return [entries[a:b] for a, b in zip(bounds, bounds[1:])]


def _block(points: np.ndarray, heaps: Heaps, keys: pa.Array, gained: np.ndarray) -> pa.RecordBatch:
    """One row with a block of vectors and their heaps."""
    keys = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
    return pa.RecordBatch.from_arrays(
        [keys, pa.array([points.astype(np.int32).tobytes()]), *_heaps_as_columns(heaps), pa.array([gained.ravel().tolist()], pa.list_(pa.int64()))],
        ["keys", "points", "gaps", "rows", "sizes", "gained"])


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[np.ndarray, Heaps, pa.Array]]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            points = np.frombuffer(block["points"].as_py(), dtype=np.int32).reshape(-1, dimensions).astype(np.float64)
            yield points, _heaps_of(block), block["keys"].values


def _usable(vector: Column, dimensions: int) -> Column:
    """Whether the vector has exactly so many components, all of them finite numbers."""
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def clustered(vectors: DataFrame, clusters: int, rounds: int, seed: int, dimensions: int = 64, scale: int = 256,
              key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector: key, cluster and its squared distance from the cluster's centroid.

    A vector is usable if it has exactly ``dimensions`` components, none null or non-finite;
    the others are left out. A component x counts as the integer floor(scale * x); beyond
    +-2^22 the job fails, since distances would not be exact. The first centroids are the
    vectors with the smallest SHA-256 of "seed:key". Every round assigns all vectors to the
    nearest centroid (of equals, the first) and then moves each centroid to the floor of the
    mean of its vectors; one without vectors stays. At last all are assigned once more.
    With fewer vectors than ``clusters`` each starts one; repeated rows count as often as
    they occur; an empty table gives no rows. Further columns: cluster_inertia and inertia,
    the distances' sums over the cluster and over all, and centroid_sha256, the digest of the
    centroid's components as decimal integers joined by commas.
    """
    usable = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    usable = usable.where(_usable(F.col("vector"), dimensions))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(digest, "vector").limit(clusters).collect()
    key_type = usable.schema["key"].dataType.simpleString()
    centroids = np.floor(np.array([r.vector for r in first], dtype=np.float64).reshape(-1, dimensions) * scale)
    state_schema = (f"keys array<{key_type}>, points binary, gaps array<double>, rows array<int>, sizes array<int>, gained array<long>")

    def begin(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                points = np.floor(values.reshape(-1, dimensions) * scale)
                if np.abs(points).max(initial=0) > LARGEST:
                    raise ValueError(f"a component times {scale} exceeds {LARGEST}")
                nearest, gaps = compare(points, centroids)
                heaps: Heaps = [[] for _ in centroids]
                for row, (cluster, gap) in enumerate(zip(nearest.tolist(), gaps.tolist(), strict=True)):
                    heaps[cluster].append((gap, row))
                for heap in heaps:
                    heapify(heap)
                gained = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
                np.add.at(gained, nearest, np.column_stack([points, np.ones(len(points))]).astype(np.int64))
                yield _block(points, heaps, batch.column("key"), gained)
        return run

    def proceed(centroids: np.ndarray, losses: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for points, heaps, keys in _blocks(batches, dimensions):
                gained = reassign(points, heaps, centroids, losses)
                yield _block(points, heaps, keys, gained)
        return run

    def finish(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for points, heaps, keys in _blocks(batches, dimensions):
                cluster = np.zeros(len(points), dtype=np.int32)
                for number, heap in enumerate(heaps):
                    cluster[[row for _, row in heap]] = number
                away = points - centroids[cluster]
                yield pa.RecordBatch.from_arrays([keys, pa.array(cluster), pa.array((away * away).sum(axis=1).astype(np.int64))],
                                                 ["key", "cluster", "distance"])
        return run

    # Kept on the executors' disks; what a lost one held is computed again from the table.
    state = usable.mapInArrow(begin(centroids), state_schema).persist(StorageLevel.DISK_ONLY)
    totals = np.zeros((len(centroids), dimensions + 1), dtype=object)
    losses = np.zeros(len(centroids))
    for _ in range(rounds):
        for r in state.select(F.posexplode("gained")).groupBy("pos").agg(F.sum("col").alias("gained")).collect():
            totals[divmod(r.pos, dimensions + 1)] += r.gained
        moved = np.array([[s // n for s in sums] if n else old for (*sums, n), old in zip(totals, centroids)]).reshape(-1, dimensions).astype(np.float64)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        others = [max((*steps[:i], *steps[i + 1 :]), default=0.0) for i in range(len(steps))]
        centroids, losses = moved, losses + steps + np.array(others)
        previous, state = state, state.mapInArrow(proceed(centroids, losses), state_schema).persist(StorageLevel.DISK_ONLY)
        state.count()
        previous.unpersist()
    placed = stored(state.mapInArrow(finish(centroids), f"key {key_type}, cluster int, distance long"), "clustered-vectors")
    state.unpersist()

    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    about = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    described = placed.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark, data_dir: str) -> DataFrame:
    """All usable embeddings in 40 clusters, after five rounds."""
    return clustered(read(spark, data_dir, "embeddings"), clusters=40, rounds=5, seed=2)
