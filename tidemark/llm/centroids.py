"""Exact centroid clustering that only looks again at vectors whose cluster may have changed.

Every vector keeps the gap between its distance to its own centroid and to the next
one.  Centroids that move eat into the gap by at most the sum of two moves: that of
its own and the farthest of the others.  Each cluster keeps a heap of its vectors'
gaps, offset by what its moves had eaten when they were put in, so the vectors whose
gap is used up are on top.  Only these are popped and compared with all centroids.

Vectors are integers and so are all sums and distances, hence results do not depend on
how the rows are spread.  They travel in blocks with their heaps; each round writes
the blocks to the shared folder and adds up only the vectors that changed cluster.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.llm.shared import written

BLOCK = 8192  # vectors in one row of the written blocks
LARGEST = 1 << 26  # components beyond this could overflow a 64-bit distance
_CHANGES = "changes array<struct<cluster:int,n:long,total:array<long>>>"
_BLOCKS = f"ids binary, vectors binary, width int, kind string, cluster binary, gap binary, heap binary, {_CHANGES}"


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors in blocks."""
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)
            if len(x) and (x.max() > LARGEST or x.min() < -LARGEST):
                raise ValueError(f"components must lie within {LARGEST} of 0")
            yield batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64), x


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)


class Heaps:
    """The vectors of a block by cluster, those whose gap runs out first on top."""

    def __init__(self, clusters: int, cluster: np.ndarray, gap: np.ndarray, order: np.ndarray):
        self.cluster, self.gap = cluster, gap
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        for c, key, row in zip(cluster[order].tolist(), gap[order].tolist(), order.tolist(), strict=True):
            self.heaps[c].append((key, row))  # in the order in which they were stored, so each list is a heap

    def expired(self, eaten: np.ndarray) -> np.ndarray:
        """Pop the rows whose gap is used up."""
        rows = []
        for heap, limit in zip(self.heaps, (eaten * (1 + 1e-9) + 1e-6).tolist(), strict=True):
            while heap and heap[0][0] <= limit:
                rows.append(heapq.heappop(heap)[1])
        return np.array(sorted(rows), np.int64)

    def put(self, rows: np.ndarray, x: np.ndarray, centroids: np.ndarray, eaten: np.ndarray) -> None:
        """Compare rows with all centroids and put each into the heap of the nearest, of several the first."""
        far = squared_distances(x[rows], centroids)
        nearest = far.argmin(1)
        own = far[np.arange(len(rows)), nearest]
        if len(centroids) > 1:
            far[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
            gap = np.sqrt(far.min(1)) - np.sqrt(own)
        else:
            gap = np.full(len(rows), math.inf)
        self.cluster[rows], self.gap[rows] = nearest, gap + eaten[nearest]
        for c, key, row in zip(nearest.tolist(), self.gap[rows].tolist(), rows.tolist(), strict=True):
            heapq.heappush(self.heaps[c], (key, row))

    def order(self) -> np.ndarray:
        return np.array([row for heap in self.heaps for _, row in heap], np.int32)


def _changes(x: np.ndarray, rows: np.ndarray, before: np.ndarray, after: np.ndarray, clusters: int) -> list[dict]:
    """What each cluster gained and lost; ``before`` is -1 for vectors that had no cluster."""
    out = []
    for c in range(clusters):
        came, left = rows[(after == c) & (before != c)], rows[(before == c) & (after != c)]
        if len(came) or len(left):
            out.append({"cluster": c, "n": len(came) - len(left), "total": (x[came].sum(0) - x[left].sum(0)).tolist()})
    return out


def _block(ids: np.ndarray, x: np.ndarray, heaps: Heaps, changes: list[dict]) -> pa.RecordBatch:
    small = x.astype(np.min_scalar_type(min(int(x.min()), -int(x.max()) - 1)))
    values = [ids.tobytes(), small.tobytes(), x.shape[1], small.dtype.str, heaps.cluster.astype(np.int32).tobytes(), heaps.gap.tobytes(), heaps.order().tobytes(), changes]
    kinds = [pa.binary(), pa.binary(), pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.struct({"cluster": pa.int32(), "n": pa.int64(), "total": pa.list_(pa.int64())}))]
    return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=["ids", "vectors", "width", "kind", "cluster", "gap", "heap", "changes"])


def _opened(batches: Iterator[pa.RecordBatch], clusters: int) -> Iterator[tuple[np.ndarray, np.ndarray, Heaps]]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, vectors, width, kind, cluster, gap, heap = (batch.column(c)[row].as_py() for c in ("ids", "vectors", "width", "kind", "cluster", "gap", "heap"))
            x = np.frombuffer(vectors, kind).astype(np.int64).reshape(-1, width)
            heaps = Heaps(clusters, np.frombuffer(cluster, np.int32).copy(), np.frombuffer(gap, np.float64).copy(), np.frombuffer(heap, np.int32))
            yield np.frombuffer(ids, np.int64), x, heaps


def clustered(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` for every row of ``(id, vector)``, and the final centroids.

    ``vectors`` hold arrays of integers, as long as those of ``starts``.  Each round
    puts every vector to the nearest centroid (squared Euclidean distance, of several
    the first) and moves each centroid that has vectors to their mean, rounded down.
    Then vectors are put to the nearest once more.  Repeated rows count again.
    """
    k, size = len(starts), len(starts[0])
    centroids = np.array(starts, np.int64)
    totals, counts, eaten = [[0] * size for _ in range(k)], [0] * k, np.zeros(k)
    none = np.zeros(k)

    def begin(batches, centroids=centroids):
        for ids, x in _packed(batches, size):
            rows = np.arange(len(x))
            heaps = Heaps(k, np.zeros(len(x), np.int64), np.zeros(len(x)), np.zeros(0, np.int64))
            heaps.put(rows, x, centroids, none)
            yield _block(ids, x, heaps, _changes(x, rows, np.full(len(x), -1), heaps.cluster, k))

    def advance(batches, centroids, eaten):
        for ids, x, heaps in _opened(batches, k):
            rows = heaps.expired(eaten)
            before = heaps.cluster[rows]
            heaps.put(rows, x, centroids, eaten)
            yield _block(ids, x, heaps, _changes(x, rows, before, heaps.cluster[rows], k))

    blocks = written(vectors.select("id", "vector").mapInArrow(begin, _BLOCKS), "vector-blocks")
    for _ in range(rounds):
        change = blocks.select(F.inline("changes")).select("cluster", "n", F.posexplode("total").alias("place", "part"))
        for c, place, n, part in change.groupBy("cluster", "place").agg(F.sum("n"), F.sum("part")).collect():  # clusters * size rows
            totals[c][place] += part
            counts[c] += n if place == 0 else 0
        moved = np.array([[t // counts[c] for t in totals[c]] if counts[c] else centroids[c].tolist() for c in range(k)], np.int64)
        step = np.sqrt(((moved - centroids) ** 2).sum(1).astype(float))
        others = np.array([np.delete(step, c).max(initial=0) for c in range(k)])
        centroids, eaten = moved, eaten + step + others
        blocks = written(blocks.mapInArrow(lambda b, m=moved, e=eaten: advance(b, m, e), _BLOCKS), "vector-blocks")

    def rows(batches, centroids=centroids):
        for ids, x, heaps in _opened(batches, k):
            apart = x - centroids[heaps.cluster]
            yield pa.record_batch([pa.array(ids), pa.array(heaps.cluster.astype(np.int32)), pa.array((apart * apart).sum(1))], names=["id", "cluster", "distance"])

    return blocks.mapInArrow(rows, "id long, cluster int, distance long"), centroids.tolist()


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Adds ``cluster_inertia`` and ``inertia``, the sums of ``distance``, and the cluster's ``centroid``."""
    spark = assigned.sparkSession
    sums = {c: s for c, s in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row per cluster
    total = sum(sums.values())
    known = [Row(cluster=c, cluster_inertia=s, inertia=total, centroid=centroids[c]) for c, s in sorted(sums.items())]
    per_cluster = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(per_cluster), "cluster")
