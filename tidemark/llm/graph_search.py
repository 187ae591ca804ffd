"""Approximate nearest neighbours by inner product: a pruned directed graph per shard, searched with a beam.

Equal vectors are one point with a list of ids, so a very common vector is no dense
clump in the graph.  Points are dealt into shards of bounded size.  A task builds the
graph of its shard in memory: each point searches the graph so far for neighbours,
keeps those that no kept one is clearly closer to, and is offered to them in return.
Then every query is searched in every shard, block by block, and the best of all shards
are merged.

Inner products are turned into distances by one more coordinate, which gives all points
of a shard equal length; the order of results stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import written

DEGREE = 32  # edges kept per point
BUILD_BEAM = 64
SEARCH_BEAM = 100
RELAXED = 1.2  # an edge goes when a kept neighbour is this many times closer to its end
AT_ONCE = 4  # points of a beam that are expanded together
SHARD_POINTS = 5_000
LARGEST_SHARD = 200_000  # 50 MB of vectors with 64 components
MOST_SHARDS = 64  # unless shards would exceed LARGEST_SHARD
QUERY_BLOCK = 512


class Graph:
    """A directed graph over the rows of ``points`` in which greedy walks end near their aim."""

    def __init__(self, points: np.ndarray):
        self.x = np.ascontiguousarray(points, np.float32)
        self.size = (self.x**2).sum(1)
        n = len(self.x)
        self.out = np.full((n, DEGREE), -1, np.int32)
        centre = self.x.mean(0)
        first = int(((self.x - centre) ** 2).sum(1).argmin())
        order = np.random.default_rng(n).permutation(n)
        order = np.concatenate([[first], order[order != first]])
        self.starts = order[:1]
        done = 1
        while done < n:
            new = order[done : done + min(max(1, done), 1024)]
            near, far = self.search(self.x[new], BUILD_BEAM)
            self.out[new] = self._pruned(near, far + self.size[new][:, None])
            self._offer(new)
            done += len(new)
            self.starts = order[: min(8, done)]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` points nearest to each query that a greedy walk finds, nearest first; -1 where there are fewer."""
        near = np.full((len(queries), beam), -1, np.int32)
        far = np.full((len(queries), beam), np.inf, np.float32)
        near[:, : len(self.starts)] = self.starts[:beam]
        far[:, : len(self.starts)] = self._distance(queries, np.broadcast_to(self.starts, (len(queries), len(self.starts))))
        open_ = near >= 0
        active = np.arange(len(queries))
        while len(active):
            a_near, a_far, a_open = near[active], far[active], open_[active]
            pick = np.argsort(np.where(a_open, a_far, np.inf), axis=1, kind="stable")[:, :AT_ONCE]
            chosen = np.take_along_axis(a_near, pick, 1)
            chosen = np.where(np.take_along_axis(a_open, pick, 1), chosen, -1)
            np.put_along_axis(a_open, pick, False, 1)
            found = np.where(chosen[:, :, None] >= 0, self.out[chosen], -1).reshape(len(active), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            gap = self._distance(queries[active], found)
            gap[(found < 0) | (gap >= a_far[:, -1:])] = np.inf
            best = np.argpartition(gap, min(beam, gap.shape[1]) - 1, axis=1)[:, :beam] if gap.shape[1] > beam else np.broadcast_to(np.arange(gap.shape[1]), gap.shape)
            found, gap = np.take_along_axis(found, best, 1), np.take_along_axis(gap, best, 1)
            known = np.sort(a_near, axis=1)  # a point that is in the beam already does not enter again
            gap[_member(found, known)] = np.inf
            all_near, all_far = np.concatenate([a_near, found], 1), np.concatenate([a_far, gap], 1)
            all_open = np.concatenate([a_open, gap < np.inf], 1)
            keep = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            near[active], far[active] = np.take_along_axis(all_near, keep, 1), np.take_along_axis(all_far, keep, 1)
            open_[active] = np.take_along_axis(all_open, keep, 1) & (far[active] < np.inf)
            active = active[open_[active].any(1)]
        near[far == np.inf] = -1
        return near, far

    def _distance(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own square."""
        return self.size[points] - 2 * np.matmul(self.x[points], queries[:, :, None])[:, :, 0]

    def _pruned(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """At most ``DEGREE`` candidates each, nearest first, without those that a kept one is clearly closer to."""
        x = self.x[near]
        size = self.size[near]
        between = size[:, :, None] + size[:, None, :] - 2 * np.matmul(x, x.transpose(0, 2, 1))
        alive = near >= 0
        out = np.full((len(near), DEGREE), -1, np.int32)
        rows = np.arange(len(near))
        for i in range(DEGREE):
            some = alive.any(1)
            if not some.any():
                break
            pick = alive.argmax(1)
            out[some, i] = near[rows, pick][some]
            alive &= RELAXED**2 * between[rows, pick] > far
            alive[rows, pick] = False
        return out

    def _offer(self, new: np.ndarray) -> None:
        """Add the edges back from the neighbours of new points, and prune where there are too many."""
        end, start = self.out[new].ravel(), np.repeat(new, DEGREE)
        start, end = start[end >= 0], end[end >= 0]
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        points, first, count = np.unique(end, return_index=True, return_counts=True)
        for low in range(0, len(points), 1024):
            some, n = points[low : low + 1024], count[low : low + 1024]
            place = np.arange(n.max())
            offered = np.where(place < n[:, None], start[np.minimum(first[low : low + 1024][:, None] + place, len(start) - 1)], -1)
            near = np.concatenate([self.out[some], offered], 1)
            held = (near >= 0).sum(1)
            room = held <= DEGREE
            tidy = np.take_along_axis(near, np.argsort(near < 0, axis=1, kind="stable"), 1)
            self.out[some[room]] = tidy[room, :DEGREE]
            if (~room).any():
                near, some = tidy[~room][:, : held.max()], some[~room]
                far = self._distance(self.x[some], near) + self.size[some][:, None]
                far[near < 0] = np.inf
                order = np.argsort(far, axis=1, kind="stable")
                self.out[some] = self._pruned(np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1))


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values stand in the same row of ``ordered``."""
    step = np.int64(1) << 32
    rows = np.arange(len(values), dtype=np.int64)[:, None] * step
    flat, wanted = (ordered + rows).ravel(), values + rows
    at = np.minimum(np.searchsorted(flat, wanted), flat.size - 1)
    return flat[at] == wanted


def _equal_length(x: np.ndarray) -> np.ndarray:
    """Points with one more coordinate, after which nearer means a larger inner product."""
    size = np.sqrt((x * x).sum(1))
    x = x / size.max()
    return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))[:, None]], 1)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, near: np.ndarray, x: np.ndarray, ids: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and exact inner product of the best ``k`` ids of each query; ``at`` is where a point's ids begin."""
    score = np.matmul(x[near], queries[:, :, None])[:, :, 0]
    row, place = np.nonzero(near >= 0)
    point, score = near[row, place], score[row, place]
    many = at[point + 1] - at[point]
    row, score = np.repeat(row, many), np.repeat(score, many)
    each = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    found = ids[np.repeat(at[point], many) + each]
    order = np.lexsort((found, -score, row))
    row, found, score = row[order], found[order], score[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], found[keep], score[keep]


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Build the graph of a shard's points, which come first, and search the queries in it."""
    points, graph = [], None
    for whole in batches:
        is_query = whole.column("is_query")
        points.append(whole.filter(pc.invert(is_query)))
        queries = whole.filter(is_query)
        if not queries.num_rows or not (graph or any(p.num_rows for p in points)):
            continue
        if graph is None:
            x = np.concatenate([_vectors(p.column("vector")) for p in points if p.num_rows])
            lists = [p.column("ids") for p in points if p.num_rows]
            ids = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists])
            at = np.concatenate([[0], np.cumsum(np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in lists]))])
            graph = Graph(_equal_length(x))
            beam = max(SEARCH_BEAM, k, int(SEARCH_BEAM * (len(x) / SHARD_POINTS) ** 0.5))
        points = []
        for low in range(0, queries.num_rows, QUERY_BLOCK):
            block = queries.slice(low, QUERY_BLOCK)
            q = _vectors(block.column("vector"))
            near, _ = graph.search(np.pad(q, ((0, 0), (0, 1))).astype(np.float32) / np.sqrt((q * q).sum(1))[:, None].astype(np.float32), beam)
            row, found, score = _best(q, near[:, :k], x, ids, at, k)
            yield pa.record_batch([block.column("a").take(pa.array(row)), block.column("b").take(pa.array(row)), pa.array(found), pa.array(score)], names=["a", "b", "id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the largest inner product that the search finds.

    ``score`` is the exact inner product in double precision; of equal scores the
    smaller id comes first, and ranks start at 1.  A query never finds its own id.
    There are fewer than ``k`` rows only where there are fewer vectors.  Vectors that
    are null, zero or hold null or non-finite components take no part, nor do rows
    without an id.  Vectors of different lengths are not compared.  Repeated rows
    count once.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    key = [F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")]

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return df.where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).select("id", "vector", *key)

    # an answer needs no more than k + 1 ids of one vector, so a very common vector stays small
    same = Window.partitionBy("a", "b").orderBy("id")
    points = usable(vectors).withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
    points = written(points.groupBy("a", "b").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids")), "points")
    asked = written(usable(queries).dropDuplicates(["id", "a", "b"]), "queries")

    shards, first = {}, 0
    for length, n in sorted(points.groupBy(F.size("vector")).count().collect()):
        parts = max(-(-n // LARGEST_SHARD), min(-(-n // SHARD_POINTS), MOST_SHARDS))
        shards[length] = (first, first + parts - 1)
        first += parts
    if not shards:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    bounds = F.create_map(*[F.lit(x) for length, (low, high) in shards.items() for x in (length, [low, high])])[F.size("vector")]
    low, high = bounds[0], bounds[1]
    dealt = points.select("a", "b", "vector", "ids", F.lit(False).alias("is_query"), (low + F.pmod("a", high - low + 1)).cast("int").alias("shard"))
    different = asked.dropDuplicates(["a", "b"]).where(low.isNotNull())
    asks = different.select("a", "b", "vector", F.lit(None).cast("array<long>").alias("ids"), F.lit(True).alias("is_query"), F.explode(F.sequence(low, high)).alias("shard"))
    rows = dealt.union(asks).repartitionById(first, F.col("shard")).sortWithinPartitions("is_query")
    found = rows.mapInArrow(lambda batches: _searched(batches, k + 1), "a long, b long, id long, score double")
    best = found.groupBy("a", "b").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, k + 1).alias("best"))
    answers = asked.select(F.col("id").alias("query_id"), "a", "b").join(best, ["a", "b"])
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.less")).alias("score")
    )
