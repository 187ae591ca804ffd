"""Exact near-duplicate groups: a Jaccard join on word n-grams with adaptive prefixes.

Two documents are linked when their sets of word n-grams (shingles) have a
Jaccard similarity of at least ``percent`` / 100.  The join puts all shingles
into one global order, rare ones first.  Two sets that must share ``o`` shingles
share at least ``l`` of them within their first ``size - o + l``.  A longer
prefix costs more index rows, but asks candidates for more common shingles
before their texts are compared.  Each document picks its own ``l`` by the
estimated number of candidates.

Groups, not pairs, are returned, so pairs inside a group that is already known
are never formed:

1. Every index entry of a shingle is linked with one hub, the document there with
   the smallest share of rare shingles, which is the one closest to what its near
   copies have in common.  The links that hold give first groups.  This takes a
   number of comparisons linear in the index even for thousands of near copies.
2. Documents outside the main group of a shingle are linked with a few members of
   it, chosen by hash, which joins most of what is left.
3. Only documents of groups that are still different are then paired through their
   first shingles, which every similar pair has in common.  Places in the global
   order bound what a pair can share: at its first common shingle by what both still
   have ahead, and over whole prefixes by the common ones and the rest of the document
   whose prefix ends first.  Texts are compared where both bounds allow the similarity,
   so no pair that could join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import connected_components, likely_rows, plain_texts, with_small_texts, written
from tidemark.llm.words import find_words, hash_windows, hash_words, mix, small_batches, text_bytes

KNOWN_COUNTS = 200_000  # the most frequent shingles whose counts every task gets (3 MB)
COUNT_BLOCK = 4_000_000  # shingles counted together before they are sent on
SPLIT_ROWS = 50_000  # index entries of one shingle that one task handles
TRIES = 4  # members of a main group that others are compared with before all are
LEVELS = np.array([1, 2, 4, 8, 16, 32, 64])
COMPARE_COST = 100  # comparing two texts, in index rows
RARE_PARTNERS = 0.02  # expected partners of a shingle without a known count


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as ascending hashes; one for the whole text if it has fewer words."""
    data, at = text_bytes(texts)
    starts, ends, rows = find_words(data, at)
    hashes = hash_words(data, starts, ends, lower=True)
    for low, high in zip(rows[:-1], rows[1:], strict=True):
        own = hashes[low:high]
        yield np.unique(hash_windows(own, min(words, len(own)))) if len(own) else own


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share."""
    return int(np.add.reduce(shingles).view(np.int64)), int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))).view(np.int64))


def _describe(batches, words):
    """A row for each document, and one for each shingle found in several documents of a block, with their number."""
    columns = {"id": None, "n_shingles": pa.int64(), "key_a": pa.int64(), "key_b": pa.int64(), "shingle": pa.int64(), "n": pa.int64()}

    def rows(length, **given):
        return pa.record_batch([given[c] if c in given else pa.nulls(length, kind) for c, kind in columns.items()], names=list(columns))

    def repeated(sets):
        values = np.concatenate(sets)
        sets.clear()
        values.sort()
        edges = np.flatnonzero(np.diff((values[1:] == values[:-1]).astype(np.int8), prepend=0, append=0))
        begins, ends = edges[::2], edges[1::2]  # of runs of equal shingles
        return rows(len(begins), shingle=pa.array(values[begins].view(np.int64)), n=pa.array(ends - begins + 1, pa.int64()))

    held, size = [], 0
    for batch in small_batches(batches, "text"):
        columns["id"] = batch.schema.field("id").type
        sets = list(shingle_sets(batch.column("text"), words))
        keys = [set_key(s) if len(s) else (0, 0) for s in sets]
        key_a, key_b = (pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1))
        yield rows(len(sets), id=batch.column("id"), n_shingles=pa.array([len(s) for s in sets], pa.int64()), key_a=key_a, key_b=key_b)
        held += sets
        size += sum(map(len, sets))
        if size > COUNT_BLOCK:
            yield repeated(held)
            size = 0
    if held:
        yield repeated(held)


def prefix(shingles: np.ndarray, known: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The document's first shingles in the global order, their known counts, how many of them a partner must share, and the rare shingles per thousand."""
    n = len(shingles)
    overlap = -(-percent * n // 100)
    if len(known):
        place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        count = np.where(known[place] == shingles, counts[place], 0)
        order = np.argsort(count, kind="stable")
        shingles, count = shingles[order], count[order]
    else:
        count = np.zeros(n, np.int64)
    levels = LEVELS[LEVELS <= overlap]
    lengths = n - overlap + levels
    partners = np.cumsum(np.maximum(count - 1, RARE_PARTNERS))[lengths - 1]
    best = int(np.argmin(lengths + partners + COMPARE_COST * partners / levels))
    return shingles[: lengths[best]], count[: lengths[best]], int(levels[best]), int(1000 * (count == 0).mean())


def _index(batches, words, percent, known, counts):
    for batch in small_batches(batches, "text"):
        ids, seen, rows = batch.column("id").to_pylist(), {}, []
        sets = list(shingle_sets(batch.column("text"), words))
        for i, s in enumerate(sets):
            if len(s) and ids[i] is not None:
                first = seen.setdefault(set_key(s), i)
                if ids[i] < ids[first]:
                    seen[set_key(s)] = i
        for i in seen.values():
            first, count, need, rare = prefix(sets[i], known, counts, percent)
            parts = count // SPLIT_ROWS + 1
            part = np.where(parts > 1, crc32(str(ids[i]).encode()) % parts + 1, 0)
            rows.append((i, first, part, need, len(sets[i]), rare, np.arange(len(first))))
        if rows:
            length = [len(r[1]) for r in rows]
            many = lambda k: pa.array(np.repeat([r[k] for r in rows], length), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([r[1] for r in rows]).view(np.int64)), pa.array(np.concatenate([r[2] for r in rows]), pa.int32()), batch.column("id").take(pa.array(np.repeat([r[0] for r in rows], length))), many(3), many(4), many(5), pa.array(np.concatenate([r[6] for r in rows]), pa.int32())],
                names=["shingle", "part", "id", "need", "size", "rare", "place"],
            )


def _compare(batches, words, percent):
    for whole in plain_texts(plain_texts(batches, "text_a", 100), "text_b", 100):
        for batch in small_batches([whole], "text_a"):
            left, right = shingle_sets(batch.column("text_a"), words), shingle_sets(batch.column("text_b"), words)
            keep = []
            for x, y in zip(left, right, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The ``(a, b)`` pairs whose texts reach the similarity."""
    kind = dict(texts.dtypes)["id"]
    pairs = written(pairs.select("a", "b"), "pairs")
    texts = with_small_texts(likely_rows(texts, "id", pairs.select("a").union(pairs.select("b"))), "text")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(lambda batches: _compare(batches, words, percent), f"a {kind}, b {kind}")


def similarity_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are split at ASCII white space and A-Z are lower-cased.  A text with
    fewer than ``words`` words has one shingle, the whole sequence; a text that
    is null or has no word has none and is linked with nothing.  Repeated rows
    stay repeated.  Rows that share an id count as one node of the link graph.
    A row without an id gets the group of an equal text that has one, else
    null.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    found = rows.mapInArrow(lambda b: _describe(b, words), f"id {kind}, n_shingles long, key_a long, key_b long, shingle long, n long")
    found = written(found, "shingle-sets")
    same = ["n_shingles", "key_a", "key_b"]
    sets = found.where("n_shingles is not null").select("id", *same)
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))

    top = (
        found.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(KNOWN_COUNTS).toPandas()
    )
    known = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, counts = known[order], top["n"].to_numpy(np.int64)[order]

    index = rows.mapInArrow(lambda b: _index(b, words, percent, known, counts), f"shingle long, part int, id {kind}, need int, size int, rare int, place int")
    entry = Window.partitionBy("shingle", "part")
    index = index.withColumns({"hub": F.min(F.struct("rare", "id")).over(entry)["id"], "n": F.count(F.lit(1)).over(entry)})
    index = written(index.where("n > 1 or part > 0").drop("n"), "shared-shingles")

    to_hub = index.where("hub <> id").groupBy(F.col("hub").alias("a"), F.col("id").alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min("need").alias("need"))
    hubs = index.where("part > 0").select("shingle", "hub").distinct()
    hubs = hubs.join(hubs.groupBy("shingle").agg(F.min("hub").alias("top")), "shingle").where("top <> hub")
    stars = to_hub.where("n >= need").select("a", "b").union(hubs.select(F.col("top").alias("a"), F.col("hub").alias("b"))).distinct()
    near = written(similar_pairs(stars, rows, words, percent), "hub-links")

    def mixed_shingles(entries: DataFrame, links: DataFrame) -> DataFrame:
        """Entries of shingles with several groups: the row's group, the main one and some of its members.

        All steps follow one shuffle by shingle.
        """
        groups = connected_components(links)
        rows = entries.join(groups, F.col("id") == F.col("node"), "left").select("shingle", "id", "need", "size", "place", F.coalesce("component", "id").alias("group"))
        rows = rows.repartition("shingle")
        some = [F.min(F.struct(F.xxhash64(F.lit(i), "id"), "id"))["id"].alias(f"member{i}") for i in range(TRIES)]
        all_rows = F.expr("count(need, size, place)")  # none is null; asking for them lets this and the join below share one shuffle
        per_group = rows.groupBy("shingle", "group").agg(all_rows.alias("n"), *some)
        main = per_group.groupBy("shingle").agg(F.max(F.struct("n", "group", *[f"member{i}" for i in range(TRIES)])).alias("main"), F.count(F.lit(1)).alias("groups"))
        main = main.where("groups > 1").select("shingle", F.col("main.group").alias("main"), F.array(*[f"main.member{i}" for i in range(TRIES)]).alias("members"))
        return written(rows.join(main, "shingle"), "mixed-shingles")

    mixed = mixed_shingles(index, near)
    tries = mixed.where("group <> main").select("id", "need", F.explode(F.array_distinct("members")).alias("member"))
    tries = tries.groupBy(F.col("id").alias("a"), F.col("member").alias("b")).agg(F.count(F.lit(1)).alias("n"), F.first("need").alias("need"))
    near = near.union(written(similar_pairs(tries.where("n >= need"), rows, words, percent), "member-links"))
    # groups only grow together, so shingles of one group need no second look
    core = mixed_shingles(mixed.where(f"100L * (size - place) >= {percent} * size"), near)
    x, y = core.where("group <> main").alias("x"), core.alias("y")
    across = x.join(
        y,
        F.expr(
            f"x.shingle = y.shingle and x.group <> y.group and (y.group = y.main or x.id < y.id)"
            f" and {100 + percent}L * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"
        ),
    )
    pairs = across.select(F.expr("least(x.id, y.id) a"), F.expr("greatest(x.id, y.id) b")).distinct()
    prefixes = index.groupBy("id").agg(F.collect_set("shingle").alias("shingles"), F.first("size").alias("size"), F.first("need").alias("need"))
    for side in ("a", "b"):
        pairs = pairs.join(prefixes.select(F.col("id").alias(side), F.struct("shingles", "size", "need").alias(f"of_{side}")), side)
    most = lambda side: F.size(F.array_intersect("of_a.shingles", "of_b.shingles")) + F.ceil(percent * F.col(f"{side}.size") / 100) - F.col(f"{side}.need")
    pairs = pairs.where((100 + percent) * F.greatest(most("of_a"), most("of_b")) >= percent * (F.col("of_a.size") + F.col("of_b.size")))
    far = similar_pairs(pairs, rows, words, percent)

    first = sets.where("n_shingles > 0").join(classes, same).select("id", "first").where("id is not null").distinct()
    links = near.union(far).union(first.where("id <> first"))
    groups = connected_components(links)
    groups = classes.join(groups, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    out = sets.join(groups, same, "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
