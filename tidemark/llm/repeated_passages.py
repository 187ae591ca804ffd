"""Removal of passages that an earlier document already has, by compacting a word graph.

The corpus is seen as a De Bruijn graph: every run of ``words`` consecutive words
is an edge from its first to its last ``words - 1`` words.  An edge is repeated
when a document with a smaller id has it too.  Following edges whose first
source continues in step form an unbranched path, which is compacted into one
span with its place in the document and in the source.  Words under a span go.

Only a small part of all edges is ever shuffled:

* Each edge has an anchor, the run of six words in it with the lowest hash.
  Equal edges have equal anchors, and neighbouring edges mostly share theirs, so
  a few anchors stand for a whole document.  Only edges whose anchor occurs in
  two documents are looked at further.
* What a block of documents can decide on its own is decided there.  Of an edge
  that a million documents share, a block sends on the occurrence in its
  smallest document and no other, so no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import plain_texts, with_small_texts, written
from tidemark.llm.words import find_words, hash_windows, hash_words, small_batches, text_bytes

ANCHOR_WORDS = 6
BLOCK_BYTES = 16 << 20  # text that one task compares at a time
PART_BYTES = 1 << 20  # text of it whose runs are hashed at a time; the arrays for it take some twenty times as much
SPREAD = 1000  # partitions over which decided rows of one anchor are spread


def lowest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def edges(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of ``words`` words: its text's row, its place there, its hash and its anchor."""
    data, at = text_bytes(texts)
    starts, ends, rows = find_words(data, at)
    hashes = hash_words(data, starts, ends)
    if len(hashes) < words:
        none = np.empty(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    short = min(ANCHOR_WORDS, words)
    anchors = lowest_in_window(hash_windows(hashes, short), words - short + 1)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    inside = np.flatnonzero(row[: len(anchors)] == row[words - 1 :])
    return row[inside], inside - rows[row[inside]], hash_windows(hashes, words)[inside], anchors[inside]


def _changes(row: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both without the places where neither differs from the place before."""
    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    return row[new], anchor[new]


def _anchors(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each document's anchors; ``part`` is 0 where other blocks must be asked and above where it is known to repeat."""
    for batch in small_batches(batches, "text", BLOCK_BYTES):
        found, before = [], 0
        for part in small_batches([batch], "text", PART_BYTES):
            row, _, _, anchor = edges(part.column("text"), words)
            found.append(_changes(row + before, anchor))
            before += part.num_rows
        row, anchor = map(np.concatenate, zip(*found, strict=True))
        if not len(row):
            continue
        order = np.lexsort((row, anchor))
        row, anchor = _changes(row[order], anchor[order])
        first = np.ones(len(row), bool)
        first[1:] = anchor[1:] != anchor[:-1]
        more = ~first
        more[:-1] |= ~first[1:]
        row, anchor, part = np.concatenate([row[first], row[more]]), np.concatenate([anchor[first], anchor[more]]), np.concatenate([np.zeros(first.sum(), np.int64), row[more] % SPREAD + 1])
        take = pa.array(row)
        yield pa.record_batch(
            [batch.column("id").take(take), pa.array(anchor.view(np.int64)), pa.array(part, pa.int32())],
            names=["id", "anchor", "part"],
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again in batches of about ``BLOCK_BYTES`` text bytes."""
    held, size = [], 0
    for batch in small_batches(batches, "text", BLOCK_BYTES):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _edges(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Edges with a repeated anchor: those that a smaller document of the block has, with their source, and for the others their hash."""
    for batch in _blocks(plain_texts(batches, "text")):
        lists = batch.column("anchors")
        shared = np.unique(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
        found, before = [], 0
        for part in small_batches([batch], "text", PART_BYTES):
            row, start, edge, anchor = edges(part.column("text"), words)
            place = np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)
            chosen = shared[place] == anchor
            found.append((row[chosen] + before, start[chosen], edge[chosen]))
            before += part.num_rows
        row, start, edge = map(np.concatenate, zip(*found, strict=True))
        if not len(row):
            continue
        rank = pc.rank(batch.column("id"), tiebreaker="dense").to_numpy().astype(np.int64)[row]
        order = np.lexsort((start, rank, edge))
        row, start, edge, rank = row[order], start[order], edge[order], rank[order]
        head = np.ones(len(row), bool)
        head[1:] = edge[1:] != edge[:-1]
        source = np.flatnonzero(head)[np.cumsum(head) - 1]
        later = rank > rank[source]
        take, from_row = pa.array(row), pa.array(row[source], mask=~later)
        yield pa.record_batch(
            [
                batch.column("id").take(take), batch.column("version").take(take), pa.array(start, pa.int32()), pa.array(edge.view(np.int64), mask=later),
                batch.column("id").take(from_row), pa.array(start[source].astype(np.int32), mask=~later),
            ],
            names=["id", "version", "start", "edge", "source_id", "source_start"],
        )


def _cut(batches: Iterator[pa.RecordBatch], text_col: str, words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(plain_texts(batches, text_col), text_col):
        data, at = text_bytes(batch.column(text_col))
        starts, ends, rows = find_words(data, at)
        kept, removed = [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            s, e = starts[rows[i] : rows[i + 1]], ends[rows[i] : rows[i + 1]]
            keep = np.ones(len(s), bool)
            for span in spans or ():
                keep[span["start"] : span["start"] + span["length"] + words - 1] = False
            kept.append(b" ".join([data[a:b].tobytes() for a, b in zip(s[keep], e[keep], strict=True)]))
            removed.append(len(s) - int(keep.sum()))
        new = {"n_words": pa.array(np.diff(rows), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        others = [c for c in batch.schema.names if c != "spans"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *new.values()], names=[*others, *new])


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))


def _unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in map(str.lower, columns):
        name += "_"
    return name


def repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 13) -> DataFrame:
    """Unbranched repeated paths: ``(id, version, start, length, source_id, source_start)``.

    ``length`` counts edges, so a span covers ``length + words - 1`` words from
    word ``start`` on.  ``source_id`` is an earlier document that has them, often the
    smallest, and ``source_start`` their place there.  ``version`` is a hash of the text.
    """
    rows = _rows(docs, id_col, text_col).where("id is not null")
    kind = dict(rows.dtypes)["id"]
    anchors = rows.mapInArrow(lambda b: _anchors(b, words), f"id {kind}, anchor long, part int")
    same = Window.partitionBy("anchor", "part")
    anchors = anchors.withColumn("n", F.count(F.lit(1)).over(same)).where("n > 1 or part > 0")
    anchors = written(anchors.groupBy("id").agg(F.collect_set("anchor").alias("anchors")), "anchors")
    found = with_small_texts(rows, "text").join(anchors, "id").select("id", "version", "text", "anchors")
    found = written(found.mapInArrow(lambda b: _edges(b, words), f"id {kind}, version int, start int, edge long, source_id {kind}, source_start int"), "edges")

    asked = found.where("edge is not null").withColumn("first", F.min(F.struct("id", "start")).over(Window.partitionBy("edge")))
    asked = asked.where("first.id < id").select("id", "version", "start", F.col("first.id").alias("source_id"), F.col("first.start").alias("source_start"))
    repeated = found.where("edge is null").select(*asked.columns).union(asked)
    path = ["id", "version", "source_id", "shift"]
    repeated = repeated.withColumn("shift", F.col("source_start") - F.col("start"))
    repeated = repeated.withColumn("step", F.col("start") - F.dense_rank().over(Window.partitionBy(*path).orderBy("start")))  # repeated rows send each edge twice
    return (
        repeated.groupBy(*path, "step").agg(F.min("start").alias("start"), (F.max("start") - F.min("start") + 1).cast("long").alias("length"))
        .select("id", "version", "start", "length", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))
    )


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space.

    A word goes if a run of ``words`` words of its text that covers it also
    starts in a document with a smaller id; all runs are judged on the input.
    Words are split at ASCII white space.  A null text has no words.  Repeated
    rows, and rows that share an id, are never each other's source.  A row
    without an id is neither cut nor a source.  Columns of ``docs`` with the new
    names are replaced.
    """
    spans = repeated_spans(docs, id_col=id_col, text_col=text_col, words=words)
    kept = docs.drop("n_words", "n_removed", "kept_text", "spans")
    key, version, own = (_unused(name, kept.columns) for name in ("span_id", "span_version", "own_version"))
    spans = spans.groupBy(F.col("id").alias(key), F.col("version").alias(version)).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    spans = written(spans, "spans")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    small = with_small_texts(kept.withColumn(own, F.hash(text_col)), text_col)
    joined = small.join(spans, (small[id_col] == spans[key]) & (small[own] == spans[version]), "left")
    return joined.select(*[small[c] for c in kept.columns], "spans").mapInArrow(lambda b: _cut(b, text_col, words), schema)
