"""Packing of tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows; only its rest
competes for space.  Rests are placed longest first, each into the open window
with the least room that still holds it.  A segment tree over the room left
finds that window in a number of steps set by the window size alone.  Tokenising
happens where the texts are read; what is shuffled is one small row per piece.
Every task packs the pieces it gets, so all but its last few windows are full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_codes import WordCodes, spans_to_places
from tidemark.llm.words import find_words, hash_words, small_batches, text_bytes

BATCH_BYTES = 1 << 20  # text encoded at a time; the arrays for it take some twenty times as much


@lru_cache(maxsize=4)
def _codes(tokenizer_file: str) -> WordCodes:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return WordCodes(lambda words: [e.ids for e in tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)])


def token_ids(texts: pa.Array, codes: WordCodes) -> Iterator[np.ndarray]:
    """The ids of each text, for tokenizers that never join what white space parts."""
    data, at = text_bytes(texts)
    starts, ends, rows = find_words(data, at)
    begin, length = codes.look_up(data, starts, ends, hash_words(data, starts, ends))
    for low, high in zip(rows[:-1], rows[1:], strict=True):
        yield codes.ids[spans_to_places(begin[low:high], length[low:high])]


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    codes = _codes(tokenizer_file)
    for batch in small_batches(batches, "text", BATCH_BYTES):
        rows = []
        for i, ids in enumerate(token_ids(batch.column("text"), codes)):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            rows += [(i, s, len(ids[s : s + window]), crc32(ids[s : s + window].tobytes()), len(ids)) for s in range(0, len(ids), window)]
        columns = list(zip(*rows, strict=True))
        yield pa.record_batch(
            [batch.column("id").take(pa.array(columns[0])), *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["id", "start", "length", "ids_crc32", "doc_tokens"],
        )


class OpenWindows:
    """Windows with room left, found by the least room that is enough."""

    def __init__(self, window: int):
        self.window = window
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)  # a node counts the windows whose room lies in its range
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]
        self.made = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        node = length + self.leaves
        if self.counts[node]:
            return length
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.counts[2 * node])
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The number of the window that takes a piece, and the piece's offset there."""
        room = self._tightest(length)
        if room is None:
            room, number = self.window, self.made
            self.made += 1
        else:
            number = self.windows[room].pop()
            self._count(room, -1)
        if room > length:
            self.windows[room - length].append(number)
            self._count(room - length, 1)
        return number, self.window - room


def _pack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    first, open_windows = TaskContext.get().partitionId() << 36, OpenWindows(window)
    for batch in batches:
        placed = [open_windows.place(n) for n in batch.column("length").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([first + p[0] for p in placed], pa.int64()), pa.array([p[1] for p in placed], pa.int64())],
            names=[*batch.schema.names, "sequence_id", "offset"],
        )


def packed_sequences(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer_file`` names a file of the tokenizers library whose pre-tokens
    end at white space; no special tokens are added but ``end_id`` after every
    document.  A null or empty text is that one id.  ``ids_crc32`` is the CRC-32
    of the piece's ids as little-endian unsigned 32-bit integers.  Pieces fill a
    sequence from offset 0 without gaps.  Repeated rows and rows without an id
    are packed like any other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    piece = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = rows.mapInArrow(lambda b: _pieces(b, tokenizer_file, end_id, window), piece)
    pieces = pieces.repartition("id", "start", "ids_crc32").sortWithinPartitions(F.desc("length"), "id", "start", "ids_crc32")
    return pieces.mapInArrow(lambda b: _pack(b, window), f"{piece}, sequence_id long, offset long").withColumnRenamed("id", id_col)
