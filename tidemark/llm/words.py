"""Words of whole text columns, found and hashed on Arrow buffers with numpy.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so a
text never has to be decoded to find its words.  A hash is 64 bits wide: among
a billion different words or word sequences of one comparison the chance of any
two sharing a hash is below 3%, and one clash changes one count by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_letters = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_lowered = _letters.copy()
_lowered[65:91] = _letters[97:123]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(_BLOCK, n) + 1
        inverse = np.uint64(pow(int(_STEP), -1, 2**64))
        _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, _STEP))])
        _inverses = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, inverse))])
    return _powers, _inverses


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text (one more than rows)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes, one row at least, to bound memory."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def find_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and per text the number of words before it (one more than rows)."""
    word = ~SPACES[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edge = np.unique(at[(at > 0) & (at < len(data))])
    first[edge] = word[edge]
    last[edge - 1] = word[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower`` A-Z count as a-z."""
    letters = _lowered if lower else _letters
    out, row = np.empty(len(starts), np.uint64), 0
    while row < len(starts):
        end = max(row + 1, int(np.searchsorted(ends, starts[row] + _BLOCK, "right")))
        low, high = starts[row], ends[end - 1]
        powers, inverses = _power_tables(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(letters[data[low:high]] * powers[: high - low], out=total[1:])
        s, e = starts[row:end] - low, ends[row:end] - low
        out[row:end] = (total[e] - total[s]) * inverses[s]
        row = end
    return mix(out)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; empty when there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + n]
    return mix(total)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, where each first stands among all words, and for all words their number."""
    return np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
