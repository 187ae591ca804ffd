"""Token ids of words, worked out once per distinct word and reused for whole texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

ENCODE_WORDS = 2_000  # words given to a tokenizer at once; what it returns for each takes about a kilobyte


def spans_to_places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class WordCodes:
    """Remembers the ids that ``encode`` gives for each word, up to ``limit`` ids; then it starts afresh.

    ``encode`` takes a list of words as bytes and returns a sequence of ids for
    each.  It must give a word the same ids in every text.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = 4_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``self.ids`` the ids of each word start, and how many they are."""
        words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > self.limit:
            self.clear()
        place = np.searchsorted(self.known, words)
        new = np.append(self.known, np.uint64(0))[place] != words
        new |= place == len(self.known)
        if new.any():
            at = first[new]
            flat, lengths = [self.ids], []
            for low in range(0, len(at), ENCODE_WORDS):
                part = at[low : low + ENCODE_WORDS]
                found = self.encode([data[a:b].tobytes() for a, b in zip(starts[part], ends[part], strict=True)])
                lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
                flat.append(np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths[-1].sum())))
            lengths = np.concatenate(lengths)
            begin = np.cumsum(lengths) - lengths + len(self.ids)
            self.known, self.starts, self.lengths = (
                np.insert(old, place[new], more) for old, more in ((self.known, words[new]), (self.starts, begin), (self.lengths, lengths))
            )
            self.ids = np.concatenate(flat)
        place = np.searchsorted(self.known, words)[number]
        return self.starts[place], self.lengths[place]
