"""Token counts of edited documents without encoding them anew.

A document is cut into leaves at places where the vocabulary's pre-tokens always
end, and a segment tree keeps the characters and tokens below each node.  An edit
finds its leaves by descending through the characters, encodes the text between
their outer ends again, and corrects the sums above.  If the edit spoils such an
outer end, the next leaf is drawn in as context.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import small_batches

#: The split pattern that the rank files go with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 512  # characters in a leaf, about


@lru_cache(maxsize=4)
def token_counter(ranks_file: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text; ``ranks_file`` holds base64 tokens and their ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def parts(before: str, after: str) -> bool:
    """Whether a pre-token always ends between these two: at one space between two characters that are not white space."""
    return bool(before) and not before[-1].isspace() and after[:1] == " " and len(after) > 1 and not after[1].isspace()


def leaves(text: str) -> list[str]:
    """The text cut about every ``LEAF`` characters where pre-tokens end."""
    out, start = [], 0
    while start < len(text):
        end = start + LEAF
        while (end := text.find(" ", end)) > 0 and not parts(text[end - 1], text[end : end + 2]):
            end += 1
        end = len(text) if end < 0 else end
        out.append(text[start:end])
        start = end
    return out or [""]


class TokenTree:
    """Leaves of one text under a segment tree of character and token sums."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.texts = count, leaves(text)
        self.size = 1 << (len(self.texts) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(self.texts):
            self.chars[self.size + i], self.tokens[self.size + i] = len(leaf), count(leaf)
        for node in range(self.size - 1, 0, -1):
            self._sum(node)
        self.encoded = 0  # characters encoded again by edits

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf with the character at ``place``, or the last one with text, and the place in it."""
        node, place = 1, max(0, min(place, self.chars[1] - 1))
        while node < self.size:
            node *= 2
            if place >= self.chars[node]:
                place -= self.chars[node]
                node += 1
        return node - self.size, place

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = self.size + leaf
        self.chars[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self._sum(node)

    def _beside(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.texts) and not self.texts[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.texts) else None

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to before ``end`` with ``new``; places beyond the text mean its end."""
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        first, skip = self._find(start)
        skip += start - min(start, max(0, self.chars[1] - 1))
        last, _ = self._find(max(start, end - 1))
        held = "".join(self.texts[first : last + 1])
        text = held[:skip] + new + held[skip + end - start :]
        while (left := self._beside(first, -1)) is not None and not parts(self.texts[left], text):
            first, text = left, self.texts[left] + text
        while (right := self._beside(last, 1)) is not None and not parts(text, self.texts[right]):
            last, text = right, text + self.texts[right]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, text, self.count(text))
        self.encoded += len(text)


def edited_counts(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """One row per document: its id, ``n_tokens`` before and ``n_tokens_edited`` after its edits, ``n_chars_edited`` and ``n_chars_encoded``.

    ``edits_col`` is an array of structs ``start``, ``end``, ``text``, applied one
    after the other; places count code points of the text as it then is.  Null
    edits and null texts count as none and empty.  ``n_chars_encoded`` tells how
    many characters the edits had encoded again.  Repeated rows and rows without
    an id are counted like any other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(ranks_file)
        for batch in small_batches(batches, "text"):
            found = []
            for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist(), strict=True):
                tree = TokenTree(text or "", counter)
                before = tree.tokens[1]
                for e in edits or ():
                    if e is not None:
                        tree.edit(e["start"] or 0, e["end"] or 0, e["text"] or "")
                found.append((before, tree.tokens[1], tree.chars[1], tree.encoded))
            yield pa.record_batch([batch.column("id"), *(pa.array(c, pa.int64()) for c in zip(*found, strict=True))], names=["id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded"])

    counts = "n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded long"
    return rows.mapInArrow(count, f"id {dict(rows.dtypes)['id']}, {counts}").withColumnRenamed("id", id_col)
