"""Spelling variants: words of a corpus that differ by one letter, each with the frequent form it stands for.

All pairs of words at edit distance one are found with exact signatures (PartEnum).
Words are treated as binary vectors of their letters' multisets, which differ in at
most two places when one letter is edited:

* A replaced letter takes one letter from the word and adds another, both in the same
  part of the word.  Letters are counted apart for each quarter of the word, so the
  vectors agree on three quarters, and leaving out each quarter in turn gives four
  signatures.
* An inserted letter adds one letter.  The alphabet is dealt into ``LETTER_PARTS``
  parts, all but one of which agree.

Words that share a signature are joined and their edit distance is worked out.  Hot
signatures are split by Spark like any skewed join.  A similar pair shares exactly one
signature, so it comes out once.

Word tables look small as files but are many times larger in memory, so they are
joined by merging and never broadcast through Spark's driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
QUARTERS = 4
LETTER_PARTS = 6
HELD_WORDS = 400_000  # different words that a task counts before it sends them on
_BITS = (1 << 64) - 1
_EQUAL, _SHORTER, _LONGER = 0, 1, 2


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for rows in batches:
        for text in rows.column(0):
            if text.is_valid:
                counts.update(LETTERS.findall(lower_ascii(text.as_py())))
                if len(counts) > HELD_WORDS:
                    yield batch()
                    counts.clear()
    if counts:
        yield batch()


@cache
def _code(letter: str, place: int) -> int:
    """A fixed 64-bit number; a multiset of letters is known by the sum of its letters' numbers."""
    x = (ord(letter) * 8 + place + 1) * 0x9E3779B97F4A7C15 & _BITS
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _BITS
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _BITS
    return x ^ (x >> 31)


def signatures(word: str) -> list[tuple[int, int]]:
    """``(role, signature)`` pairs; see the module's description."""
    size, quarters, letters = len(word), [0] * QUARTERS, [0] * LETTER_PARTS
    for i, c in enumerate(word):
        quarters[i * QUARTERS // size] += _code(c, i * QUARTERS // size)
        letters[ord(c) % LETTER_PARTS] += _code(c, 7)
    rest, of = sum(quarters), lambda total, *what: hash((total & _BITS, *what))
    found = [(_EQUAL, of(rest - q, size, i)) for i, q in enumerate(quarters)]
    rest = sum(letters)
    for i, part in enumerate(letters):
        found += [(_SHORTER, of(rest - part, size, QUARTERS + i)), (_LONGER, of(rest - part, size - 1, QUARTERS + i))]
    return found


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 10_000):
            rows = whole.slice(at, 10_000)
            found = [signatures(w) for w in rows.column("word").to_pylist()]
            row = pa.array([i for i, f in enumerate(found) for _ in f], pa.int32())
            yield pa.record_batch(
                [pa.array([s for f in found for _, s in f], pa.int64()), pa.array([r for f in found for r, _ in f], pa.int8()), rows.column("word").take(row), rows.column("n").take(row)],
                names=["signature", "role", "word", "n"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """Each pair ``(a, b)`` of different words of ``(word, n)`` at edit distance one, once, with ``a_n`` and ``b_n``."""
    rows = words.select("word", "n").mapInArrow(_signed, "signature long, role byte, word string, n long")
    a = rows.where(F.col("role") != _LONGER).select("signature", "role", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = rows.where(F.col("role") != _SHORTER).select("signature", F.col("role").alias("b_role"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    roles = ((F.col("role") == _SHORTER) & (F.col("b_role") == _LONGER)) | ((F.col("role") == _EQUAL) & (F.col("b_role") == _EQUAL) & (F.col("a") < F.col("b")))
    return a.join(b.hint("merge"), "signature").where(roles & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """``root`` for every row of ``(word, form)``: the last word that forms lead to, the word itself without a form.

    Forms must not lead in a circle.  Each pass doubles the steps that a word has taken.
    """
    roots = written(forms.select("word", F.coalesce("form", "word").alias("root"), F.col("form").isNotNull().alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = written(moved, "roots")
    return roots.select("word", "root")


def spelling_groups(docs: DataFrame, *, text_col: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the texts: ``word, form, root, n, n_near, form_n``.

    Words are longest runs of Latin letters (up to U+00FF), with A-Z in lower case,
    that have ``min_length`` letters and occur ``min_count`` times over all texts
    (``n``).  ``n_near`` counts the other words at edit distance one.  ``form`` is the
    most frequent of them, of several the first in code-point order, if it occurs at
    least ``ratio`` times as often as the word; else null.  ``root`` is where forms
    lead in the end.  Null texts have no words; other columns are ignored; repeated
    rows count again.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    counts = docs.select(text_col).mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = written(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = near_words(words)
    link = lambda word, other, n: F.struct(F.col(word).alias("word"), F.col(other).alias("other"), F.col(n).alias("other_n"))
    links = near.select(F.inline(F.array(link("a", "b", "b_n"), link("b", "a", "a_n"))))
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))  # the most frequent; of several the first
    best = links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    is_form = -F.col("first.less") >= ratio * F.col("n")
    forms = words.join(best.hint("merge"), "word", "left").select(
        "word",
        F.when(is_form, F.col("first.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("first.less")).alias("form_n"),
    )
    forms = written(forms, "forms")
    return forms.join(with_roots(forms).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
