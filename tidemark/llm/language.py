"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One classifier per bit, a log-odds
weight for each hashed byte n-gram, tells the languages with the bit from those
without.  A text gets the language whose codeword loses least against all the
predicted bits, where a bit counts for a language by how often its classifier is
right about that language.  A few wrong bits are outvoted, and a text that is
about as close to a second codeword is marked ambiguous.

Both training passes cover every labelled row given and add up counts in Spark;
what reaches the driver is languages x n-gram slots, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_codes import spans_to_places
from tidemark.llm.words import distinct_words, find_words, small_batches, text_bytes

SLOTS = 1 << 15  # places for hashed n-grams
SIZES = (1, 2, 3, 4)  # bytes in an n-gram; a space stands before and after each word
EXHAUSTIVE = 7  # languages up to which every split into two groups is a bit
LONG_CODE = 63
MARGIN = 4.0  # turns mean log-odds into bit margins
AMBIGUOUS = 0.6  # a lower score means that another language is nearly as close

_lower = np.arange(256, dtype=np.uint32)
_lower[65:91] += 32


def codewords(n: int) -> np.ndarray:
    """``n`` rows of -1 and 1, far apart from each other."""
    if n <= EXHAUSTIVE:
        columns = [(1, *c) for c in product((-1, 1), repeat=n - 1) if -1 in c]
        return np.array(columns or [(1,) * n]).T
    rng = np.random.default_rng(n)
    tries = [rng.choice([-1, 1], (n, LONG_CODE)) for _ in range(200)]
    return max(tries, key=lambda c: -np.max(c @ c.T - 2 * LONG_CODE * np.eye(n)))


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _lower) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of the words its word's number and its slot; ``letters`` maps each byte first."""
    length = ends - starts
    text = np.full(int((length + 2).sum()), 32, np.uint32)
    begin = np.cumsum(length + 2) - length - 2
    text[spans_to_places(begin + 1, length)] = letters[data[spans_to_places(starts, length)]]
    word = np.repeat(np.arange(len(starts)), length + 2)
    words, slots, gram = [], [], np.zeros(len(text), np.uint32)
    for size in range(1, max(SIZES) + 1):
        n = len(text) - size + 1
        if n <= 0:
            break
        gram = gram[:n] * np.uint32(0x01000193) + text[size - 1 :] + np.uint32(1)
        if size in SIZES:
            inside = word[:n] == word[size - 1 :]
            mixed = (gram ^ np.uint32(size)) * np.uint32(0x9E3779B1)
            words.append(word[:n][inside])
            slots.append((mixed >> np.uint32(17))[inside])
    return np.concatenate(words), np.concatenate(slots)


def _word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and distinct word number of every word; word number and slot of every n-gram of the distinct words."""
    data, at = text_bytes(texts)
    starts, ends, rows = find_words(data, at)
    _, first, number = distinct_words(data, starts, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    if not len(first):
        return row, number, row, row
    return row, number, *word_grams(data, starts[first], ends[first])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in small_batches(batches, "text"):
        row, number, word, slot = _word_parts(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        own = langs.indices.to_numpy(zero_copy_only=False)[row]
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            times = np.bincount(number[own == i], minlength=number.max(initial=-1) + 1)
            total[lang] = total.get(lang, 0) + np.bincount(slot, times[word], SLOTS)
    for lang, counts in total.items():
        slot = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([lang] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(counts[slot])], names=["lang", "slot", "n"])


@dataclass
class LanguageModel:
    """``langs``, their ``codes`` and how far to ``trust`` each bit (one row per language), and n-gram ``weights`` per bit."""

    langs: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """One row per text: positive where the text looks like the languages with the bit."""
        row, number, word, slot = _word_parts(texts)
        n_words = number.max(initial=-1) + 1
        grams = np.maximum(np.bincount(row, np.bincount(word, minlength=n_words)[number], len(texts)), 1)
        out = np.empty((len(texts), self.codes.shape[1]))
        for bit, weights in enumerate(self.weights):
            of_word = np.bincount(word, weights[slot], n_words)
            out[:, bit] = MARGIN * np.bincount(row, of_word[number], len(texts)) / grams
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest language and a score between 0 and 1."""
        margins = self.margins(texts)
        loss = np.stack([np.exp(-np.clip(margins * code, -30, 30)) @ trust for code, trust in zip(self.codes, self.trust, strict=True)], axis=1)
        near = np.exp(-(loss - loss.min(axis=1, keepdims=True)) * self.codes.shape[1])
        return loss.argmin(axis=1), 1 / near.sum(axis=1)


def train(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on every row that has a language; rows without one are left out, as are languages without any text."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    counts = rows.mapInArrow(_count, "lang string, slot int, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    share = np.full((len(langs), SLOTS), 0.5)
    share[np.searchsorted(langs, counts["lang"]), counts["slot"]] += counts["n"]
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(langs)) if langs else np.ones((0, 1))
    with_bit = [(share[c > 0].mean(axis=0), share[c < 0].mean(axis=0) if (c < 0).any() else np.full(SLOTS, 1 / SLOTS)) for c in codes.T] if langs else []
    weights = np.array([np.log(a / b) for a, b in with_bit]).reshape(len(with_bit), SLOTS)
    model = LanguageModel(langs, codes, weights, np.full(codes.shape, 1 / codes.shape[1]))
    if len(langs) < 2:
        return model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, n = np.zeros(codes.shape), np.zeros(len(langs))
        for batch in small_batches(batches, "text"):
            batch = batch.filter(pc.is_in(batch.column("lang"), pa.array(langs, pa.string())))
            own = np.searchsorted(langs, batch.column("lang").to_pylist())
            np.add.at(right, own, model.margins(batch.column("text")) * codes[own] > 0)
            np.add.at(n, own, 1)
        lang, bit = np.indices(codes.shape)
        yield pa.record_batch([pa.array(lang.ravel()), pa.array(bit.ravel()), pa.array(right.ravel()), pa.array(np.repeat(n, codes.shape[1]))], names=["lang", "bit", "right", "n"])

    judged = rows.mapInArrow(judge, "lang long, bit long, right double, n double").groupBy("lang", "bit").agg(F.sum("right").alias("right"), F.sum("n").alias("n")).toPandas()
    trust = np.zeros(codes.shape)
    trust[judged["lang"], judged["bit"]] = np.maximum(judged["right"] / np.maximum(judged["n"], 1), 0.01)
    model.trust = trust / trust.sum(axis=1, keepdims=True)
    return model


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.  Rows are judged one by one, so their
    order and number play no part.  Columns of ``docs`` with these three names
    are replaced.
    """
    new = ["lang_pred", "score", "ambiguous"]
    kept = docs.drop(*new)
    spark_schema = kept.select("*", F.lit("").alias(new[0]), F.lit(0.0).alias(new[1]), F.lit(True).alias(new[2])).schema
    names = np.array([*model.langs, "und"], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col)
            some = np.array([t is not None and bool(model.langs) and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            best, score = model.predict(texts) if model.langs else (np.zeros(len(texts), int), np.zeros(len(texts)))
            score = np.where(some, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[np.where(some, best, len(model.langs))], pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                names=[*batch.schema.names, *new],
            )

    return kept.mapInArrow(label, spark_schema)
