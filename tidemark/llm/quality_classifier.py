"""Text quality scores from a support vector machine on naive Bayes features.

A text is the set of its hashed byte n-grams, plus a few indicators of its length
and repetition.  Each indicator counts by its log-count ratio, how much likelier it
is in good than in bad texts.  The ratios come from every row that it is given; to
bound these, ``some_labels`` draws them before any text is read.  A linear
hinge-loss model on the scaled indicators is then fitted by dual coordinate
descent on at most ``sample`` rows, half of each label where there are enough, and
its margins become probabilities with the help of rows that it was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.fertility import repeated_lines, repeated_words
from tidemark.llm.language import SLOTS, word_grams
from tidemark.llm.shared import written
from tidemark.llm.word_codes import spans_to_places
from tidemark.llm.words import find_words, hash_words, small_batches, text_bytes

SHAPES = 96  # length, repeated words and repeated lines, 32 steps each
WIDTH = SLOTS + SHAPES
SAMPLE = 6000
LABELLED = 12_000  # labelled rows whose texts are read for training
PENALTY = 1.0
PASSES = 20
BAYES_SHARE = 0.25  # weight of the plain naive Bayes direction in the final one

_as_is = np.arange(256, dtype=np.uint32)


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The places of each text's indicators, ascending."""
    data, at = text_bytes(texts)
    starts, ends, rows = find_words(data, at)
    hashes = hash_words(data, starts, ends)
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    word, slot = word_grams(data, starts[first], ends[first], _as_is) if len(first) else (number, number)
    slot = slot[np.argsort(word, kind="stable")]
    size = np.bincount(word, minlength=len(first))
    begin = np.cumsum(size) - size
    n_words = np.diff(rows)
    lines = np.bincount(np.searchsorted(at, np.flatnonzero(data == 10), "right") - 1, minlength=len(texts)) + 1
    shapes = np.stack([
        np.minimum(2 * np.log2(n_words + 1), 31),
        31 * repeated_words(hashes, rows) / np.maximum(n_words, 1),
        31 * repeated_lines(data, at, starts) / lines,
    ]).astype(int)
    for i, (low, high) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
        own = np.unique(number[low:high])
        has = np.zeros(WIDTH, bool)
        has[slot[spans_to_places(begin[own], size[own])]] = True
        has[SLOTS + np.arange(3) * 32 + shapes[:, i]] = True
        yield np.flatnonzero(has)


def descend(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, penalty: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights of the hinge-loss model ``sign(w . x)`` by dual coordinate descent; ``labels`` are -1 and 1.

    Row ``i`` is ``scale`` at its indicators, brought to length 1.
    """
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    weights, dual, rng = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            slope = labels[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope, 0.0), penalty[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * labels[i] * values[i]
                dual[i] = new
    return weights


@dataclass
class QualityModel:
    """Log-count ratios, model weights, and the slope and offset that turn a margin into a probability."""

    ratio: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, places: np.ndarray) -> float:
        scale = self.ratio[places]
        return float(self.weights[places] @ scale / max(np.linalg.norm(scale), 1e-9))

    def score(self, places: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(places) + self.offset, -30, 30))))


def _calibrate(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted margins, by Newton steps with a small penalty."""
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - good)) + 1e-2 * beta
        beta = beta - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def some_labels(labels: DataFrame, *, id_col: str = "doc_id", most: int = LABELLED) -> DataFrame:
    """At most ``most`` rows of a table of labels, drawn by a hash of their id; small enough to broadcast."""
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    share = 1_000_000 * 1.2 * most / max(labels.count(), 1)  # a few more than wanted, so that the limit gets few rows from each task
    return labels.where(chance < share).orderBy(chance, id_col).limit(most)


def train(labelled: DataFrame, *, text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit on rows with label 0 or 1; other labels are left out.  With one label only, every score is its share, smoothed."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [x.astype("<i4").tobytes() for x in indicators(batch.column("text"))]
            yield pa.record_batch([batch.column("label"), pa.array(found, pa.binary())], names=["label", "places"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((2, WIDTH), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for label, places in zip(batch.column("label").to_pylist(), batch.column("places").to_pylist(), strict=True):
                total[label, np.frombuffer(places, "<i4")] += 1
                n[label] += 1
        total = np.column_stack([total, n])  # the number of texts stands in the last place
        label, place = np.nonzero(total)
        yield pa.record_batch([pa.array(label), pa.array(place), pa.array(total[label, place])], names=["label", "place", "n"])

    found = written(rows.mapInArrow(describe, "label int, places binary"), "text-indicators")
    counts = found.mapInArrow(count, "label long, place long, n long").groupBy("label", "place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((2, WIDTH + 1))
    total[counts["label"], counts["place"]] = counts["n"]
    n, seen = total[:, -1], total[:, :-1] + 1
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    if not n.all():
        return QualityModel(ratio, np.zeros(WIDTH), 1.0, float(np.log((n[1] + 1) / (n[0] + 1))))

    share = [min(n[0], max(sample // 2, sample - n[1])), 0]
    share[1] = min(n[1], sample - share[0])
    picked = [r for label in (0, 1) for r in found.where(F.col("label") == label).orderBy(F.xxhash64("places"), "places").limit(int(share[label])).collect()]
    places = [np.frombuffer(r["places"], "<i4") for r in picked]
    good = np.array([r["label"] for r in picked])
    held = np.arange(len(good)) % 4 == 3
    penalty = PENALTY * np.where(good == 1, 1.0, share[1] / share[0])

    def fit(use: np.ndarray) -> QualityModel:
        chosen = np.flatnonzero(use)
        weights = descend([places[i] for i in chosen], 2 * good[chosen] - 1, ratio, penalty[chosen])
        return QualityModel(ratio, (1 - BAYES_SHARE) * weights + BAYES_SHARE * np.abs(weights).mean())

    part, model = fit(~held), fit(np.ones(len(good), bool))
    weight = np.where(good == 1, n[1] / share[1], n[0] / share[0])
    margins = np.array([part.margin(places[i]) for i in np.flatnonzero(held)])
    if held.any():
        model.slope, model.offset = _calibrate(margins, good[held], weight[held] / weight[held].mean())
    return model


def scored(docs: DataFrame, model: QualityModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with ``score``, the probability of label 1.

    Null texts score like empty ones.  Rows are judged one by one.  A column of
    ``docs`` named ``score`` is replaced.
    """
    kept = docs.drop("score")
    schema = kept.drop(text_col).withColumn("score", F.lit(0.0)).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            others = [c for c in batch.schema.names if c != text_col]
            scores = [model.score(x) for x in indicators(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(scores, pa.float64())], names=[*others, "score"])

    return kept.mapInArrow(judge, schema)
