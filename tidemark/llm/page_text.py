"""Main text of web pages by labelling every block in the context of the whole page.

A page becomes its sequence of text blocks.  A block is described by the elements
around it (names, classes, ids, roles), by its words and by its length and share
of links, all as hashed vectors.  A bidirectional LSTM reads the sequence both
ways and says for each block whether it belongs to the article.

The network is trained on pages that mark their article with an ``article`` or
``main`` element.  So that it also works on pages without one, most training
pages are shown in other clothes: their article and their surroundings get other
usual container names, and blocks of other pages appear as comments, notices or
teasers.  For tables without marked pages there are stored weights, from an earlier
training: the ``state`` of a ``Labeller``, saved with ``numpy.savez_compressed``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from importlib import resources
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import small_batches

TAGS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*>""",
    re.S | re.I,
)  # quotes count only after an equals sign; nothing is read twice, so broken pages take no longer than others
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br input".split())
VOID = set("meta link hr base source track area col embed param".split())
ALONE = set("p li dt dd tr td th option".split())  # a second one ends the first

ARTICLE = {"article", "main"}
ARTICLE_NAMES = "article|main|div content|div post|div entry content|section story|div article body|div text|div main|section post body".split("|")
OTHER_NAMES = (
    "nav|header|footer|aside|form|div sidebar|div menu|div navigation|div header|div footer|div cookie notice|div notice|div banner|div ad|div ads|div advert"
    "|div promo|div related|div share social|div newsletter subscribe|div comments|section comments|div comment|ol comment list|div breadcrumb|div login|div widget"
).split("|")
OTHER = {w for name in OTHER_NAMES for w in name.split()} - {"div", "section", "ol", "list"}

PATH, WORDS, SHAPE, HIDDEN = 64, 24, 5, 24
DEEPEST = 512  # elements within one another; browsers nest no deeper either
SAMPLE = 240
STEPS = 500
BATCH = 24


@dataclass
class Block:
    """A stretch of text without a block element inside, and the names of the elements around it, outermost first."""

    path: tuple[tuple[str, ...], ...]
    text: str
    links: float


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space made single and character references decoded."""
    out: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            out.append(Block(tuple(stack), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for tag in TAGS.finditer(page, 0, page.rfind(">") + 1):  # what follows the last tag is text
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE or not name:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and (stack[-1][0] == "p" or (name in ALONE and stack[-1][0] == name)):
                stack.pop()
            words = re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])).lower()) if "=" in tag[4] else []
            if len(stack) < DEEPEST:
                stack.append((name, *words))
    parts.append(page[at:])
    flush()
    return out


_vectors = np.random.default_rng(7).standard_normal((1 << 12, PATH)).astype(np.float32) / np.sqrt(PATH)


def _hashed(words: list[str]) -> list[int]:
    return [crc32(w.encode()) & 0xFFF for w in words]


@lru_cache(maxsize=1 << 14)
def _surroundings(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    return _vectors[_hashed(sorted({w for element in path for w in element}))].sum(axis=0)


def describe(block: Block) -> np.ndarray:
    """The block as numbers: names around it, its words, its shape."""
    out = np.zeros(PATH + WORDS + SHAPE, np.float32)
    if block.path:
        out[:PATH] = _surroundings(block.path)
    out[PATH : PATH + WORDS] = _vectors[_hashed(block.text.lower().split()), :WORDS].mean(axis=0)
    last = block.path[-1][0] if block.path else ""
    out[PATH + WORDS :] = np.log1p(len(block.text)) / 8, block.links, last == "p", last[:1] == "h", block.text[-1] in ".!?"
    return out


class Labeller:
    """A bidirectional LSTM with one output per step; ``state`` holds all its weights."""

    def __init__(self, seed: int = 0):
        rng, size = np.random.default_rng(seed), PATH + WORDS + SHAPE
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.state = {"out": draw(2 * HIDDEN + size), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.state |= {f"{way}_in": draw(size + HIDDEN, 4 * HIDDEN), f"{way}_bias": np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        weights, bias = self.state[f"{way}_in"], self.state[f"{way}_bias"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]) if way == "ahead" else range(x.shape[1] - 1, -1, -1):
            joined = np.concatenate([x[:, t], h], axis=1)
            gates = joined @ weights + bias
            i, f, o = (1 / (1 + np.exp(-gates[:, k * HIDDEN : (k + 1) * HIDDEN])) for k in range(3))
            g, m, before = np.tanh(gates[:, 3 * HIDDEN :]), mask[:, t, None], c
            c = m * (f * c + i * g)
            h = o * np.tanh(c)
            out[:, t] = h
            steps.append((t, joined, i, f, o, g, m, before, c))
        return out, steps

    def chances(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, first = self._read(x, mask, "ahead")
        back, second = self._read(x, mask, "back")
        features = np.concatenate([ahead, back, x], axis=2)
        return 1 / (1 + np.exp(-np.clip(features @ self.state["out"] + self.state["bias"], -30, 30))), features, first, second

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by back-propagation through both readings."""
        chance, features, first, second = self.chances(x, mask)
        error = (chance - labels) * mask / mask.sum()
        found = {"out": np.einsum("bt,btf->f", error, features), "bias": error.sum(keepdims=True)[0]}
        for way, steps, at in (("ahead", first, 0), ("back", second, HIDDEN)):
            weights = self.state[f"{way}_in"]
            d_weights, d_bias = np.zeros_like(weights), np.zeros(4 * HIDDEN, np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, joined, i, f, o, g, m, before, c in reversed(steps):
                dh = dh + error[:, t, None] * self.state["out"][at : at + HIDDEN]
                squashed = np.tanh(c)
                dc = (dc + dh * o * (1 - squashed**2)) * m
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                d_weights += joined.T @ gates
                d_bias += gates.sum(axis=0)
                dh, dc = (gates @ weights.T)[:, -HIDDEN:], dc * f
            found |= {f"{way}_in": d_weights, f"{way}_bias": d_bias}
        return found


def stored() -> Labeller:
    """The network with the weights kept beside this module."""
    model = Labeller()
    with resources.files("tidemark.llm").joinpath("page_text.npz").open("rb") as file, np.load(file) as weights:
        model.state = dict(weights)
    return model


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((len(pages), longest, PATH + WORDS + SHAPE), np.float32), np.zeros((len(pages), longest), np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)], mask[i, : len(page)] = page, 1
    return x, mask


def in_article(block: Block) -> bool:
    """Whether a page with an article element has this block in it, and not in something set into it."""
    names = [w for element in block.path for w in element]
    inside = next((i for i, w in enumerate(names) if w in ARTICLE), None)
    return inside is not None and not OTHER.intersection(names)


def _disguised(page: list[Block], others: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The page with other container names and some blocks of other pages, each with its label."""
    pick = lambda names: tuple(names[rng.integers(len(names))].split())
    own, out, labels = pick(ARTICLE_NAMES), [], []
    around = {}
    for block in page:
        good = in_article(block)
        tail = tuple(e for e in block.path if e[0] in ("p", "ul", "li", "h1", "h2", "h3", "blockquote", "td", "tr", "table"))
        key = block.path[:3]
        name = own if good else around.setdefault(key, pick(OTHER_NAMES))
        out.append(Block((("html",), ("body",), name, *tail), block.text, block.links))
        labels.append(good)
    for _ in range(rng.integers(0, 4)):
        at, name = rng.integers(len(out) + 1), pick(OTHER_NAMES)
        inside = ((own,) if 0 < at < len(out) and labels[at - 1] and labels[at] or rng.random() < 0.2 else ())
        for _ in range(rng.integers(1, 4)):
            text = others[rng.integers(len(others))]
            out.insert(at, Block((("html",), ("body",), *inside, name, ("p",)), text.text, text.links))
            labels.insert(at, False)
    return out, labels


def train(pages: DataFrame, *, html_col: str = "html", sample: int = SAMPLE, steps: int = STEPS, longest: int = 50_000) -> Labeller:
    """Fit on at most ``sample`` pages that have text in an article element, the first by hash.

    Pages of ``longest`` characters or more are not learnt from, which bounds the
    driver's memory.  If no page is left, the stored weights are returned.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)\\b") & (F.length("html") < longest))
    texts = [r["html"] for r in marked.orderBy(F.xxhash64("html"), "html").limit(sample).collect()]
    parsed = [p for p in map(blocks, texts) if any(map(in_article, p))]
    if not parsed:
        return stored()
    model, rng = Labeller(), np.random.default_rng(1)
    others = [b for p in parsed for b in p]
    shown = [(p, [in_article(b) for b in p]) for p in parsed] + [_disguised(p, others, rng) for p in parsed for _ in range(3)]
    data = sorted(((np.array([describe(b) for b in p]), np.array(y, np.float32)) for p, y in shown), key=lambda d: len(d[0]))
    mean = {k: np.zeros_like(v) for k, v in model.state.items()}
    spread = {k: np.zeros_like(v) for k, v in model.state.items()}
    for step in range(1, steps + 1):  # Adam
        at = rng.integers(max(1, len(data) - BATCH + 1))
        chosen = data[at : at + BATCH]
        x, mask = _padded([d[0] for d in chosen])
        labels = np.zeros(mask.shape, np.float32)
        for i, (_, y) in enumerate(chosen):
            labels[i, : len(y)] = y
        for k, slope in model.slopes(x, mask, labels).items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            rate = 0.01 * (1 - step / (steps + 1))
            model.state[k] = model.state[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return model


def article_texts(pages: list[str], model: Labeller) -> list[str]:
    """The blocks of each page that the model puts in its article, one per line."""
    parsed = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, p in enumerate(parsed) if p), key=lambda i: len(parsed[i]))
    while order:
        size = max(1, min(128, 20_000 // len(parsed[order[min(127, len(order) - 1)]])))
        now, order = order[:size], order[size:]
        chance = model.chances(*_padded([np.array([describe(b) for b in parsed[i]]) for i in now]))[0]
        for row, i in zip(chance, now, strict=True):
            out[i] = "\n".join(b.text for b, c in zip(parsed[i], row, strict=False) if c >= 0.5)
    return out


def main_text(pages: DataFrame, model: Labeller, *, html_col: str = "html") -> DataFrame:
    """``pages`` without its html but with ``text``, the article's blocks joined by line ends.

    A null or empty page, or one without an article block, has an empty text.
    Pages are read one by one.  A column of ``pages`` named ``text`` is replaced.
    """
    kept = pages.drop("text")
    schema = kept.drop(html_col).withColumn("text", F.lit("")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, html_col):
            others = [c for c in batch.schema.names if c != html_col]
            texts = article_texts([h or "" for h in batch.column(html_col).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], names=[*others, "text"])

    return kept.mapInArrow(read, schema)
