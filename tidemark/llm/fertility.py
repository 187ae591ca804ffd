"""Text quality rules from how well a public vocabulary fits a text.

A vocabulary cuts running text of its languages into few, varied pieces.  Noise
shows in three numbers per text: characters per token (low for random letters,
keys and encoded data, high for runs of one character), the share of tokens that
stand for a single byte because no piece fits, and the entropy of the tokens (low
when a few tokens come back all the time, as in tables or text laced with
symbols).  Each script has its own bands, since a vocabulary
that knows a script badly spends more tokens on good text as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_codes import WordCodes, spans_to_places
from tidemark.llm.words import find_words, hash_windows, hash_words, mix, small_batches, text_bytes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8
ENTROPY_TOKENS = 128
BATCH_BYTES = 1 << 20  # text measured at a time; the arrays for it take some forty times as much

#: Script by first byte of a UTF-8 letter: ASCII letters and U+00C0-U+024F, U+0370-U+03FF,
#: U+0400-U+052F, U+0590-U+06FF, U+3040-U+9FFF, U+AC00-U+D7AF.
SCRIPTS = ["latin", "greek", "cyrillic", "semitic", "cjk", "hangul"]
LEAD = np.full(256, len(SCRIPTS), np.uint8)
for _script, _bytes in enumerate(
    [[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], range(0xCD, 0xD0), range(0xD0, 0xD5), range(0xD6, 0xDC), range(0xE3, 0xEA), range(0xEA, 0xEE)]
):
    LEAD[list(_bytes)] = _script

#: Per script: least and most characters per token, most byte tokens (share), least entropy (share of the
#: most that as many tokens can have).  Scripts that the vocabulary spells in letters or bytes reuse few tokens.
BANDS = {
    "latin": (1.3, 12.0, 0.25, 0.785),
    "greek": (0.7, 6.0, 0.5, 0.5),
    "cyrillic": (1.0, 12.0, 0.3, 0.7),
    "semitic": (0.5, 6.0, 0.7, 0.5),
    "cjk": (0.3, 4.0, 0.9, 0.5),
    "hangul": (0.3, 4.0, 0.9, 0.5),
    "other": (0.25, 12.0, 1.0, 0.5),
}


@lru_cache(maxsize=4)
def _codes(model_file: str) -> tuple[WordCodes, np.ndarray]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    return WordCodes(lambda words: model.encode([w.decode() for w in words], num_threads=1)), is_byte


def _total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring edges."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(running[edges])


def repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per text the number of words in runs of eight that the text has more than once."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    windows = hash_windows(hashes, REPEAT_WORDS)
    inside = np.flatnonzero(row[: len(windows)] == row[len(row) - len(windows) :])
    if len(inside):
        own = mix(windows[inside] + mix(row[inside].astype(np.uint64)))
        _, number, count = np.unique(own, return_inverse=True, return_counts=True)
        again = inside[count[number] > 1]
        np.add.at(covered, again, 1)
        np.subtract.at(covered, again + REPEAT_WORDS, 1)
    return _total(np.cumsum(covered)[:-1] > 0, rows)


def repeated_lines(data: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text the number of lines with a word that equal an earlier line of it."""
    begins = np.union1d(at[:-1], np.flatnonzero(data == 10) + 1)
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    row = np.searchsorted(at, begins, "right") - 1
    has_word = np.diff(np.searchsorted(starts, np.append(begins, len(data)))) > 0
    begins, ends, row = begins[has_word], ends[has_word], row[has_word]
    ends = ends - (data[ends - 1] == 10)
    own = mix(hash_words(data, begins, ends) + mix(row.astype(np.uint64)))
    return np.bincount(row, minlength=len(at) - 1) - np.bincount(row[np.unique(own, return_index=True)[1]], minlength=len(at) - 1)


def token_entropy(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per text the entropy of its tokens, as a share of the most possible.

    It is the mean over blocks of 128 tokens, the last of which ends with the
    text, so that long and short texts compare.  A text of fewer tokens is one
    block; one of fewer than two has 1.
    """
    out, held, owner = np.ones(len(edges) - 1), [np.empty(0, np.int64)], []
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if high - low >= ENTROPY_TOKENS:
            held.append(np.append(np.arange(low, high - ENTROPY_TOKENS, ENTROPY_TOKENS), high - ENTROPY_TOKENS))
            owner.append((i, len(held[-1])))
        elif high - low > 1:
            count = np.unique(ids[low:high], return_counts=True)[1]
            out[i] = 1 - (count * np.log2(count)).sum() / (high - low) / np.log2(high - low)
    begins = np.concatenate(held)
    if len(begins):
        blocks = np.sort(ids[begins[:, None] + np.arange(ENTROPY_TOKENS)], axis=1)
        new = np.ones(blocks.shape, bool)
        new[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
        at = np.flatnonzero(new)
        count = np.diff(np.append(at, new.size))
        common = np.bincount(at // ENTROPY_TOKENS, count * np.log2(count)) / ENTROPY_TOKENS / np.log2(ENTROPY_TOKENS)
        rows, blocks_of = np.array(owner).T
        out[rows] = 1 - np.add.reduceat(common, np.cumsum(blocks_of) - blocks_of) / blocks_of
    return out


def _measure(batches: Iterator[pa.RecordBatch], model_file: str, text_col: str, others: list[str]) -> Iterator[pa.RecordBatch]:
    codes, is_byte = _codes(model_file)
    for batch in small_batches(batches, text_col, BATCH_BYTES):
        data, at = text_bytes(batch.column(text_col))
        starts, ends, rows = find_words(data, at)
        hashes = hash_words(data, starts, ends)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        word_chars = _total(points[ends] - points[starts], rows)
        begin, length = codes.look_up(data, starts, ends, hashes)
        ids = codes.ids[spans_to_places(begin, length)]
        edges = np.concatenate([[0], np.cumsum(length)])[rows]
        script = np.argmax([_total(LEAD[data] == s, at) for s in range(len(SCRIPTS))] + [np.zeros(len(batch))], axis=0)
        has_letter = _total(LEAD[data] < len(SCRIPTS), at) > 0
        names = np.array([*SCRIPTS, "other"], object)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in others), pa.array(np.diff(rows)), pa.array(word_chars), pa.array(_total(SYMBOLS[data], at)),
                pa.array(repeated_lines(data, at, starts)), pa.array(repeated_words(hashes, rows)),
                pa.array(names[np.where(has_letter, script, len(SCRIPTS))], pa.string()), pa.array(np.diff(edges)), pa.array(_total(is_byte[ids], edges)), pa.array(token_entropy(ids, edges)),
            ],
            names=[*others, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "script", "n_tokens", "n_byte_tokens", "entropy"],
        )


def with_verdict(found: DataFrame) -> DataFrame:
    """Measured rows with ``chars_per_token``, ``byte_share``, ``base_failed`` and ``kept``."""
    found = found.withColumns({
        "chars_per_token": F.col("word_chars") / F.greatest("n_tokens", F.lit(1)),
        "byte_share": F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1)),
        "base_failed": F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"),
    })
    inside = F.lit(False)
    for script, (least, most, most_bytes, least_entropy) in BANDS.items():
        band = F.col("chars_per_token").between(least, most) & (F.col("byte_share") <= most_bytes) & (F.col("token_entropy") >= least_entropy)
        inside = F.when(F.col("script") == script, band).otherwise(inside)
    return found.withColumn("kept", ~F.col("base_failed") & inside)


MEASURES = {
    **dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "long"),
    **{"script": "string", "n_tokens": "long", "n_byte_tokens": "long", "token_entropy": "double"},
}


def with_fertility(docs: DataFrame, model_file: str, *, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs``, with or without its texts, and counts, the vocabulary's measures and ``kept``.

    Counts: ``n_words`` (split at ASCII white space), ``word_chars`` (their code
    points), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in runs of eight that
    the text has more than once).  Measures: ``script``, ``chars_per_token``,
    ``byte_share``, ``token_entropy``.  ``base_failed``: under 20 words or over
    30% repeated words.  ``kept``: not failed, and every measure within the band
    of the script.  ``model_file`` names a sentencepiece model whose pieces end
    at white space.  A null text has no words.  Rows are judged one by one.
    Columns of ``docs`` with the new names are replaced.
    """
    rows = docs.drop(*MEASURES, "chars_per_token", "byte_share", "base_failed", "kept")
    others = [c for c in rows.columns if keep_text or c != text_col]
    schema = rows.select(*others, *[F.lit(None).cast(kind).alias(name) for name, kind in MEASURES.items()]).schema
    return with_verdict(rows.mapInArrow(lambda b: _measure(b, model_file, text_col, others), schema))
