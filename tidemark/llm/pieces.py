"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

The model's own procedure merges the best-scored neighbours of a text again and
again.  Here an Aho-Corasick automaton gives the longest piece at each place, and
a piece is taken if merging its text together with the previous piece's text
gives just these two back.  If no piece fits, the previous one is shortened; a
bitfield remembers places from which no encoding goes on, so none is tried twice.
A sequence in which all neighbours pass that test is the one that merging gives.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_codes import WordCodes, spans_to_places
from tidemark.llm.words import hash_words, small_batches, text_bytes

SPACE = "▁"  # stands for a space in pieces
BATCH_BYTES = 1 << 20  # text encoded at a time; the arrays for it take some forty times as much
BREAKS = np.isin(np.arange(256), [9, 10, 11, 12])  # in no longer piece; a carriage return is


class PieceModel:
    """A sentencepiece BPE model with byte fallback, a dummy prefix and no text normalisation."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.ids = {model.id_to_piece(i): i for i in ids if not special[i]}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) or len(p) > 1 and any(c in p for c in "\t\n\v\f") for p in self.ids):
            raise ValueError("pieces must not hold inner spaces, tabs or line ends")
        self.characters = {p for p in self.ids if len(p) == 1}
        self.longest = ahocorasick.Automaton()
        for piece in self.ids:
            self.longest.add_word(piece, len(piece))
        self.longest.make_automaton()
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.shorter = lru_cache(maxsize=1 << 16)(self._shorter)

        text = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            text[i] = bytes([b])
        text[model.unk_id()] = " ⁇ ".encode()
        self.unprefixed = {self.bytes[32], model.unk_id()}
        self.text_length = np.array([len(t) for t in text])
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.text = np.frombuffer(b"".join(text), np.uint8)

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging the best-scored neighbours, the leftmost of equals, until none is a piece."""
        part, after = list(text), list(range(1, len(text) + 1))
        before, queue = list(range(-1, len(text) - 1)), []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(part) and (score := self.score.get(part[i] + part[j])) is not None:
                heapq.heappush(queue, (-score, i, j, part[i] + part[j]))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if part[i] and after[i] == j and part[i] + part[j] == both:
                part[i], part[j], after[i] = both, "", after[j]
                if after[j] < len(part):
                    before[after[j]] = i
                offer(before[i], i)
                offer(i, after[i])
        return [p for p in part if p]

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [p for p in (left, right) if p]

    def _shorter(self, piece: str) -> str:
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces themselves."""
        reach, closed, fits = [1] * len(text), bytearray(len(text) + 1), self.fits
        for end, length in self.longest.iter(text):  # longer matches of a place end later
            reach[end - length + 1] = length
        pieces, last, at, piece = [], "", 0, text[: reach[0]]
        while True:
            end = at + len(piece)
            if not closed[end] and fits(last, piece):
                pieces.append(piece)
                if end == len(text):
                    return pieces
                last, at, piece = piece, end, text[end : end + reach[end]]
            elif len(piece) == 1 or not (piece := self.shorter(piece)):
                closed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                last = pieces[-1] if pieces else ""

    def encode_unit(self, unit: bytes) -> list[int]:
        """Ids of a stretch with spaces at its start only."""
        text = unit.decode().replace(" ", SPACE)
        # Runs of spaces share one score, so they merge from the left and the neighbour test does not hold.
        split = self.merge if text.startswith(SPACE * 2) else self.split
        if self.characters.issuperset(text):
            return [self.ids[p] for p in split(text)]
        out, known = [], ""
        for c in text:
            if c in self.ids:
                known += c
                continue
            out += [self.ids[p] for p in split(known)] if known else []
            out += [self.bytes[b] for b in c.encode()]
            known = ""
        return out + ([self.ids[p] for p in split(known)] if known else [])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids without the prefix space; a byte that belongs to no character becomes U+FFFD."""
        raw = self.text[spans_to_places(self.text_start[ids], self.text_length[ids])].tobytes()
        first = ids[np.flatnonzero(self.text_length[ids])[:1]]
        raw = raw[1:] if raw.startswith(b" ") and int(first[0]) not in self.unprefixed else raw
        try:
            return raw.decode()
        except UnicodeDecodeError:
            out = ""
            while raw:
                size = 1 if raw[0] < 0xC0 else 2 if raw[0] < 0xE0 else 3 if raw[0] < 0xF0 else 4
                char = raw[:size].decode(errors="replace")
                out += char if len(char) == 1 and char != "\ufffd" else "\ufffd"
                raw = raw[size if len(char) == 1 and char != "\ufffd" else 1 :]
            return out


@lru_cache(maxsize=2)
def _model(model_file: str) -> tuple[PieceModel, WordCodes]:
    model = PieceModel(model_file)
    return model, WordCodes(lambda units: [model.encode_unit(u) for u in units], limit=3_000_000)


def encode_texts(texts: pa.Array, model: PieceModel, codes: WordCodes) -> Iterator[np.ndarray]:
    """The ids of each text, with begin and end ids."""
    data, at = text_bytes(texts)
    if (data == 0xE2).any():  # the space sign itself reads as a space
        data, at = text_bytes(pc.replace_substring(texts.fill_null(""), SPACE, " "))
    length = np.diff(at)
    size = length + (length > 0)
    edges = np.concatenate([[0], np.cumsum(size)])
    padded = np.full(edges[-1], 32, np.uint8)
    padded[spans_to_places(edges[1:] - length, length)] = data
    space, brk = padded == 32, BREAKS[padded]
    begins = space | brk
    begins[1:] &= ~space[:-1] | brk[1:]
    begins[1:] |= brk[:-1]
    begins[edges[:-1][size > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(padded))
    rows = np.searchsorted(starts, edges)
    begin, length = codes.look_up(padded, starts, ends, hash_words(padded, starts, ends))
    for low, high in zip(rows[:-1], rows[1:], strict=True):
        yield np.concatenate([[model.begin], codes.ids[spans_to_places(begin[low:high], length[low:high])], [model.end]]).astype("<u4")


def encoded(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text", decode_as: str | None = None) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``token_ids``, the ids as little-endian unsigned 32-bit integers.

    Begin and end ids are counted and stored; a null or empty text has only
    those.  Repeated rows and rows without an id are encoded like any other.
    Other columns are ignored.  ``decode_as`` names a further column for the text
    that the ids decode to, worked out by the same Python workers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, codes = _model(model_file)
        for batch in small_batches(batches, text_col, BATCH_BYTES):
            found = list(encode_texts(batch.column(text_col), model, codes))
            new = {"n_tokens": pa.array([len(x) for x in found], pa.int64()), "token_ids": pa.array([x.tobytes() for x in found], pa.binary())}
            if decode_as:
                new[decode_as] = pa.array([model.decode(x) for x in found], pa.string())
            yield pa.record_batch([batch.column(id_col), *new.values()], names=[id_col, *new])

    rows = docs.select(id_col, text_col)
    text_back = f", `{decode_as}` string" if decode_as else ""
    return rows.mapInArrow(encode, f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_tokens long, token_ids binary{text_back}")


def decoded(tokens: DataFrame, model_file: str, *, out: str = "decoded") -> DataFrame:
    """``tokens`` with the text of ``token_ids`` as column ``out``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _model(model_file)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            texts = [None if x is None else model.decode(np.frombuffer(x, "<u4")) for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, out])

    return tokens.mapInArrow(decode, tokens.withColumn(out, F.lit(None).cast("string")).schema)
