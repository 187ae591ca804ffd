import os
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.packing import OpenWindows, packed_sequences
from tidemark.llm.pieces import PieceModel, decoded, encoded
from tidemark.llm.token_edits import TokenTree, edited_counts, token_counter
from tidemark.llm.word_codes import WordCodes
from tidemark.llm.words import find_words, hash_words, text_bytes


def test_pieces_cover_every_id_without_gaps(corpus, nothing, vocabularies):
    from tokenizers import Tokenizer

    file = os.path.join(vocabularies, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    ids = {r.text: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in corpus.collect()}
    text = {r.doc_id: r.text for r in corpus.collect() if r.doc_id is not None}
    rows = packed_sequences(corpus, file, window=256).collect()
    for r in rows:
        if r.doc_id is not None:
            own = ids[text[r.doc_id]]
            assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum(len(ids[r.text]) for r in corpus.collect())
    for _, pieces in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end <= 256
    assert packed_sequences(nothing, file).collect() == []


def test_tightest_window_is_chosen():
    rng, windows, room = random.Random(3), OpenWindows(50), []
    for length in sorted((rng.randint(1, 50) for _ in range(400)), reverse=True):
        fits = [r for r in room if r >= length]
        number, offset = windows.place(length)
        assert 50 - offset == (min(fits) if fits else 50)
        room = room + [50] if not fits else room
        room[number] -= length


def test_new_words_are_encoded_in_small_blocks():
    sizes = []
    codes = WordCodes(lambda words: sizes.append(len(words)) or [[int(w)] * (int(w) % 3) for w in words])
    for first in (0, 3_000):
        numbers = list(range(first, first + 7_000)) + [first, 5]
        data, at = text_bytes(pa.array([" ".join(map(str, numbers))]))
        starts, ends, _ = find_words(data, at)
        begin, length = codes.look_up(data, starts, ends, hash_words(data, starts, ends))
        assert [codes.ids[a : a + n].tolist() for a, n in zip(begin, length, strict=True)] == [[n] * (n % 3) for n in numbers]
    assert sum(sizes) == 10_000 and max(sizes) <= 2_000


def test_pieces_match_the_library(corpus, nothing, vocabularies):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    rows = decoded(encoded(corpus.withColumn("doc_id", F.xxhash64("text")), file), file).collect()
    texts = {r.h: r.text or "" for r in corpus.select(F.xxhash64("text").alias("h"), "text").collect()}
    assert len(rows) == corpus.count()
    for r in rows:
        want = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want)
    at_once = encoded(corpus.withColumn("doc_id", F.xxhash64("text")), file, decode_as="decoded").collect()
    assert sorted(at_once, key=str) == sorted(rows, key=str)
    assert decoded(encoded(nothing, file), file).collect() == []


def test_random_ids_decode_like_the_library(vocabularies):
    from sentencepiece import SentencePieceProcessor

    file, rng = os.path.join(vocabularies, "piece_bpe_32k.model"), random.Random(5)
    library, model = SentencePieceProcessor(model_file=file), PieceModel(file)
    for _ in range(300):
        ids = [rng.randint(3, 400) for _ in range(12)]
        assert model.decode(np.array(ids)) == library.decode(ids)


def test_edits_keep_counts_exact(vocabularies, prose):
    count, rng = token_counter(os.path.join(vocabularies, "byte_bpe_50k.tiktoken")), random.Random(2)
    for text in ["", "a", "  " * 700, prose(1, 900), "x" * 2000]:
        tree = TokenTree(text, count)
        for _ in range(12):
            start = rng.randint(0, len(text) + 2)
            end, new = start + rng.choice([0, 1, 5, 900]), rng.choice(["", " ", "  a", "\n", "'s", " the end", text[:700]])
            tree.edit(start, end, new)
            text = text[:start] + new + text[max(start, end) :]
            assert tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_edits_encode_a_small_part_only(spark, corpus, nothing, vocabularies, prose):
    file = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    edits = F.array(F.struct(F.lit(1000).cast("long").alias("start"), F.lit(1003).cast("long").alias("end"), F.lit("new").alias("text")))
    row = edited_counts(spark.createDataFrame([(1, prose(3, 4000))], "doc_id long, text string").withColumn("edits", edits), file).first()
    assert row.n_chars_encoded < row.n_chars_edited / 10
    assert edited_counts(corpus.withColumn("edits", edits), file).count() == corpus.count()
    assert edited_counts(nothing.withColumn("edits", edits), file).collect() == []


def test_models_with_inner_spaces_are_refused(monkeypatch, vocabularies):
    import sentencepiece

    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "id_to_piece", lambda self, i: f"a▁{i}")
    with pytest.raises(ValueError, match="inner spaces"):
        PieceModel(os.path.join(vocabularies, "piece_bpe_32k.model"))
