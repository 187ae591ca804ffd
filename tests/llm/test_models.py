import os
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, page_text, quality_classifier, spot_signatures
from tidemark.llm.fertility import _measure, with_fertility
from tidemark.llm.repeated_passages import _anchors
from tidemark.llm.spot_signatures import fingerprint, in_ranges, with_likeness, with_signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_base_counts_match_a_plain_count(corpus, nothing, vocabularies):
    file = os.path.join(vocabularies, "piece_bpe_32k.model")
    for r in with_fertility(corpus, file).collect():
        words = WORD.findall(r.text or "")
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = Counter(x for x in (r.text or "").split("\n") if WORD.search(x))
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or "")) and r.n_dup_lines == sum(lines.values()) - len(lines)
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert with_fertility(nothing, file).collect() == []


def test_large_batches_are_measured_in_little_memory(prose, vocabularies):
    # Made-up text: 4 MB of a few repeated sentences.
    text = prose(1, 400)
    batch = pa.record_batch({"text": pa.array([text] * ((4 << 20) // len(text)))})
    measures = {
        "fertility": (lambda: _measure(iter([batch]), os.path.join(vocabularies, "piece_bpe_32k.model"), "text", ["text"]), 100),
        "anchors": (lambda: _anchors(iter([batch.append_column("id", pa.array(range(batch.num_rows)))]), 13), 50),
    }
    for name, (measure, most_mb) in measures.items():
        list(measure())  # loads what is kept between batches
        tracemalloc.start()
        rows = sum(1 for _ in measure())
        peak = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        assert rows and peak < most_mb, (name, peak)


def test_noise_is_told_from_text(spark, vocabularies):
    # Made-up noise: symbols after every word.
    text = "When spring came, farmers opened both gates and let melted snow run through narrow channels toward fields that had been dry since late autumn. " + "Nobody expected floods."
    noise = " ".join(w + "###$$$" for w in (text + " " + text[::-1]).split())
    rows = spark.createDataFrame([(1, text), (2, noise)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in with_fertility(rows, os.path.join(vocabularies, "piece_bpe_32k.model")).collect()}
    assert kept == {1: True, 2: False}


def test_languages_of_unseen_texts(spark, nothing):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ert", "ung"], "cc": ["eau", "oi", "que"], "dd": ["ción", "llo", "ñe"]}
    make = lambda lang, seed: " ".join("".join(random.Random(f"{seed}{i}").choices(syllables[lang], k=3)) for i in range(12))
    rows = [(make(lang, n), lang, n) for lang in syllables for n in range(40)]
    docs = spark.createDataFrame(rows + [(None, "aa", 1), ("", None, 1), ("123 !", "bb", 1)], "text string, lang string, n int")
    model = language.train(docs.where("n < 30"))
    found = language.identify(docs.where("n >= 30 or n = 1"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.text and len(r.text) > 9)
    assert {r.lang_pred for r in found if not r.text or r.text == "123 !"} == {"und"}
    empty = language.train(nothing.withColumn("lang", F.lit("x")))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 4, 7, 20])
def test_codewords_differ_in_many_bits(n):
    codes = language.codewords(n)
    apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= min(2 ** (n - 2), 18)


def test_quality_of_unseen_texts(spark, prose):
    bad = lambda i: prose(i, 40).upper().replace(" ", "!! ")
    rows = [(prose(i, 40), 1, i) for i in range(80)] + [(bad(i), 0, i) for i in range(40)] + [(None, 1, 0), ("", 0, 1), ("x", None, 2)]
    docs = spark.createDataFrame(rows, "text string, quality int, n int")
    model = quality_classifier.train(docs.where("n < 30"))
    found = quality_classifier.scored(docs.withColumn("length", F.length("text")).where("n >= 30"), model).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in found)
    one = quality_classifier.train(docs.where("quality = 1"))
    assert all(r.score > 0.9 for r in quality_classifier.scored(docs, one).collect())


def test_descent_separates_and_keeps_to_its_bounds():
    rows = [np.array([0, 2]), np.array([0, 3]), np.array([1, 2]), np.array([1, 3])]
    weights = quality_classifier.descend(rows, np.array([1, 1, -1, -1]), np.ones(4), np.ones(4))
    assert weights[0] > 0 > weights[1] and abs(weights[2]) + abs(weights[3]) < 0.2


def test_network_gradient():
    rng, model = np.random.default_rng(0), page_text.Labeller()
    x = rng.standard_normal((2, 5, page_text.PATH + page_text.WORDS + page_text.SHAPE)).astype(np.float32)
    mask, labels = np.ones((2, 5), np.float32), (rng.random((2, 5)) > 0.5).astype(np.float32)
    mask[1, 3:] = 0

    def loss():
        chance = model.chances(x, mask)[0]
        return -((labels * np.log(chance) + (1 - labels) * np.log(1 - chance)) * mask).sum() / mask.sum()

    slopes = model.slopes(x, mask, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = model.state[name][at]
        model.state[name][at] = kept + 1e-2
        above = loss()
        model.state[name][at] = kept - 1e-2
        below = loss()
        model.state[name][at] = kept
        assert (above - below) / 2e-2 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_every_word_of_a_block_counts(prose):
    start = prose(1, 80)
    one, other = (page_text.describe(page_text.Block((), f"{start} {end}", 0.0)) for end in ("river", "stone"))
    assert (one != other).any()


@pytest.fixture(scope="module")
def page(prose):
    """A maker of invented pages, with or without an article element."""

    def make(i, marked):
        box, end = ("<article>", "</article>") if marked else ('<div class="post">', "</div>")
        body = "".join(f"<p>{prose(i * 9 + k, 30)}.</p>" for k in range(4))
        return f'<html><head><title>t</title><script>x("</p>")</script></head><body><nav><a href="/">{prose(i, 2)}</a></nav>{box}<h1>Title &amp; {i}</h1>{body}{end}<div class="comments"><p>{prose(i + 500, 20)}.</p></div><footer>{prose(i, 5)}</footer>'

    return make


def test_articles_of_unseen_layouts(spark, prose, page):
    rows = [(i, page(i, True)) for i in range(40)] + [(90, None), (91, ""), (92, "<p")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    model = page_text.train(pages, steps=200)
    other = spark.createDataFrame([(i, page(i, False)) for i in range(100, 110)], pages.schema)
    for r in page_text.main_text(pages.union(other), model).collect():
        if r.page_id < 90 or r.page_id >= 100:
            assert r.text == "\n".join([f"Title & {r.page_id}", *(prose(r.page_id * 9 + k, 30) + "." for k in range(4))])
        elif r.page_id < 92:
            assert r.text == ""


def test_articles_without_a_marked_page(spark, prose, page):
    long = page(1, True).replace("</article>", f"<p>{'long ' * 10_000}</p></article>")
    pages = spark.createDataFrame([(i, page(i, False)) for i in range(10)], "page_id long, html string")
    model = page_text.train(pages.union(spark.createDataFrame([(10, long)], pages.schema)))
    for r in page_text.main_text(pages, model).collect():
        assert r.text == "\n".join([f"Title & {r.page_id}", *(prose(r.page_id * 9 + k, 30) + "." for k in range(4))])


def test_signatures_follow_common_words(spark, corpus, nothing):
    rows = spark.createDataFrame([("the quick of brown fox jumps",), ("THE quick, of brown fox jumps!",), ("other",), ("",), (None,)], "text string")
    found = [r.s for r in with_signatures(rows, "text", "s").collect()]
    assert len(found[0]) == 3  # from the start, from "the" and from "of"
    assert found[0] == found[1] and len(found[2]) == 1 and found[3] == found[4] == []
    pairs = with_likeness(with_signatures(corpus, "text", "s"), "s", "s", "same")
    assert {r.same for r in pairs.select("same", fingerprint(F.col("s"))).collect()} == {1.0}
    assert with_signatures(nothing, "text", "s").collect() == []


@pytest.mark.parametrize(("percent", "split"), [(50, 2000), (75, 2)])
def test_near_copies_match_all_pairs(spark, corpus, prose, monkeypatch, percent, split):
    monkeypatch.setattr(spot_signatures, "SPLIT_ROWS", split)
    text = prose(1, 150).split()
    edited = [(1000 + i, " ".join(text[: i * 5] + prose(i, i * 4).split() + text[i * 9 :])) for i in range(1, 16)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string"))
    first, want = {}, {}
    rows = [r for r in with_signatures(docs, "text", "s").collect() if r.doc_id is not None and r.s]
    for r in sorted(rows, key=lambda r: r.doc_id):
        a = first.setdefault(frozenset(r.s), r.doc_id)
        if a != r.doc_id:
            want[a, r.doc_id] = 1.0
    for (x, a), (y, b) in combinations(first.items(), 2):
        if 100 * len(x & y) >= percent * len(x | y):
            want[min(a, b), max(a, b)] = len(x & y) / len(x | y)
    found = spot_signatures.similar_documents(docs, percent=percent).collect()
    assert len(found) == len(want) > 6 and {(r.a, r.b): r.likeness for r in found} == want


def test_every_row_sees_its_follower(spark):
    ids = [*range(0, 500, 7), 10_000, 10_001]
    docs, follow = in_ranges(spark.createDataFrame([(i, i) for i in ids], "doc_id long, tie long"), "doc_id", "tie")
    found = {r.doc_id: r.next for r in docs.withColumn("next", F.lead("doc_id").over(follow)).where("not guard").collect()}
    assert found == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_a_language_without_words_is_not_known(spark, prose):
    rows = [(prose(i, 40), "mm") for i in range(5)] + [("été où ça " * 9, "zz"), (None, "aa"), ("  ", "nn")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.langs == ["mm", "zz"]
    found = language.identify(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang for r in found if r.lang in ("mm", "zz"))


@pytest.mark.parametrize(
    "broken", ["<a " * 350_000, "<a b='>" * 200_000, "<a b=\"'" * 200_000, "<div>x" * 150_000 + "</p>" * 50_000, "<script" * 150_000 + ">", "<!" * 500_000]
)
def test_broken_pages_take_no_longer(broken):
    start = time.perf_counter()
    page_text.blocks(broken)
    assert time.perf_counter() - start < 30


def test_quotes_count_only_as_values():
    page = "<p title=it's>First part we don't lose.</p><p title='a > b' x=\"'\">Second.</p><p>5 < 6"
    assert [b.text for b in page_text.blocks(page)] == ["First part we don't lose.", "Second.", "5 < 6"]


def test_drawn_labels_are_bounded_and_repeatable(spark):
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    some = quality_classifier.some_labels(labels, most=2000)
    assert some.count() == 2000
    assert some.exceptAll(quality_classifier.some_labels(labels.repartition(3), most=2000)).count() == 0
    assert quality_classifier.some_labels(labels.limit(7), most=2000).count() == 7
