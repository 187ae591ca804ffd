import re
from itertools import combinations

from tidemark.llm.repeated_passages import repeated_spans, without_repeats
from tidemark.llm.shared import connected_components, likely_rows
from tidemark.llm.similarity_join import similarity_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_only_texts_in_question_are_moved(spark):
    rows = spark.range(-3000, 3000).selectExpr("id", "'some text' text").union(spark.sql("select null, 'no id'"))
    ids = rows.where("id % 7 = 0").select("id")
    found = {r.id for r in likely_rows(rows, "id", ids).collect()}
    assert found >= {r.id for r in ids.collect()} and len(found) < 900
    named = rows.selectExpr("string(id) name", "text")
    assert "5" in {r.name for r in likely_rows(named, "name", named.where("name = '5'").select("name")).collect()}
    assert likely_rows(rows, "id", ids.limit(0)).collect() == []


def test_groups_match_all_pairs(corpus):
    rows = [(r.doc_id, shingles(r.text)) for r in corpus.collect()]
    group = {i: i for i, _ in rows if i is not None}
    for _ in rows:  # spreads the smallest id as far as it goes
        for (i, x), (j, y) in combinations([r for r in rows if r[0] is not None], 2):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group[i] = group[j] = min(group[i], group[j])
    found = similarity_groups(corpus).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {(i, len(x), group[i]) for i, x in rows if i is not None}
    assert {r.component_id for r in found if r.doc_id is None} == {1, None}


def test_groups_of_nothing(nothing):
    assert similarity_groups(nothing).collect() == []


def test_many_near_copies_form_one_group(spark, prose):
    text = prose(1, 120).split()
    copies = [(i, " ".join(text[: i % 100] + [f"edit{i}"] + text[i % 100 + 1 :])) for i in range(300)]
    found = similarity_groups(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_texts_are_read_once_for_sizes_and_common_shingles(spark, prose):
    rows = [(i, prose(i % 3, 30)) for i in range(6)]
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInArrow(seen, "doc_id long, text string")
    groups = similarity_groups(docs)
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(i, i % 3) for i in range(6)}
    assert reads.value == 2 * len(rows)  # once for sizes and common shingles, once for the index; copies need no comparison


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)}


def test_cut_words_match_a_plain_search(corpus):
    first, rows = {}, sorted((r.doc_id, r.text or "") for r in corpus.collect() if r.doc_id is not None)
    want = []
    for i, text in rows:
        words = WORD.findall(text)
        keep = [True] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j : j + 13]), i) < i:
                keep[j : j + 13] = [False] * 13
        want.append((i, len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep, strict=True) if k)))
    found = without_repeats(corpus).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found if r.doc_id is not None) == sorted(want)
    assert [r.n_removed for r in found if r.doc_id is None] == [0, 0]


def test_a_shared_passage_is_one_span(spark, prose):
    passage = prose(5, 40)
    rows = [(1, "start " + passage), (2, "another " + "opening " + passage + " end")]
    spans = repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.id, r.start, r.length, r.source_id, r.source_start) for r in spans] == [(2, 2, 28, 1, 1)]


def test_a_repeated_near_copy_keeps_only_its_changed_word(spark, prose):
    words = prose(6, 85).split()
    near = " ".join([*words[:32], "changed", *words[33:]])
    rows = [(1, " ".join(words)), (2, near), (2, near)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").collect()
    assert [(r.n_removed, r.kept_text) for r in found] == [(84, "changed")] * 2


def test_columns_named_like_the_keys_of_spans_stay(spark, prose):
    rows = [(i, prose(8, 40), "a", "b", "c") for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, span_id string, own_version string, _id string")
    found = without_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_removed, r.span_id, r.own_version, r._id) for r in found] == [(0, "a", "b", "c"), (40, "a", "b", "c")]


def test_nothing_is_cut_from_nothing(nothing):
    assert without_repeats(nothing).collect() == []
