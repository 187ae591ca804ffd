import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.centroids import clustered, with_inertia
from tidemark.llm.graph_search import nearest
from tidemark.llm.spelling import LETTERS, near_words, spelling_groups, with_roots


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) if len(long) == len(short) + 1 else False


@pytest.fixture(scope="module")
def words():
    """Invented words over few letters, so that many are alike."""
    rng = random.Random(3)
    found = {"".join(rng.choice("abcé×z") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    return {w: rng.randint(1, 40) for w in found} | {"x" * 3000: 5, "x" * 2999 + "y": 6}


def test_near_words_are_all_pairs_one_letter_apart(spark, words):
    pairs = near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    found = [frozenset((r.a, r.b)) for r in pairs]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset(p) for p in combinations(words, 2) if one_edit(*p)}
    assert all(words[r.a] == r.a_n and words[r.b] == r.b_n for r in pairs)


def test_word_tables_are_not_broadcast(spark, words):
    pairs = near_words(spark.createDataFrame(list(words.items()), "word string, n long"))
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_spelling_groups_match_a_plain_search(spark, words):
    rng = random.Random(4)
    text = [w if rng.random() < 0.8 else w.upper() for w, n in words.items() for _ in range(n)]
    rng.shuffle(text)
    docs = [(i, "--".join(text[i::9]) + " 5", 1) for i in range(9)] + [(9, None, 1), (10, "", 1), (11, " 12 .", 1)]
    found = {r.word: tuple(r)[1:] for r in spelling_groups(spark.createDataFrame(docs, "doc_id long, text string, n int"), min_length=3).collect()}
    counts = {}
    for _, t, _ in docs:
        for w in LETTERS.findall(t or ""):
            w = "".join(c.lower() if c.isascii() else c for c in w)
            counts[w] = counts.get(w, 0) + 1
    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 3}
    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    form = {w: min(near[w], key=lambda x: (-kept[x], x), default=None) for w in kept}
    form = {w: x if x and kept[x] >= 2 * kept[w] else None for w, x in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}


def test_roots_of_a_long_chain(spark):
    forms = [(str(i), str(i + 1)) for i in range(40)] + [("40", None), ("alone", None)]
    found = dict(map(tuple, with_roots(spark.createDataFrame(forms, "word string, form string")).collect()))
    assert found == {str(i): "40" for i in range(41)} | {"alone": "alone"}


def test_no_words_and_no_vectors(spark, nothing):
    assert spelling_groups(nothing).collect() == []
    none = spark.createDataFrame([(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert nearest(none, none).collect() == []


@pytest.fixture(scope="module")
def vectors():
    """Random vectors of unequal length, a very common one, and some that share no dimension with the others."""
    x = np.random.default_rng(9).normal(size=(1500, 16)) * np.linspace(0.5, 2, 1500)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return rows + [(2000 + i, rows[7][1]) for i in range(300)] + [(3000, [1.0, 2.0]), (3001, [1.0, 1.0]), rows[3], rows[3]]


def test_nearest_vectors_and_their_order(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash")).repartition(5)
    found = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    known = dict(vectors)
    assert set(found) == {i for i in known if i % 20 == 0}
    assert [(rank, i, score) for rank, i, score in found.pop(3000)] == [(1, 3001, 3.0)]
    same_size = {i: np.array(v) for i, v in known.items() if i < 3000}
    hits = 0
    for q, rows in found.items():
        exact = sorted((-float(same_size[q] @ v), i) for i, v in same_size.items() if i != q)[:10]
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [r[2] for r in rows] == pytest.approx([float(same_size[q] @ same_size[r[1]]) for r in rows], abs=1e-12)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        hits += len({round(s, 9) for s, _ in exact} & {round(-r[2], 9) for r in rows}) / len({round(s, 9) for s, _ in exact})
    assert hits / len(found) > 0.97


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-60, 60, (6, 8))[rng.integers(0, 6, 9000)] + rng.integers(-25, 25, (9000, 8))
    x[:50] = x[50]  # repeated vectors
    c = x[rng.choice(9000, 7, replace=False)].copy()
    c[6] = c[5]  # ties go to the first, so this one stays empty
    starts = c.tolist()
    apart = lambda: ((x[:, None] - c) ** 2).sum(2)
    for _ in range(4):
        own = apart().argmin(1)
        for k in range(7):
            if (own == k).any():
                c[k] = x[own == k].sum(0) // (own == k).sum()
    want = sorted(zip(range(9000), apart().argmin(1).tolist(), apart().min(1).tolist(), strict=True))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, vector array<long>").repartition(3)
    found, centroids = clustered(rows, starts, 4)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids == c.tolist()
    sums = with_inertia(found, centroids).select("cluster", "cluster_inertia", "inertia").distinct().collect()
    assert {r.inertia for r in sums} == {sum(r.cluster_inertia for r in sums)} == {sum(w[2] for w in want)}


def test_one_centroid_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1, 5]), (2, [2, 6])], "id long, vector array<long>")
    found, centroids = clustered(rows, [[0, 0]], 2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 2)]
    assert centroids == [[1, 5]]
    found, centroids = clustered(rows.limit(0), [[0, 0]], 2)
    assert (with_inertia(found, centroids).collect(), centroids) == ([], [[0, 0]])
