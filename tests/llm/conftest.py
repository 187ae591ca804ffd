import os
import random

import pytest

COMMON = "the of and to in a is that for it on with as by be this".split()


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """A maker of invented sentences: ``prose(seed, words)``."""

    def make(seed, words):
        rng = random.Random(seed)
        word = lambda: rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choice(["ba", "re", "ti", "on", "lu", "ke", "sha"]) for _ in range(rng.randint(1, 4)))
        return " ".join(word() for _ in range(words))

    return make


@pytest.fixture(scope="session")
def corpus(spark, prose):
    """Made-up documents: copies, near copies, shared passages, odd white space, empty, null and very long texts."""
    base = [prose(i, 60 + i) for i in range(12)]
    near = [" ".join(["Changed", *b.split()[1:]]) for b in base[:6]]
    shared = [prose(100 + i, 30) + "\n" + prose(99, 20) + "\t " + prose(200 + i, 30) for i in range(6)]
    odd = ["", " \n ", "one", "One", "two words", "x" * 5000, "é▁ 日本語\r\nb  ", "a b c d e f g " * 10, prose(7, 67), prose(300, 4000)]
    texts = base + near + shared + odd + [None, None]
    rows = [(i * 3 + 1, t, "clash", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], rows[25], (None, base[0], "clash", 1), (None, "no id here", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)
