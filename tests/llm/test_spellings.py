import random
import re
from collections import Counter

import pytest

from greenledger.llm.spellings import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    """The same result by comparing all words with each other."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)])
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("cell_words, sample_words", [(10_000, 200_000), (15, 200_000), (30, 120)])
def test_same_variants_as_comparing_all_words(spark, cell_words, sample_words):
    rng = random.Random(11)
    parts = ["on", "er", "the", "é", "×a", "st", "ou", "ÿ", "le", "z"]
    words = ["".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(150)]
    # Made-up slips of the keyboard: a letter dropped, doubled, changed or swapped with the next.
    for w in list(words):
        i = rng.randrange(len(w) - 1)
        words += [w[:i] + w[i + 1 :], w[:i] + w[i] + w[i:], w[:i] + "o" + w[i + 1 :], w[:i] + w[i + 1] + w[i] + w[i + 2 :]]
    words += ["a" * 300, "a" * 301]
    texts = [None, "", "12 !?", *[
        " ".join(rng.choice([str.upper, str, str.title])(w) if w.isascii() else w for w in rng.choices(words, [1 / (i + 1) ** 0.6 for i in range(len(words))], k=60))
        for _ in range(250)
    ]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, cell_words=cell_words, sample_words=sample_words).collect()}
    expected = brute_force(texts)
    assert found == expected
    assert any(form and form != root for form, root, *_ in expected.values())


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
