import random

import numpy as np

from greenledger.llm.periodic import periodic_runs, text_runs


def brute_force(words):
    """Every run by trying all periods, and the words that stay."""
    runs, gone = [], set()
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            stretch = words[at : at + length]
            if length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                runs.append((at, length, q))
                gone.update(range(at + q, at + length))
            at = max(end, at) + 1
    return sorted(runs, key=lambda r: (r[0], r[2])), [w for i, w in enumerate(words) if i not in gone]


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [b"%d" % rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randint(1, rng.choice([4, 20, 70])))]
        times = rng.choice([1, 1, 3, 4, 5, 9])
        words += (part * times)[: len(part) * times - rng.randrange(len(part))]
    # Runs inside a repeated part: a short period within each round of a long one.
    return words * rng.choice([1, 1, 1, 4]) if len(words) < 150 else words


def test_same_runs_as_trying_all_periods():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(300)]
    found = text_runs(texts)
    assert sum(len(runs) for runs, _ in found) > 300
    assert max(runs[:, 2].max() for runs, _ in found if len(runs)) >= 64
    for words, (runs, left) in zip(texts, found):
        assert ([tuple(r) for r in runs.tolist()], left) == brute_force(words)


def test_thue_morse_words_have_no_run():
    bits = np.array([0])
    for _ in range(13):
        bits = np.concatenate([bits, 1 - bits])
    words = [b"%d" % b for b in bits]
    (runs, left), (again, _) = text_runs([words, words[:2500] * 4])
    assert len(runs) == 0 and left == words
    assert (0, 10000, 2500) in [tuple(r) for r in again.tolist()]


def test_odd_rows(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (3, "one two", "x"), (4, "no no\tno\n no no no end", "x"), (4, "no no no no no", "x"),
        (None, "a b " * 3000, "x"), (5, "\u00a0 " * 6, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    expected = [
        (1, 0, [], ""), (2, 0, [], ""), (3, 2, [], "one two"), (4, 7, [(0, 6, 1)], "no end"), (4, 5, [], "no no no no no"),
        (None, 6000, [(0, 6000, 2)], "a b"), (5, 6, [(0, 6, 1)], "\u00a0"),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
