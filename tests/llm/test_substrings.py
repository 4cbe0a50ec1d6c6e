import hashlib
import random
from collections import Counter

import pytest

from greenledger.llm import substrings

SPAN = substrings.SPAN


def cut_by_hand(texts: dict) -> dict:
    texts = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(t[p : p + SPAN] for t in texts.values() for p in range(len(t) - SPAN + 1))
    found = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - SPAN + 1):
            if counts[t[p : p + SPAN]] > 1:
                gone[p : p + SPAN] = b"\x01" * SPAN
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        found[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def made_texts() -> dict:
    rng = random.Random(3)
    bases = ["".join(rng.choices("ab ç", k=700)) for _ in range(4)]
    texts = {}
    for i in range(100):
        starts = [rng.randrange(500) for _ in range(rng.randrange(1, 6))]
        texts[i] = "".join(rng.choice(bases)[s : s + rng.randrange(90, 400)] for s in starts)
    return texts | {200: None, 201: "", 202: "a" * 900, 203: "ab" * 300, 204: "x" * 200, 205: "x" * 199, 206: texts[0], -1: texts[0]}


@pytest.mark.parametrize("most_places", [substrings.MOST_PLACES, 3])
def test_equals_brute_force(spark, most_places):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, at string")
    found = substrings.without_repeats(docs, most_places=most_places).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == cut_by_hand(texts)


def test_periodic_stretches_equal_brute_force(spark):
    """Rows of equal characters and other short rounds, made up, whole and in part, with and without text around them."""
    rng = random.Random(6)
    units = ["a", "ab", "=-", "".join(rng.choices("xyz", k=60)), "".join(rng.choices("xyz", k=130)), "".join(rng.choices("xyz", k=170))]
    texts = {}
    for i, unit in enumerate(units):
        long = unit * (6000 // len(unit))
        around = ["".join(rng.choices("pqrst", k=300)) for _ in range(2)]
        texts |= {
            10 * i: around[0] + long + around[1], 10 * i + 1: long[7:230], 10 * i + 2: "start" + long[5 : 5 + rng.randrange(180, 4000)],
            10 * i + 3: around[0][-150:] + long[:150], 10 * i + 4: long[3:3003] + "end" + long[:2500], 10 * i + 5: long[-90:] + around[1][:120],
        }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = substrings.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == cut_by_hand(texts)


def test_a_megabyte_of_one_character_has_few_anchors():
    text = b"=" * (1 << 20)
    places, _, repeat = substrings.without_rounds(text, *substrings.anchors(text))
    assert len(places) < 2000 and repeat.max() > len(text) - 1000


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_anchors_are_the_same_across_pieces(monkeypatch):
    text = random.Random(1).randbytes(9000)
    whole = substrings.anchors(text)
    monkeypatch.setattr(substrings, "PIECE", 1000)
    pieces = substrings.anchors(text)
    assert whole[0].tolist() == pieces[0].tolist() and whole[1].tolist() == pieces[1].tolist()


def test_suffix_order():
    rng = random.Random(2)
    stem = rng.randbytes(150)
    suffixes = [stem[: rng.randrange(151)] + bytes(rng.choices(b"ab", k=rng.randrange(6))) for _ in range(300)] + [b"", b"a", b"a"]
    order, agree = substrings.suffix_order(suffixes)
    assert [suffixes[i] for i in order] == sorted(suffixes) and sorted(order) == list(range(len(suffixes)))
    assert agree[1:] == [substrings.common(suffixes[i], suffixes[j]) for i, j in zip(order, order[1:])]
