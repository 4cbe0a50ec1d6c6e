import random
import re

import pytest

from greenledger.llm import jaccard
from greenledger.llm.shingles import shingle_sets


def groups_by_hand(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_texts() -> dict:
    rng = random.Random(5)

    def word():
        return rng.choice("ab") + str(rng.randrange(400))

    common = [word() for _ in range(60)]
    texts = {}
    for base in range(12):
        words = [word() for _ in range(rng.choice([3, 8, 30, 120, 400]))]
        for copy in range(8):
            new = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                new[rng.randrange(len(new))] = word()
            texts[100 * base + copy] = " ".join(new + (common if copy % 3 == 0 else []))
    texts |= {5000: None, 5001: "", 5002: " \n", 5003: "one", 5004: "ONE", 5005: "one two three four", 5006: "É a", 5007: "é a",
              5008: "x " * 50_000, 5009: "w" * 3_000_000, -7: "b b b b b b"}
    return texts


@pytest.mark.parametrize("border, block, frequent", [
    (None, None, None), (10**9, None, None), (0, None, None), (None, 150, None), (None, 2000, 3)])
def test_groups_equal_brute_force(spark, monkeypatch, border, block, frequent):
    if border is not None:
        monkeypatch.setattr(jaccard, "cheapest_border", lambda sets: border)
    if block:
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    if frequent:
        monkeypatch.setattr(jaccard, "SLICES", 2)
        monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, doc int, n int")
    found = jaccard.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_hand(texts)
    assert len(found) == len(texts)


def test_pages_that_share_half_their_text_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 5000)
    compared = []
    monkeypatch.setattr(jaccard, "_linked", lambda grouped, linked=jaccard._linked: compared.append(grouped.count()) or linked(grouped))
    rng = random.Random(6)
    half = " ".join(str(rng.random()) for _ in range(200))
    pages = [(i, half + " " + " ".join(str(rng.random()) for _ in range(200))) for i in range(100)]
    pages.append((100, pages[7][1] + " more"))
    found = jaccard.similar_documents(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i for i in range(100)} | {100: 7}
    assert compared == [2]


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_do_not_depend_on_neighbours_or_place():
    texts = [b"a b c d e f", None, b"  A b\tc d e   f\n", b"x", b"a b c d e"]
    alone = [next(iter(shingle_sets([t]))).tolist() for t in texts]
    assert [s.tolist() for s in shingle_sets(texts)] == alone
    assert alone[0] == alone[2] and len(alone[0]) == 2 and set(alone[4]) < set(alone[0])
