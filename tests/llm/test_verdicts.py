import random

from greenledger.llm.queries import verdicts


def test_short_and_repetitive_documents_fail_whatever_the_rules_say(spark):
    """Texts made up here, around the limits of 50 words and of half the words in repeated triples."""
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "word " * 49, 3: "word " * 50}
    for i in range(4, 200):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([20, 49, 50, 51, 80, 200]))]
        # A stretch of the text said twice.
        again = rng.randrange(len(words))
        texts[i] = " ".join(words + words[:again])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in verdicts(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = (text or "").split()
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {t: triples.count(t) for t in triples}
        repeated = {k + j for k, t in enumerate(triples) if seen[t] > 1 for j in range(3)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert rows[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    assert {r["base_failed"] for r in rows.values()} == {True, False}
