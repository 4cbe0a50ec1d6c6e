import re
from collections import Counter

from pyspark.sql import functions as F

from greenledger.llm import quality as q

GOOD = "The house on the hill has a red roof and an old door. It was built by the sea. " * 1


def by_hand(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_measures_match_their_definition():
    texts = ["", " ", "a", "é ü 日本 x y", "a b c a b c a b", "x\nx\n\n \n \nx ", "#a|b <c> %\n" * 3, "a a a a", GOOD * 3]
    for text in texts:
        assert q.measure(text.encode())[:5] == by_hand(text), text


def test_every_row_gets_a_verdict(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, GOOD, "x"), (3, GOOD, "x"), (4, "a " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes string")
    found = q.quality(docs).toPandas()
    assert sorted(found["doc_id"]) == [1, 2, 3, 3, 4]
    assert not found[["n_words", "p_good", "good"]].isna().any().any()
    assert q.quality(docs.limit(0)).count() == 0


def test_rules_that_contradict_the_others_lose_their_say():
    # Two rules agree on which texts are bad; the third votes at random.
    patterns = {"+++": 450, "++-": 450, "--+": 50, "---": 50}
    share, accuracy = q.fit_accuracies(patterns)
    assert abs(share - 0.9) < 0.02
    assert q.posterior("--+", share, accuracy) < 0.1 < 0.9 < q.posterior("++-", share, accuracy)


def test_verdicts_agree_with_labels_never_shown_to_the_rules(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = q.quality(docs).where("n_words >= 50").join(labels, "doc_id")
    found = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("good").cast("int")).alias("kept")).collect()}
    assert found[1] > 0.98 and found[0] < 0.2
