import numpy as np
from pyspark.sql import functions as F

from greenledger.llm.neighbours import nearest


def test_equals_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=24).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(40)}
    unusable = {900: None, 901: [], 902: [0.0] * 24, 903: [None] + [1.0] * 23, 904: [float("nan")] * 24, 905: [float("inf")] * 24}
    rows = [(i, v, 1) for i, v in (vectors | unusable).items()] + [(1000, [1.0, 2.0], 1), (1005, [3.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, dim int")
    found = nearest(table, F.col("vec_id") % 5 == 0, k=7, block_rows=90).toPandas()
    assert set(found["query_id"]) == {i for i in vectors if i % 5 == 0} | {1000, 1005}
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        if query < 1000:
            scores = {i: float(np.dot(vectors[query], v)) for i, v in vectors.items() if i != query}
            expected = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:7]
            assert part["vec_id"].tolist() == expected and part["rank"].tolist() == list(range(1, 8))
            assert np.allclose(part["score"], [scores[i] for i in expected], rtol=0, atol=1e-12)
        else:
            assert part["vec_id"].tolist() == [2005 - query] and part["score"].tolist() == [5.0]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
