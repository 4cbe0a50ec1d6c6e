import random

import corpus_pipeline
from greenledger.llm.shared import components, land


def test_components(spark):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(50)] + [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    label = {x: x for e in edges for x in e}
    for _ in range(len(label)):
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    alone = {a for a, b in edges if a == b}
    assert all(found.get(x, x) == c for x, c in label.items()) and set(label) - set(found) <= alone


def test_each_stage_does_its_part(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = land(stage(spark, docs, sf001), "test-stage")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    good, fresh, single, mixed, encoded = sizes[1:]
    assert sizes[0] > good > fresh >= single > 0 and mixed == encoded > 0
    assert docs.where("not restored").count() == 0


def test_stages_take_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = land(stage(spark, docs, sf001), "test-empty")
    assert docs.count() == 0
