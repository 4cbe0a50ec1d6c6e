"""Rows without an id, repeated rows and columns whose names the operators use themselves."""

import random

import corpus_pipeline
from greenledger.llm import archives
from greenledger.llm.jaccard import similar_documents
from greenledger.llm.neighbours import nearest
from greenledger.llm.queries import archived_pages
from greenledger.llm.shared import land
from greenledger.llm.substrings import without_repeats
from pyspark.sql import functions as F

rng = random.Random(5)
WORDS = ["the", "of", "and", "a", "in", "was"] * 12 + ["".join(rng.choices("aeioustrnl", k=6)) for _ in range(200)]
PROSE = " ".join(" ".join(rng.choices(WORDS, k=12)) + "." for _ in range(20))
NAMES = ["copies", "copy", "id", "doc", "row", "removed", "lines_removed", "lines_before", "kept", "size", "text2", "component_id"]


def test_stages_take_columns_with_names_of_their_own(spark):
    rows = [(1, PROSE), (2, PROSE), (3, None), (4, ""), (None, PROSE), (None, None), (5, PROSE[::-1]), (5, PROSE[::-1])]
    docs = spark.createDataFrame(
        [(i, t, "en", None if i == 2 else "web", len(t or "")) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs = docs.select("*", *[F.lit("x").alias(name) for name in NAMES])
    for name, stage in corpus_pipeline.STAGES:
        after = land(stage(spark, docs, ""), "test-odd")
        if name != "piece encoding":
            assert after.columns == docs.columns, name
            assert after.where("doc_id = 1").count() >= (name != "source mixing"), name
        else:
            assert after.count() == docs.count()


def test_rows_without_an_id_are_left_out(spark):
    docs = spark.createDataFrame([(None, PROSE), (1, PROSE), (2, PROSE), (3, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert {r["doc_id"]: r["n_removed"] for r in without_repeats(docs).collect()} == {1: len(PROSE), 2: len(PROSE), 3: 0}
    vectors = [(None, [9.0, 9.0]), (1, [1.0, 2.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [2.0, 3.0]), (2, [2.0, 3.0])]
    for kind in ("float", "double"):
        found = nearest(spark.createDataFrame(vectors, f"vec_id long, embedding array<{kind}>"), F.col("vec_id") == 1, k=3)
        assert [tuple(r) for r in found.collect()] == [(1, 1, 2, 5.0)]


def test_repeated_pages_give_a_record_each(spark, tmp_path):
    pages = [(3, "http://a", "x"), (3, "http://a", "x"), (5, None, "x"), (5, None, "x"), (None, "http://b", "x"), (6, "", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r["page_id"], r["record_type"], r["refers_to"], r["payload_digest"]) for r in found] == [
        (3, "response", None, archives.digest(b"x"))] * 2 + [(5, "revisit", 3, archives.digest(b"x"))] * 2 + [
        (6, "response", None, archives.digest(b""))]
