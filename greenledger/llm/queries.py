"""Corpus jobs over a folder of tables: each takes a SparkSession and the folder, and returns a DataFrame.

The folder holds ``documents.parquet``, ``pages.parquet`` and
``embeddings.parquet``. Every job works on the whole table and on whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm import archives
from greenledger.llm.jaccard import similar_documents
from greenledger.llm.licences import licence_notices
from greenledger.llm.lines import drop_repeated_lines
from greenledger.llm.maintext import extract_main_text
from greenledger.llm.mixing import mix
from greenledger.llm.neighbours import nearest
from greenledger.llm.pieces import encode_texts
from greenledger.llm.quality import quality
from greenledger.llm.shared import landing_path
from greenledger.llm.substrings import without_repeats


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def verdicts(docs: DataFrame) -> DataFrame:
    """Which documents to keep: short and repetitive ones fail outright, the rest by their quality posterior."""
    rows = quality(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "votes", "p_good",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and the verdict for all documents."""
    return verdicts(table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return similar_documents(table(spark, sf_dir, "documents"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices that each document quotes."""
    return licence_notices(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier place already has."""
    return drop_repeated_lines(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document enter the training mix."""
    return mix(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives and describe each page as read back from them."""
    folder = landing_path(spark, "archives")
    records = archives.read_records(archives.write_archives(table(spark, sf_dir, "pages"), folder), folder)
    records = archives.land(
        records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"), "archived"
    )
    # A revisit's payload is that of the response it refers to.
    responses = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("stored_bytes")
    ).distinct()
    revisits = records.where("record_type = 'revisit'").join(responses, ["refers_to", "payload_digest"]).withColumn("payload_bytes", F.col("stored_bytes"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return records.where("record_type = 'response'").select(columns).unionByName(revisits.select(columns))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with proof that they decode to the same text."""
    return encode_texts(table(spark, sf_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the byte strings that the corpus holds more than once."""
    return without_repeats(table(spark, sf_dir, "documents")).drop("kept")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, sf_dir, "pages"))
