"""Turn the documents table into training data, stage by stage.

Every stage takes what the one before it kept, and its result is written before
the next one reads it, so a run that loses executors repeats a stage at most.
Columns that documents have besides their own pass through every stage but the
last. Documents without an id go in the first stage, and rows that share an id
stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm.jaccard import similar_documents
from greenledger.llm.lines import drop_repeated_lines
from greenledger.llm.mixing import mix
from greenledger.llm.pieces import encode_texts
from greenledger.llm.queries import table, verdicts
from greenledger.llm.shared import land, word_array


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.join(verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; documents with nothing else go.

    ``n_chars`` follows the new text.
    """
    left = drop_repeated_lines(docs)
    left = left.where((F.col("lines_removed") == 0) | (F.size(word_array(F.col("text"))) > 0))
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's budget says, as that many rows."""
    times = mix(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    taken = docs.join(times.hint("shuffle_hash"), docs["doc_id"] == times["id"])
    row = F.struct(*[docs[c] for c in docs.columns])
    return taken.select(F.explode(F.array_repeat(row, times["copies"])).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts as SentencePiece ids."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_seen_lines),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
