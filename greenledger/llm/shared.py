"""Steps that the corpus operators have in common: word counts, landed tables, connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.session import checkpoint_dir

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD_BREAK = r"[ \t\n\x0B\f\r]+"


def word_array(text: Column) -> Column:
    """The words of a text as an array; empty for an empty or null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def landing_path(spark: SparkSession, name: str) -> str:
    """A new path in the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    Later steps then start from files that outlive any executor, and a step
    that is used twice runs once.
    """
    spark = df.sparkSession
    path = landing_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as rows ``(a, b)`` of longs.

    Returns ``(node, component)`` with the smallest node of each component.
    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour. Each step is a
    minimum per node (combined before the shuffle) and a join, so a node with
    very many links is never gathered in one place.
    """

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Links run from the larger node a to the smaller node b.
    links = land(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (
            both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a <> b")
        links = land(small.distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.groupBy("a").agg(F.min("b").alias("component")).select(
        F.col("a").alias("node"), "component"
    ).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
