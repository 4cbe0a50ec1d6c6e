"""Exact top-n per group without funnelling a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, with a 1-based ``rank`` column.

    Two phases: rows are first ranked inside (group, hash bucket) slices, which
    spreads one large group over ``buckets`` tasks, and only each slice's top
    ``n`` survive. The final ranking then sees at most ``n * buckets`` rows per
    group. The result is exact, since a group's top ``n`` are each in their
    slice's top ``n``. ``order`` must be a total order for ranks to be stable.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    sliced = df.withColumn("_slice", bucket)
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= n)
