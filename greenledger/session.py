"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Settings the jobs assume; safe to call on an existing session.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    measured sizes and splits skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their stored tables and stream checkpoints under it, so a lost
    executor or a restarted driver finds them again. Where a session has none, a
    folder in its warehouse, which all executors share too, becomes its
    checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")
