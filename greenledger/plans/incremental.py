"""Stored tables kept up to date run by run: carbon merged by key, billing lines
loaded by export time, and the report rewritten month by month.

All three keep their data and progress in one stored table (see
``greenledger.sources.stored``), so the data and the mark that says how far a
run got are committed together: a stopped run leaves the table as it was, and
a rerun finds its work done.

Scale: every run touches only what its new rows can change. A carbon delivery
rewrites the months it holds (months are part of the carbon key). A billing
load reads the source through a pushed-down export-time range. A report run
recomputes only the invoice months that new lines fall in. In the other months of
projects whose all-time labels gained a pair, it replaces the labels and leaves
cost, usage and emissions as stored. The month lists are small (months, not
rows) and are the only values brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.operators.billing import flat_lines, for_currency, label_arrays, label_elements
from greenledger.operators.carbon import carbon_latest_version, carbon_scopes
from greenledger.operators.report import build_report
from greenledger.schemas import BILLING_EXPORT_SCHEMA, CARBON_EXPORT_SCHEMA, LABEL, REPORT_SCHEMA
from greenledger.sources.stored import Manifest, commit, latest, new_folder, read_folders

MONTH_PART = "_month"
# Stands for rows without a month.
NO_MONTH = "none"
FILES_PER_MONTH = 4
LABEL_PAIRS_SCHEMA = T.StructType(
    [T.StructField("project_number", T.StringType(), True), *LABEL.fields]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_by_month(spark: SparkSession, rows: DataFrame, month: F.Column, root: str, label: str,
                    months: list[str]) -> dict[str, list[str]]:
    """Write rows split by month into one new folder; the folder of each listed month ([] if it got none)."""
    folder = new_folder(root, label)
    rows = rows.withColumn(MONTH_PART, F.coalesce(F.date_format(month, "yyyy-MM-dd"), F.lit(NO_MONTH)))
    # A month's rows go to a few tasks, not to every one, which would each write a file for it.
    spread = rows.withColumn("_file", F.floor(F.rand(7) * FILES_PER_MONTH)).repartition(MONTH_PART, "_file").drop("_file")
    spread.write.partitionBy(MONTH_PART).parquet(folder)
    out = {}
    for m in months:
        leaf = f"{folder}/{MONTH_PART}={m}"
        out[f"{label}/{m}"] = [leaf] if _exists(spark, leaf) else []
    return out


# Carbon deliveries merged by key.
def stored_carbon(spark: SparkSession, root: str) -> DataFrame:
    """The stored carbon table as of its newest commit."""
    return read_folders(spark, latest(spark, root).folders(), CARBON_EXPORT_SCHEMA)


def merge_carbon_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> Manifest:
    """Merge one carbon delivery into the stored table at ``root``.

    Per key (NULL parts equal), a higher model version replaces the stored
    rows, an equal one is added beside them and a lower one is ignored. A batch
    id already applied is skipped, so rerunning a delivery changes nothing.
    """
    base = latest(spark, root)
    applied = base.meta.get("applied", [])
    if batch_id in applied:
        return base
    month = F.trunc("usage_month", "month")
    months = sorted(NO_MONTH if r[0] is None else r[0].isoformat() for r in batch.select(month).distinct().collect())
    stored = read_folders(spark, base.folders(*[f"carbon/{m}" for m in months]), CARBON_EXPORT_SCHEMA)
    merged = carbon_latest_version(stored.unionByName(batch.select(*CARBON_EXPORT_SCHEMA.names)))
    written = write_by_month(spark, merged, month, root, "carbon", months)
    parts = {**base.parts, **written}
    return commit(spark, root, base, parts, {**base.meta, "applied": [*applied, batch_id]})


# Billing lines loaded by export time.
def _window(source: DataFrame, mark: int | None, cutoff: int) -> DataFrame:
    """Lines exported after ``mark`` and up to ``cutoff``; the bounds reach the Parquet scan."""
    t = F.col("export_time")
    cond = t <= F.timestamp_micros(F.lit(cutoff))
    if mark is not None:
        cond = cond & (t > F.timestamp_micros(F.lit(mark)))
    return source.where(cond)


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored line table as of its newest commit, every export column."""
    return read_folders(spark, latest(spark, root).folders(), BILLING_EXPORT_SCHEMA)


def load_billing(spark: SparkSession, root: str, source: DataFrame, cutoff_micros: int) -> Manifest:
    """Append the source lines exported after the stored mark and at or before the cutoff.

    The new mark is committed with the new folder; a cutoff at or below the
    mark does nothing. Identical lines stay as often as the source has them.
    """
    base = latest(spark, root)
    mark = base.meta.get("high_water")
    if mark is not None and cutoff_micros <= mark:
        return base
    folder = new_folder(root, "lines")
    _window(source.select(*BILLING_EXPORT_SCHEMA.names), mark, cutoff_micros).write.parquet(folder)
    parts = {**base.parts, f"lines/{base.version + 1:012d}": [folder]}
    return commit(spark, root, base, parts, {**base.meta, "high_water": cutoff_micros})


# The report, rewritten month by month.
def stored_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored report as of its newest commit."""
    m = latest(spark, root)
    return read_folders(spark, [f for k, v in m.parts.items() if k.startswith("report/") for f in v], REPORT_SCHEMA)


def refresh_report(
    spark: SparkSession, root: str, source: DataFrame, carbon: DataFrame, currency: str, cutoff_micros: int
) -> Manifest:
    """Bring the stored report up to the lines exported at or before the cutoff.

    New lines are kept in the table's own line store. Months recomputed: the
    invoice months of new lines in the currency. Every other stored month of a
    project whose label pairs grew (labels are all-time and ignore currency)
    is written again with the new labels, without reading a line.
    """
    base = latest(spark, root)
    mark = base.meta.get("high_water")
    if mark is not None and cutoff_micros <= mark:
        return base
    line_folder = new_folder(root, "lines")
    _window(source.select(*BILLING_EXPORT_SCHEMA.names), mark, cutoff_micros).write.parquet(line_folder)
    new = spark.read.schema(BILLING_EXPORT_SCHEMA).parquet(line_folder)
    lines = read_folders(spark, [*base.folders(*[k for k in base.parts if k.startswith("lines/")]), line_folder],
                         BILLING_EXPORT_SCHEMA)

    old_pairs = read_folders(spark, base.folders("labels"), LABEL_PAIRS_SCHEMA)
    pair_folder = new_folder(root, "labels")
    label_elements(new).distinct().subtract(old_pairs).write.parquet(pair_folder)
    grown = spark.read.schema(LABEL_PAIRS_SCHEMA).parquet(pair_folder)
    pairs = old_pairs.unionByName(grown)

    month = F.col("usage_month")
    new_months = {
        r[0] for r in flat_lines(for_currency(new, currency)).select("usage_month").distinct().collect()
    }
    relabelled = stored_report(spark, root).select(month, F.col("project.number").alias("project_number")).join(
        grown.select("project_number").distinct(), on="project_number", how="left_semi"
    )
    label_months = {r[0] for r in relabelled.select(month).distinct().collect()}
    months = sorted(m for m in new_months if m is not None)
    relabel = sorted(m for m in label_months - new_months if m is not None)

    parts = {**base.parts, f"lines/{base.version + 1:012d}": [line_folder],
             "labels": [*base.parts.get("labels", []), pair_folder]}
    if months:
        month_text = [m.strftime("%Y%m") for m in months]
        in_months = for_currency(lines, currency).where(F.col("invoice.month").isin(month_text))
        carbon_m = carbon.where(F.col("usage_month").isin(months))
        labels = label_arrays(pairs.distinct())
        rows = build_report(flat_lines(in_months), carbon_scopes(carbon_m), labels)
        parts.update(write_by_month(spark, rows, month, root, "report", [m.isoformat() for m in months]))
    if relabel:
        rows = read_folders(spark, base.folders(*[f"report/{m.isoformat()}" for m in relabel]), REPORT_SCHEMA)
        changed = pairs.join(grown.select("project_number").distinct(), "project_number", "left_semi").distinct()
        labels = label_arrays(changed).withColumnRenamed("labels", "new_labels")
        rows = rows.join(labels, F.col("project.number") == F.col("project_number"), "left").withColumn(
            "labels", F.coalesce("new_labels", "labels")
        ).select(*REPORT_SCHEMA.names)
        parts.update(write_by_month(spark, rows, month, root, "report", [m.isoformat() for m in relabel]))
    return commit(spark, root, base, parts, {**base.meta, "high_water": cutoff_micros})
