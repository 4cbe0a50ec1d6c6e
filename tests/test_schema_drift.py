"""Schema drift rows for unchanged, narrowed and retyped exports."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from greenledger import jobs
from greenledger.operators.quality import schema_drift
from greenledger.schemas import BILLING_REPORT_SCHEMA
from greenledger.sources import SchemaMismatch


def test_unchanged_exports_are_ok(spark, sf0001):
    rows = jobs.schema_drift_check(spark, sf0001).collect()
    assert rows and {r.status for r in rows} == {"ok"}
    fields = {(r.table_name, r.field) for r in rows}
    assert ("billing_export", "project.labels.key") in fields
    assert ("carbon_export", "carbon_footprint_kgCO2e.scope2.location_based") in fields
    assert len(fields) == len(rows)


def test_drift_statuses(spark):
    changed = T.StructType([
        f if f.name not in ("cost", "usage", "invoice") else T.StructField("cost", T.StringType())
        for f in BILLING_REPORT_SCHEMA.fields if f.name not in ("usage", "invoice")
    ] + [T.StructField("invoice", T.StringType()), T.StructField("extra", T.LongType())])
    rows = {r.field: (r.expected_type, r.found_type, r.status)
            for r in schema_drift(spark, {"b": [BILLING_REPORT_SCHEMA, changed]}, {"b": BILLING_REPORT_SCHEMA}).collect()}
    assert rows["cost"] == ("double", "string", "mistyped")
    assert rows["usage.unit"] == ("string", None, "missing")
    assert rows["invoice.month"] == ("string", None, "missing")
    assert rows["currency"] == ("string", "string", "ok")
    assert "extra" not in rows


def test_a_field_that_one_file_lacks_fails_the_read(spark, sf0001, scratch):
    whole = spark.read.parquet(f"{sf0001}/billing_export.parquet")
    whole.coalesce(1).write.parquet(f"{scratch}/billing_export.parquet")
    whole.drop("cost").coalesce(1).write.mode("append").parquet(f"{scratch}/billing_export.parquet")
    spark.read.parquet(f"{sf0001}/carbon_export.parquet").write.parquet(f"{scratch}/carbon_export.parquet")
    with pytest.raises(SchemaMismatch, match="cost missing"):
        jobs.billing_scan(spark, scratch)
    found = {r.field: r.status for r in jobs.schema_drift_check(spark, scratch).collect() if r.table_name == "billing_export"}
    assert found.pop("cost") == "missing" and set(found.values()) == {"ok"}


def test_partitioned_exports(spark, sf0001, scratch):
    folder = f"{scratch}/by month"
    carbon = spark.read.parquet(f"{sf0001}/carbon_export.parquet")
    carbon.write.partitionBy("usage_month", "carbon_model_version").parquet(f"{folder}/carbon_export.parquet")
    spark.read.parquet(f"{sf0001}/billing_export.parquet").write.partitionBy("currency").parquet(f"{folder}/billing_export.parquet")
    assert {r.status for r in jobs.schema_drift_check(spark, folder).collect()} == {"ok"}
    for job in (jobs.carbon_scan, jobs.billing_scan, jobs.scope_split_by_month):
        whole, parts = job(spark, sf0001), job(spark, folder)
        assert parts.schema == whole.schema
        assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    # A column that the folders name doesn't excuse one that a single file lacks.
    lacking = carbon.drop("usage_month", "carbon_model_version", "service").limit(5)
    lacking.write.parquet(f"{folder}/carbon_export.parquet/usage_month=2031-01-01/carbon_model_version=9")
    with pytest.raises(SchemaMismatch, match="service.id missing"):
        jobs.carbon_scan(spark, folder)


def test_footers_of_many_files_are_read_in_one_job(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/carbon_export.parquet").repartition(150).write.parquet(f"{scratch}/carbon_export.parquet")
    jobs.carbon_scan(spark, scratch)
    spark.sparkContext.setJobGroup("footers", "one read of an export")
    try:
        jobs.carbon_scan(spark, scratch)
        ran = spark.sparkContext.statusTracker().getJobIdsForGroup("footers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(ran) < 10
