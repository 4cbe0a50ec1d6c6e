"""The published report view and the installer, over catalog tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from greenledger import jobs
from greenledger.plans.publish import (
    MissingSourceTable,
    catalog_name,
    catalog_part,
    install_reports,
    publish_report_view,
)
from greenledger.sources.catalog import register_table


def _copy_exports(spark, src_dir, dest_dir):
    for name in ("billing_export", "carbon_export"):
        spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).write.parquet(os.path.join(dest_dir, name))


@pytest.fixture()
def sources(spark, sf0001, scratch):
    _copy_exports(spark, sf0001, scratch)
    ns = os.path.basename(scratch).replace("-", "_")
    billing = (ns, "billing_export")
    carbon = (ns, "carbon_export")
    register_table(spark, ns, "billing_export", os.path.join(scratch, "billing_export"))
    register_table(spark, ns, "carbon_export", os.path.join(scratch, "carbon_export"))
    return ns, billing, carbon


def test_view_equals_report(spark, sf0001, sources):
    ns, billing, carbon = sources
    view = publish_report_view(spark, (ns + "_views", "usd"), billing, carbon, "USD")
    want = jobs.cost_carbon_report(spark, sf0001)
    assert view.schema == want.schema
    assert view.exceptAll(want).count() == 0
    assert want.exceptAll(view).count() == 0


def test_view_is_logical_and_republish_replaces(spark, sources):
    ns, billing, carbon = sources
    name = (ns + "_views", "logical")
    before = publish_report_view(spark, name, billing, carbon, "USD").count()
    table = spark.table(".".join(billing))
    # Copy one billed month of one key under a new account, with its carbon row.
    key = spark.table(".".join(name)).select(
        "billing_account_id", "service.id", "project.number", "location.location", "usage_month"
    ).first()
    new_account = "000000-000000-NEWACC"
    extra_lines = table.where(
        (F.col("billing_account_id") == key[0]) & (F.col("service.id") == key[1])
        & (F.col("project.number") == key[2]) & (F.col("location.location") == key[3])
        & (F.col("currency") == "USD")
        & (F.col("invoice.month") == F.date_format(F.lit(key[4]), "yyyyMM"))
    ).withColumn("billing_account_id", F.lit(new_account))
    extra_carbon = spark.table(".".join(carbon)).where(
        (F.col("billing_account_id") == key[0]) & (F.col("service.id") == key[1])
        & (F.col("project.number") == key[2]) & (F.col("location.location") == key[3])
        & (F.col("usage_month") == F.lit(key[4]))
    ).withColumn("billing_account_id", F.lit(new_account))
    extra_lines.cache().count()
    extra_carbon.cache().count()
    extra_lines.write.insertInto(".".join(billing))
    extra_carbon.write.insertInto(".".join(carbon))
    after = spark.table(".".join(name))
    added = after.where(F.col("billing_account_id") == new_account).count()
    assert added >= 1
    assert after.count() == before + added
    publish_report_view(spark, name, billing, carbon, "USD")
    views = [t.name for t in spark.catalog.listTables(name[0]) if t.name == name[1]]
    assert views == [name[1]]


def test_quoted_currency_is_data(spark, sources):
    ns, billing, carbon = sources
    view = publish_report_view(spark, (ns + "_views", "quoted"), billing, carbon, "US\"D' OR '1'='1")
    assert view.count() == 0


def test_missing_source_fails_before_creating(spark, sources):
    ns, billing, _ = sources
    target_ns = ns + "_never_made"
    with pytest.raises(MissingSourceTable, match="no_such_table"):
        publish_report_view(spark, (target_ns, "v"), billing, (ns, "no_such_table"), "USD")
    assert not spark.catalog.databaseExists(target_ns)


def test_catalog_names_stay_distinct():
    assert catalog_part("cost_carbon_usd") == "cost_carbon_usd"
    assert catalog_part("green ops") == "q_xgreen_000020ops"
    assert catalog_name("finops-lab", "sandbox", "v") == ("q_xfinops_00002dlab__sandbox", "v")
    names = ["USD", "usd", "Usd", "green ops", "green_20_ops", "green_000020ops", "q_xgreen_000020ops", "a b", "a-b", "a__b", "a_b", "_a", "ÿ"]
    assert len({catalog_part(name).lower() for name in names}) == len(names)
    assert catalog_name("a__b", "c", "v") != catalog_name("a", "b__c", "v")


def test_install_statuses(spark, sources):
    ns, billing, carbon = sources
    # Requests invented for the test: the source project and dataset point at the registered copy.
    src_project, src_dataset = ns.split("__") if "__" in ns else (ns, "d")
    register_table(spark, *catalog_name(src_project, src_dataset, "billing_export"),
                   spark.table(".".join(billing)).inputFiles()[0].rsplit("/", 1)[0])
    register_table(spark, *catalog_name(src_project, src_dataset, "carbon_export"),
                   spark.table(".".join(carbon)).inputFiles()[0].rsplit("/", 1)[0])
    base = dict(view_project="views-p", view_dataset=ns, billing_project=src_project, billing_dataset=src_dataset,
                billing_table="billing_export", carbon_project=src_project, carbon_dataset=src_dataset,
                carbon_table="carbon_export")
    rows = [
        dict(base, config_id=3, view_name="usd", currency="USD"),
        dict(base, config_id=1, view_name="usd", currency="USD"),
        dict(base, config_id=2, view_name=None, currency="USD"),
        dict(base, config_id=4, view_name="gone", currency="USD", billing_table="billing_2019"),
        dict(base, config_id=5, view_name="blank", currency="  "),
        dict(base, config_id=6, view_name="chf", currency="CHF"),
    ]
    requests = spark.createDataFrame(rows, schema=(
        "config_id bigint, view_project string, view_dataset string, view_name string, billing_project string, "
        "billing_dataset string, billing_table string, carbon_project string, carbon_dataset string, "
        "carbon_table string, currency string"))
    got = [tuple(r) for r in install_reports(spark, requests).collect()]
    usd = spark.table(".".join(catalog_name("views-p", ns, "usd"))).count()
    assert usd > 0
    assert got == [
        (1, f"views-p.{ns}.usd", "installed", usd),
        (2, None, "missing_setting", None),
        (3, f"views-p.{ns}.usd", "installed", usd),
        (4, f"views-p.{ns}.gone", "missing_input", None),
        (5, f"views-p.{ns}.blank", "missing_setting", None),
        (6, f"views-p.{ns}.chf", "installed", 0),
    ]
