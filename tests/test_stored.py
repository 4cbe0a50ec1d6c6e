"""Stored tables: merge rules, reruns and stopped runs, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from greenledger.plans import incremental as inc
from greenledger.schemas import BILLING_EXPORT_SCHEMA, CARBON_EXPORT_SCHEMA

JAN = dt.date(2024, 1, 1)
FEB = dt.date(2024, 2, 1)


def carbon_row(account, project, month, version, scope1):
    return (account, month, ("svc", "Compute"), ("p", project), ("us-east1", "us-east1"),
            (scope1, (1.0, None), 2.0), (scope1 + 3.0, None), version)


def carbon_df(spark, rows):
    return spark.createDataFrame(rows, CARBON_EXPORT_SCHEMA)


def _order(row):
    return tuple(("", "") if v is None else (type(v).__name__, v) for v in row)


def rows_of(df):
    rows = [(r.billing_account_id, r.project.number if r.project else None, r.usage_month,
             r.carbon_model_version, r.carbon_footprint_kgCO2e.scope1) for r in df.collect()]
    return sorted(rows, key=_order)


def test_rows_without_a_month_survive_a_merge(spark, scratch):
    root = os.path.join(scratch, "carbon")
    for batch in ("d1", "d2"):
        inc.merge_carbon_batch(spark, root, carbon_df(spark, [carbon_row(batch, "1", None, 7, 1.0)]), batch)
    assert [r[0] for r in rows_of(inc.stored_carbon(spark, root))] == ["d1", "d2"]


def test_the_export_time_range_reaches_the_scan(spark, sf0001, capsys):
    inc._window(spark.read.parquet(f"{sf0001}/billing_export.parquet"), 10**15, 2 * 10**15).explain("formatted")
    pushed = next(x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x)
    assert "GreaterThan(export_time" in pushed and "LessThanOrEqual(export_time" in pushed


def billing_rows(spark):
    base = spark.createDataFrame([], BILLING_EXPORT_SCHEMA)
    times = ["2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-02 00:00:00", "2024-02-03 00:00:00"]
    one = spark.range(len(times)).select(
        F.lit("A").alias("billing_account_id"),
        F.element_at(F.array(*[F.lit(t) for t in times]), (F.col("id") + 1).cast("int")).cast("timestamp")
        .alias("export_time"),
        F.lit(1.25).alias("cost"),
        F.lit("USD").alias("currency"),
    )
    return base.unionByName(one, allowMissingColumns=True)


def micros(spark, text):
    return spark.sql(f"SELECT unix_micros(TIMESTAMP'{text}')").first()[0]


def test_load_keeps_repeats_and_ignores_reruns(spark, scratch):
    root = os.path.join(scratch, "lines")
    src = billing_rows(spark)
    inc.load_billing(spark, root, src, micros(spark, "2024-01-01 10:00:00"))
    assert inc.stored_lines(spark, root).count() == 2  # the two identical lines land together
    inc.load_billing(spark, root, src, micros(spark, "2024-01-01 10:00:00"))
    inc.load_billing(spark, root, src, micros(spark, "2024-03-01 00:00:00"))
    inc.load_billing(spark, root, src, micros(spark, "2024-02-01 00:00:00"))
    assert inc.stored_lines(spark, root).count() == 4
    assert inc.stored_lines(spark, root).exceptAll(src).count() == 0
