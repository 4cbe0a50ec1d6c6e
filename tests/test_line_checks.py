"""Checks and approximate figures over hand-made billing lines."""

from __future__ import annotations

import datetime as dt

import pytest
from report_rows import billing_df, export_df, line

from greenledger.operators import quality, spend
from greenledger.operators.spend import cost_spikes, repeated_billing_lines
from greenledger.schemas import CARBON_EXPORT_SCHEMA


def test_repeated_lines_agree_in_every_bit(spark):
    later = dt.datetime(2024, 1, 31, 12, 0, 0, 1, tzinfo=dt.timezone.utc)
    rows = [{"cost": 0.0}, {"cost": -0.0}, {"cost": 2.0}, {"cost": 2.0}, {"cost": 2.0}, {"cost": 2.0, "export_time": later}]
    rows += [{"cost": 3.0, "project": None}, {"cost": 3.0, "project": {"number": None}}]
    got = repeated_billing_lines(export_df(spark, rows)).collect()
    assert [(r.cost, r.copies) for r in got] == [(2.0, 3)]


def test_lines_without_a_copy_stay_in_place_in_large_exports(spark, capsys, monkeypatch):
    lines = export_df(spark, [{"cost": float(i % 190)} for i in range(200)])
    monkeypatch.setattr(spend, "MARK_WORDS", 1)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with an export whose repeated hashes are too many for Spark to send to every task by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_billing_lines(lines)
        found.explain()
        assert sorted((r.cost, r.copies) for r in found.collect()) == [(float(i), 2) for i in range(10)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_billing_rule(spark):
    rows = [
        {}, {"invoice": {"month": "202401\n"}}, {"project": None}, {"cost": None}, {"cost": float("inf")}, {"currency": "USD\n"},
        {"currency": "usd"}, {"usage": {"amount": -1.0}}, {"usage": None}, {"cost": float("nan"), "location": None},
    ]
    passing, quarantine = quality.billing_validation(export_df(spark, rows))
    assert passing.count() == 2
    found = sorted(r.rule for r in quarantine.collect())
    assert found == ["bad_cost"] * 3 + ["bad_currency"] * 2 + ["bad_month", "bad_usage", "null_key", "null_key"]


def test_every_carbon_rule(spark):
    def row(day=1, location="l1", scope=1.0, scope2=1.0, project="1"):
        return ("A", dt.date(2024, 1, day), ("S", None), (None, project), (location, None), (scope, (scope2, None), 1.0), (3.0, None), 7)

    rows = [row(), row(day=15), row(location="L1"), row(scope=-1.0), row(scope2=None), row(project=None)]
    passing, quarantine = quality.carbon_validation(spark.createDataFrame(rows, CARBON_EXPORT_SCHEMA))
    assert passing.count() == 1
    assert sorted(r.rule for r in quarantine.collect()) == ["location_case", "negative", "not_month_start", "null_key", "null_scope"]


def test_spikes_stand_out_from_the_six_months_before(spark):
    months = [f"2023{m:02d}" for m in range(1, 8)]
    rows = [line(c, [], None, month=m) for m, c in zip(months, [10.0, 11.0, 9.0, 10.0, 11.0, 9.0, 40.0])]
    rows += [line(c, [], None, month=m, project=("p2", "2", "Two")) for m, c in zip(months[4:], [1.0, 1.0, 90.0])]
    got = cost_spikes(billing_df(spark, rows), "USD").collect()
    assert [(r.project_number, r.usage_month, r.net_cost, r.baseline_mean) for r in got] == [("1", dt.date(2023, 7, 1), 40.0, 10.0)]
