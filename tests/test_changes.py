"""Change drivers, double billing, rematched emissions, level shifts and label suggestions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import duckdb
import pytest
from greenledger.operators import drivers, rematch, suggestions
from greenledger.schemas import BILLING_EXPORT_SCHEMA, CARBON_EXPORT_SCHEMA


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("billing_export", "carbon_export"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet{'/*.parquet' if 'made-up' in folder else ''}')")
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in con.execute(sql).fetchall()]


def assert_same(found, expected, keys):
    """Rows equal by key, doubles up to the order in which they were added."""
    by_key = lambda rows: {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(expected) and by_key(found).keys() == by_key(expected).keys()
    other = by_key(expected)
    for key, values in by_key(found).items():
        for a, b in zip(values, other[key]):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6), (key, values, other[key])


def lines(spark, rows):
    """Billing lines from (start, hours, cost, project number, SKU, resource), made up for these tests."""
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([{
        "billing_account_id": "A", "service": {"id": "S", "description": None}, "sku": {"id": sku, "description": None},
        "usage_start_time": start + dt.timedelta(hours=at), "usage_end_time": start + dt.timedelta(hours=at + hours),
        "project": {"id": "p", "number": number, "name": "p", "labels": []}, "resource": {"name": "r", "global_name": resource},
        "location": {"location": "L"}, "cost": cost, "currency": "USD", "usage": {"amount": 1.0, "unit": "seconds"}, "credits": [],
        "invoice": {"month": (start + dt.timedelta(hours=at)).strftime("%Y%m")}, "cost_type": "regular",
    } for at, hours, cost, number, sku, resource in rows], BILLING_EXPORT_SCHEMA)


def test_edits_anywhere_in_a_key_are_found(spark):
    """Every pair of edits in a project number, and edits spread over the key, lead back to the spend."""
    number = "123456789012"
    slips = {number[:i] + x + number[i + 1 :] for i in range(12) for x in ("", "0")} | {number[:i] + "7" + number[i:] for i in range(13)}
    twice = {s[:i] + x + s[i + 1 :] for s in slips for i in range(len(s)) for x in ("", "5")} | slips
    keys = [("A", "S", s, "L") for s in twice] + [("A", "S ", number, "l"), ("B", "T", number, "L"), ("B", "T", number + "3", "L"), ("A", "S", "123", "L")]
    carbon = spark.createDataFrame([{
        "billing_account_id": a, "usage_month": dt.date(2024, 1, 15), "service": {"id": s}, "project": {"number": p}, "location": {"location": place},
        "carbon_footprint_kgCO2e": {"scope1": 0.0, "scope2": {"location_based": 1.0}, "scope3": 0.0},
        "carbon_footprint_total_kgCO2e": {"location_based": 1.5}, "carbon_model_version": 7,
    } for a, s, p, place in keys], CARBON_EXPORT_SCHEMA)
    billing = lines(spark, [(0, 1, 1.0, number, "K", "r"), (0, 1, 1.0, "12", "K", "r")])
    found = {(r.carbon_account_id, r.carbon_service_id, r.carbon_project_number, r.carbon_location): (r.spend_project_number, r.edits, r.emissions_kg)
             for r in rematch.dropped_emissions_rematch(billing, carbon, "USD").collect()}
    distance = lambda s: duckdb.execute("SELECT levenshtein(?, ?)", [s, number]).fetchone()[0]
    expected = {("A", "S", s, "L"): (number, distance(s), 1.5) for s in twice}
    expected |= {("A", "S ", number, "l"): (number, 0, 1.5), ("B", "T", number, "L"): (number, 2, 1.5), ("A", "S", "123", "L"): ("12", 1, 1.5)}
    assert found == expected
