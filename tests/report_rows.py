"""Small hand-built billing and carbon rows covering the report's edge cases.

All values are made up for the tests. Unless a row says otherwise a line is
account A, service (S1, Compute), project (p1, 1, One) with no labels,
location (L1, US, L1, a), month 202301, currency USD.
"""

from __future__ import annotations

import datetime as dt

from greenledger.schemas import BILLING_EXPORT_SCHEMA, BILLING_REPORT_SCHEMA, CARBON_REPORT_SCHEMA

SVC = ("S1", "Compute")
LOC_A = ("L1", "US", "L1", "a")
LOC_B = ("L1", "US", "L1", "b")
GLOBAL = ("global", None, None, None)
PROD = [("env", "prod")]


def line(
    cost,
    credits,
    usage,
    *,
    account="A",
    project=("p1", "1", "One"),
    labels=(),
    location=LOC_A,
    month="202301",
    currency="USD",
):
    proj = None if project is None else (*project, None if labels is None else list(labels))
    return (
        account,
        SVC,
        proj,
        location,
        (month,),
        currency,
        cost,
        None if credits is None else [(a,) for a in credits],
        usage,
    )


BILLING_ROWS = [
    line(10.0, [-1.0, None], ("seconds", 100.0), labels=PROD),  # b1
    line(5.0004, None, ("seconds", 50.0004), labels=PROD),  # b2
    line(0.0004, [], ("seconds", 0.0004)),  # b3
    line(2.0, [-3.0], ("bytes", 7.0), location=LOC_B),  # b4
    line(1.0, [], ("seconds", 0.0), project=("p1", "1", "Uno")),  # b5
    line(99.0, [], ("seconds", 999.0), currency="EUR"),  # b6
    line(99.0, [], ("seconds", 999.0), currency="usd"),  # b7
    line(
        99.0,
        [],
        ("seconds", 0.0),
        currency="EUR",
        account="B",
        month="202212",
        labels=[("env", "dev"), ("owner", None)],
    ),  # b8
    line(0.0625, [-0.125], None, project=("p2", "2", "Two"), labels=None, location=GLOBAL),  # b9
    line(None, [-5.0], ("seconds", 1.0), project=("p3", "3", "Three")),  # b10
    line(4.0, [], ("seconds", 0.0), project=None),  # b11
    line(8.0, [], ("seconds", 0.0), month="202302"),  # b12
]

JAN = dt.date(2023, 1, 1)


def carbon(project, location, month, s1, s2, s3, total):
    return ("A", month, ("S1",), None if project is None else (project,), (location,), (s1, (s2,), s3), (total,))


CARBON_ROWS = [
    carbon("1", "L1", JAN, 0.1114, 2.2224, 0.3334, 2.6672),  # c1
    carbon("2", "global", JAN, 0.0, None, 0.5, 0.5),  # c2
    carbon("3", "L1", JAN, 1.0, 1.0, 1.0, 3.0),  # c3
    carbon("3", "L1", JAN, 2.0, 2.0, 2.0, 6.0),  # c4
    carbon(None, "L1", JAN, 1.0, 1.0, 1.0, 3.0),  # c5
    carbon("1", "L1", dt.date(2023, 2, 15), 1.0, 1.0, 1.0, 3.0),  # c6
]


def billing_df(spark, rows=None):
    return spark.createDataFrame(BILLING_ROWS if rows is None else rows, BILLING_REPORT_SCHEMA)


def carbon_df(spark, rows=None):
    return spark.createDataFrame(CARBON_ROWS if rows is None else rows, CARBON_REPORT_SCHEMA)


def export_df(spark, rows):
    """Billing lines with every export field; each row is a dict of what differs from the line below."""
    at = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    usual = {
        "billing_account_id": "A", "service": {"id": "S1"}, "sku": {"id": "K1"}, "usage_start_time": at, "usage_end_time": at,
        "project": {"number": "1", "name": "One"}, "resource": {"global_name": "r"}, "location": {"location": "L1"},
        "export_time": at, "cost": 1.0, "currency": "USD", "currency_conversion_rate": 1.0, "credits": [],
        "usage": {"amount": 1.0, "unit": "seconds"}, "invoice": {"month": "202401"}, "cost_type": "regular",
    }
    return spark.createDataFrame([usual | row for row in rows], BILLING_EXPORT_SCHEMA)
