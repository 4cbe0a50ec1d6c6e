"""The cost and carbon report on hand-built rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from report_rows import billing_df, carbon_df

L = [("env", "dev"), ("env", "prod"), ("owner", None)]
U = [("bytes", 7.0), ("seconds", 150.001)]


def _as_tuple(r: Row):
    return (
        r.project.number,
        r.project.name,
        r.location.zone,
        r.monthly_cost,
        r.monthly_net_cost,
        r.carbon_footprint_kgCO2e_scope1,
        r.carbon_footprint_kgCO2e_scope2,
        r.carbon_footprint_kgCO2e_scope3,
        r.carbon_footprint_kgCO2e,
        None if r.labels is None else [tuple(x) for x in r.labels],
        None if r.monthly_usage_volume is None else [tuple(x) for x in r.monthly_usage_volume],
    )


def test_scope_split_counts_each_carbon_row_once(spark):
    from greenledger.operators import emissions

    out = emissions.scope_split(billing_df(spark), carbon_df(spark), "USD", "usage_month").collect()
    assert len(out) == 1
    r = out[0].asDict()
    values = sorted(v for k, v in r.items() if isinstance(v, float))
    # scope 1, 2 and 3 and the total over c1..c4, each once.
    assert values == sorted([3.111, 5.222, 3.833, 12.167])
