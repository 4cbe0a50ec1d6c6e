"""Trend forecasts against exact continuations and a brute-force least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from greenledger import jobs
from greenledger.operators.forecast import trend_forecast

SCHEMA = "project_number string, usage_month date, value double"


def month(i: int) -> dt.date:
    return dt.date(2024 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def test_straight_line_continues_exactly(spark):
    rows = [("p", month(i), 10.0 + 2.0 * i) for i in range(1, 7)]
    got = trend_forecast(spark.createDataFrame(rows, SCHEMA), ["project_number"], horizon=2).orderBy("horizon").collect()
    assert [(r.forecast_month, r.forecast) for r in got] == [(month(7), 24.0), (month(8), 26.0)]
    assert all(r.lower == r.forecast == r.upper for r in got)


def test_stopped_project_is_filled_with_zeros(spark):
    rows = [("a", month(1), 5.0), ("a", month(2), 7.0), ("b", month(1), 1.0), ("b", month(6), 1.0)]
    got = {
        (r.project_number, r.horizon): r
        for r in trend_forecast(spark.createDataFrame(rows, SCHEMA), ["project_number"], horizon=1).collect()
    }
    y = np.array([5.0, 7.0, 0.0, 0.0, 0.0, 0.0])
    b, a = np.polyfit(np.arange(1, 7), y, 1)
    assert got[("a", 1)].forecast == pytest.approx(round(a + b * 7, 3), abs=1e-3)
    assert got[("a", 1)].fit_months == 6


def test_single_month_is_flat_without_band(spark):
    rows = [("x", month(3), 4.5), ("y", month(1), 1.0), ("y", month(2), 2.0), ("y", month(3), 3.0)]
    got = [r for r in trend_forecast(spark.createDataFrame(rows, SCHEMA), ["project_number"]).collect()
           if r.project_number == "x"]
    assert {r.forecast for r in got} == {4.5}
    assert {r.lower for r in got} == {None}


def test_spend_forecast_matches_brute_force(spark, sf0001):
    from greenledger.operators.forecast import monthly_project_net_cost
    from greenledger.sources import read_billing_export

    billing = read_billing_export(spark, f"{sf0001}/billing_export.parquet")
    series = monthly_project_net_cost(billing).where("usage_month <= '2024-12-01'").toPandas()
    last = series.usage_month.max()
    got = jobs.spend_forecast(spark, sf0001).where("horizon = 1").toPandas()
    assert len(got) == len(series.groupby(["project_number", "currency"], dropna=False))
    def idx(d):
        return d.year * 12 + d.month

    checked = 0
    for (proj, cur), g in series.groupby(["project_number", "currency"], dropna=False):
        first = g.usage_month.min()
        xs = np.arange(idx(first), idx(last) + 1)
        ys = np.zeros(len(xs))
        for d, v in zip(g.usage_month, g.value):
            ys[idx(d) - idx(first)] = v
        want = ys[0] if len(xs) == 1 else np.polyval(np.polyfit(xs, ys, 1), idx(last) + 1)
        row = got[(got.project_number.isna() if proj is None or proj != proj else got.project_number == proj)
                  & (got.currency == cur)]
        assert len(row) == 1
        assert row.forecast_net_cost.iloc[0] == pytest.approx(want, abs=2e-3, rel=1e-6)
        checked += 1
    assert checked > 10


def test_lines_invoiced_late_do_not_lower_the_forecast(spark):
    from greenledger.operators.forecast import spend_forecast
    from report_rows import export_df

    days = [(dt.datetime(2024, m, d, 12, tzinfo=dt.timezone.utc), m + (d == 30)) for m in range(3, 7) for d in (5, 30)]
    rows = [{"usage_start_time": day, "invoice": {"month": f"2024{invoiced:02d}"}, "cost": 50.0} for day, invoiced in days]
    got = spend_forecast(export_df(spark, rows), horizon=1).collect()
    assert [(r.forecast_month, r.forecast_net_cost) for r in got] == [(dt.date(2024, 7, 1), 100.0)]
    # July has only begun, so it is not taken for a month that cost next to nothing.
    begun = {"usage_start_time": dt.datetime(2024, 7, 1, 1, tzinfo=dt.timezone.utc), "cost": 1.0}
    got = spend_forecast(export_df(spark, [*rows, begun]), horizon=1).collect()
    assert [r.forecast_net_cost for r in got] == [100.0]
