"""Attribution and savings on small made-up rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from greenledger.operators import  savings
from report_rows import  export_df


def at(day, hour=0, month=1):
    return dt.datetime(2023, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("spends", [[4, 4, 1, 9, 2, 4], [5], [3, None, None, None, 8], [-2, 6, 6], [0, 0]])
def test_commitment_is_the_cheapest_of_all(spark, spends):
    rows = [{"usage_start_time": at(1, h), "cost": float(s)} for h, s in enumerate(spends) if s is not None]
    rows.append({"usage_start_time": at(2), "cost": 99.0, "cost_type": "tax"})
    got = savings.spend_commitment_advice(export_df(spark, rows), "USD", 0.46).first()
    hours = [max(0, s or 0) for s in spends]

    def total(c):
        return round(sum(c * 0.54 + max(0, s - c) for s in hours), 6)

    best = min({0, *hours}, key=lambda c: (total(c), c))
    assert (got.hours, got.on_demand_cost, got.commitment) == (len(hours), sum(hours), best)
    assert got.committed_cost == pytest.approx(total(best)) and got.saving == pytest.approx(sum(hours) - total(best))
