"""Column expressions shared by the jobs: exact money arithmetic and month parsing."""

from greenledger.functions.dates import invoice_month, month_start_utc, next_month_start_utc, utc_date
from greenledger.functions.money import (
    EXACT,
    WIDE,
    credit_total,
    exact,
    line_net,
    round3,
    sum_exact,
)

__all__ = [
    "EXACT",
    "WIDE",
    "credit_total",
    "exact",
    "invoice_month",
    "line_net",
    "month_start_utc",
    "next_month_start_utc",
    "round3",
    "sum_exact",
    "utc_date",
]
