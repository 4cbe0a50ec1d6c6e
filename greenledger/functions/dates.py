"""Month and day expressions.

Invoice months arrive as ``yyyyMM`` strings. A malformed month must stop the
job instead of silently turning into NULL and dropping spend, so the parser
raises on anything that is not NULL and not a valid month. Usage times are
instants; their day and month are taken in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_MONTH = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
_MICROS_PER_DAY = 86_400_000_000


def invoice_month(month: Column | str = "invoice.month") -> Column:
    """First day of the ``yyyyMM`` month; NULL for NULL; the query fails otherwise."""
    m = F.col(month) if isinstance(month, str) else month
    parsed = F.make_date(m.substr(1, 4).cast("int"), m.substr(5, 2).cast("int"), F.lit(1))
    return (
        F.when(m.isNull(), F.lit(None).cast("date"))
        .when(m.rlike(_VALID_MONTH), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("invalid invoice month (expected yyyyMM): '"), m, F.lit("'"))))
    )


def is_valid_month(month: Column | str = "invoice.month") -> Column:
    """True when the string is a valid ``yyyyMM`` month, False otherwise (NULL included)."""
    m = F.col(month) if isinstance(month, str) else month
    return F.coalesce(m.rlike(_VALID_MONTH), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start_utc(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def next_month_start_utc(month: Column | str) -> Column:
    """The first instant (UTC) of the month after a first-of-month date."""
    d = F.col(month) if isinstance(month, str) else month
    nxt = F.add_months(d, 1)
    return F.timestamp_micros(F.unix_date(nxt).cast("long") * F.lit(_MICROS_PER_DAY))
