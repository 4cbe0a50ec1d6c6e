"""Exact money and emission arithmetic.

Floating sums depend on the order rows arrive in, which a cluster does not fix,
and ties at the third decimal are common in billing data. Every sum here is
taken over decimals: each double is cast to a decimal with nine places, summed
exactly, rounded half away from zero, and only then turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and emissions: 19 integer digits, 9 decimals.
EXACT = "decimal(28,9)"
# Usage amounts, whose sums pass 1e21: 29 integer digits, 9 decimals.
WIDE = "decimal(38,9)"


def exact(col: Column | str, dtype: str = EXACT) -> Column:
    """The value as an exact decimal; NaN and infinities become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(dtype)


def credit_total(amounts: Column | str = "credits.amount", rate: Column | None = None) -> Column:
    """Exact sum of one line's credit amounts, skipping NULL amounts.

    An empty or NULL credits array sums to 0. The fold reads only the
    ``amount`` leaf, so the Parquet scan skips the other credit fields.
    With ``rate``, each amount is first divided by it (currency conversion).
    """
    c = F.col(amounts) if isinstance(amounts, str) else amounts
    zero = F.lit(0).cast(EXACT)

    def term(x: Column) -> Column:
        return (x if rate is None else x / rate).cast(EXACT)

    folded = F.aggregate(c, zero, lambda acc, x: (acc + F.coalesce(term(x), zero)).cast(EXACT))
    return F.coalesce(folded, zero)


def line_net(cost: Column | str = "cost", amounts: Column | str = "credits.amount", rate: Column | None = None) -> Column:
    """A line's net cost: cost plus its credits, exact. NULL when cost is NULL.

    With ``rate``, cost and each credit are divided by it before adding.
    """
    c = F.col(cost) if isinstance(cost, str) else cost
    return (exact(c if rate is None else c / rate) + credit_total(amounts, rate)).cast(EXACT)


def sum_exact(col: Column | str, dtype: str = EXACT) -> Column:
    """Exact sum of a double column (NULLs skipped; NULL over no values)."""
    return F.sum(exact(col, dtype))


def round3(col: Column) -> Column:
    """Round an exact value half away from zero to 3 places and return a double."""
    return F.round(col, 3).cast("double")
