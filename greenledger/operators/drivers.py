"""Why costs and emissions changed from one month to the next, split into effects that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions import WIDE, credit_total, exact, invoice_month
from greenledger.operators.billing import for_currency
from greenledger.operators.carbon import carbon_latest_version, carbon_scopes
from greenledger.schemas import K5, SCOPE_COLUMNS


def with_month_before(rows: DataFrame, keys: list[str], values: list[str], month: str = "usage_month") -> DataFrame:
    """Each month's values beside those of the calendar month before, as ``<name>_0``.

    Every row also counts in the month after its own, so one aggregation replaces a
    join of the table with itself, and a key that has ended keeps a last row. A
    key and month has one row; values that are missing on one side are NULL.
    """
    now = F.struct(F.col(month).alias("month"), *[F.col(v).alias(v) for v in values], *[F.lit(None).cast(rows.schema[v].dataType).alias(f"{v}_0") for v in values])
    later = F.struct(
        F.add_months(month, 1).alias("month"), *[F.lit(None).cast(rows.schema[v].dataType).alias(v) for v in values],
        *[F.col(v).alias(f"{v}_0") for v in values],
    )
    both = rows.select(*keys, F.inline(F.array(now, later)))
    columns = [name for v in values for name in (v, f"{v}_0")]
    return both.groupBy(*keys, F.col("month").alias(month)).agg(*[F.max(c).alias(c) for c in columns])


def _rounded(value: Column) -> Column:
    return F.round(value.cast("double"), 6)


def cost_change_drivers(billing: DataFrame, currency: str) -> DataFrame:
    """Per account, SKU and month, the change of net cost since the month before by cause.

    Regular lines with usage make up the metered cost. Its change is due to usage at
    last month's price, and to price for the rest; where one of the months has no
    usage, all of it is due to usage. Changes of credits and of all other
    lines stand on their own. Lines without a cost are left out, and months without lines count as 0.
    """
    metered = (F.col("cost_type") == "regular") & (F.col("usage.amount") > 0)
    lines = for_currency(billing, currency).where("cost is not null").select(
        "billing_account_id", F.col("service.id").alias("service_id"), F.col("sku.id").alias("sku_id"), F.col("usage.unit").alias("unit"),
        invoice_month().alias("usage_month"), credit_total().alias("credit"), exact("cost").alias("cost"),
        F.when(metered, exact("cost")).alias("metered"), F.when(metered, exact("usage.amount", WIDE)).alias("usage"),
    )
    items = ["billing_account_id", "service_id", "sku_id", "unit"]
    sums = lines.groupBy(*items, "usage_month").agg(*[F.sum(c).alias(c) for c in ("cost", "credit", "metered", "usage")])
    span = sums.agg(F.min("usage_month").alias("first_month"), F.max("usage_month").alias("last_month"))
    rows = with_month_before(sums, items, ["cost", "credit", "metered", "usage"]).fillna(0)
    # The span is a single row.
    rows = rows.join(F.broadcast(span), (F.col("usage_month") > F.col("first_month")) & (F.col("usage_month") <= F.col("last_month")))
    c, c0, q, q0 = (F.col(name).cast("double") for name in ("metered", "metered_0", "usage", "usage_0"))
    change = (F.col("metered") - F.col("metered_0")).cast("double")
    both = (F.col("usage") > 0) & (F.col("usage_0") > 0)
    by_usage = F.when(both, (q - q0) * c0 / q0).otherwise(change)
    return rows.select(
        *items, "usage_month",
        _rounded(F.col("cost_0") + F.col("credit_0")).alias("previous_net_cost"), _rounded(F.col("cost") + F.col("credit")).alias("net_cost"),
        _rounded(by_usage).alias("usage_effect"), _rounded(F.when(both, change - by_usage).otherwise(0)).alias("price_effect"),
        _rounded(F.col("credit") - F.col("credit_0")).alias("credit_effect"),
        _rounded((F.col("cost") - F.col("metered")) - (F.col("cost_0") - F.col("metered_0"))).alias("other_effect"),
    )


def emissions_change_drivers(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Per project and month, the change of emissions since the month before by cause.

    Growth: the project spent more in all. Mix: spend moved between accounts,
    services and locations. Intensity: the same spend emitted more. The change of
    each key is shared out by logarithms, so the three add up without a rest; a key
    that lacks cost or emissions in one of the months counts as mix. Only keys with lines
    and carbon rows count, each with its newest model version.
    """
    cost = F.when(F.col("cost") > 0, exact("cost")).otherwise(0)
    costs = for_currency(billing, currency).select(
        "billing_account_id", F.col("service.id").alias("service_id"), F.col("project.number").alias("project_number"),
        F.col("location.location").alias("location"), invoice_month().alias("usage_month"), cost.cast("decimal(28,9)").alias("c"),
    ).groupBy(*K5).agg(F.sum("c").alias("c"))
    emitted = carbon_scopes(carbon_latest_version(carbon)).groupBy(*K5).agg(F.coalesce(F.sum(exact(SCOPE_COLUMNS[3])), F.lit(0)).alias("e"))
    keyed = costs.join(emitted, K5)
    parts = with_month_before(keyed.withColumn("rows", F.lit(1)), [k for k in K5 if k != "usage_month"], ["c", "e", "rows"]).fillna(0)
    # Totals per project and month, gathered beside their few parts.
    months = parts.groupBy("project_number", "usage_month").agg(
        *[F.sum(name).alias(name.upper()) for name in ("c", "e", "c_0", "e_0", "rows", "rows_0")],
    ).where("ROWS > 0 and ROWS_0 > 0").drop("ROWS", "ROWS_0")
    months = months.select("project_number", "usage_month", *[F.col(n).alias(f"all_{n.lower()}") for n in ("C", "E", "C_0", "E_0")])
    c, e, c0, e0, all_c, all_c0 = (F.col(name).cast("double") for name in ("c", "e", "c_0", "e_0", "all_c", "all_c_0"))
    whole = (F.col("c") > 0) & (F.col("e") > 0) & (F.col("c_0") > 0) & (F.col("e_0") > 0)
    weight = F.when(F.col("e") == F.col("e_0"), e).otherwise((e - e0) / F.log(e / e0))
    effects = parts.join(months, ["project_number", "usage_month"]).select(
        "project_number", "usage_month", "all_e", "all_e_0",
        F.when(whole, weight * F.log(all_c / all_c0)).otherwise(0.0).alias("growth"),
        F.when(whole, weight * F.log(c * all_c0 / (c0 * all_c))).otherwise((F.col("e") - F.col("e_0")).cast("double")).alias("mix"),
        F.when(whole, weight * F.log(e * c0 / (e0 * c))).otherwise(0.0).alias("intensity"),
    )
    return effects.groupBy("project_number", "usage_month").agg(
        _rounded(F.first("all_e_0")).alias("previous_kg"), _rounded(F.first("all_e")).alias("emissions_kg"),
        *[_rounded(F.sum(name)).alias(f"{name}_effect") for name in ("growth", "mix", "intensity")],
    )


# DuckDB statements of both for USD, over the exports registered as views named
# billing_export and carbon_export. Results agree to the last of the six places or nearly so:
# doubles are added in another order.
COST_CHANGE_DRIVERS_SQL = """
WITH lines AS (
    SELECT billing_account_id AS a, service.id AS s, sku.id AS k, usage.unit AS u, strptime(invoice.month, '%Y%m')::DATE AS m,
           CAST(cost AS DECIMAL(28, 9)) AS cost,
           COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS credit,
           COALESCE(cost_type = 'regular' AND usage.amount > 0, false) AS metered,
           CAST(CAST(usage.amount AS VARCHAR) AS DECIMAL(38, 9)) AS amount
    FROM billing_export WHERE currency = 'USD' AND cost IS NOT NULL
), months AS (
    SELECT a, s, k, u, m, SUM(cost) AS cost, SUM(credit) AS credit,
           COALESCE(SUM(cost) FILTER (metered), 0) AS c, COALESCE(SUM(amount) FILTER (metered), 0) AS q
    FROM lines GROUP BY ALL
), items AS (
    SELECT a, s, k, u, m FROM months UNION SELECT a, s, k, u, (m + INTERVAL 1 MONTH)::DATE FROM months
), pairs AS (
    SELECT i.*, COALESCE(n.cost, 0) AS cost, COALESCE(n.credit, 0) AS credit, COALESCE(n.c, 0) AS c, COALESCE(n.q, 0) AS q,
           COALESCE(b.cost, 0) AS cost0, COALESCE(b.credit, 0) AS credit0, COALESCE(b.c, 0) AS c0, COALESCE(b.q, 0) AS q0
    FROM items i
    LEFT JOIN months n ON n.a = i.a AND n.s IS NOT DISTINCT FROM i.s AND n.k IS NOT DISTINCT FROM i.k
                      AND n.u IS NOT DISTINCT FROM i.u AND n.m = i.m
    LEFT JOIN months b ON b.a = i.a AND b.s IS NOT DISTINCT FROM i.s AND b.k IS NOT DISTINCT FROM i.k
                      AND b.u IS NOT DISTINCT FROM i.u AND b.m = (i.m - INTERVAL 1 MONTH)::DATE
    WHERE i.m > (SELECT MIN(m) FROM months) AND i.m <= (SELECT MAX(m) FROM months)
), effects AS (
    SELECT *, CASE WHEN q > 0 AND q0 > 0 THEN (q::DOUBLE - q0::DOUBLE) * c0::DOUBLE / q0::DOUBLE ELSE (c - c0)::DOUBLE END AS by_usage
    FROM pairs
)
SELECT a AS billing_account_id, s AS service_id, k AS sku_id, u AS unit, m AS usage_month,
       ROUND((cost0 + credit0)::DOUBLE, 6) AS previous_net_cost, ROUND((cost + credit)::DOUBLE, 6) AS net_cost,
       ROUND(by_usage, 6) AS usage_effect,
       ROUND(CASE WHEN q > 0 AND q0 > 0 THEN (c - c0)::DOUBLE - by_usage ELSE 0 END, 6) AS price_effect,
       ROUND((credit - credit0)::DOUBLE, 6) AS credit_effect,
       ROUND(((cost - c) - (cost0 - c0))::DOUBLE, 6) AS other_effect
FROM effects
"""

EMISSIONS_CHANGE_DRIVERS_SQL = """
WITH costs AS (
    SELECT billing_account_id AS a, service.id AS s, project.number AS p, location.location AS l,
           strptime(invoice.month, '%Y%m')::DATE AS m,
           SUM(CAST(CASE WHEN cost > 0 THEN cost ELSE 0 END AS DECIMAL(28, 9)))::DOUBLE AS c
    FROM billing_export WHERE currency = 'USD' GROUP BY ALL
), newest AS (
    SELECT billing_account_id AS a, service.id AS s, project.number AS p, location.location AS l, usage_month AS m,
           ROUND(CAST(carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS kg
    FROM carbon_export
    QUALIFY carbon_model_version = MAX(carbon_model_version) OVER (PARTITION BY a, s, p, l, m)
), emitted AS (SELECT a, s, p, l, m, COALESCE(SUM(kg), 0)::DOUBLE AS e FROM newest GROUP BY ALL
), keyed AS (SELECT * FROM costs JOIN emitted USING (a, s, p, l, m)
), totals AS (SELECT p, m, SUM(c) AS c, SUM(e) AS e FROM keyed GROUP BY ALL
), months AS (
    SELECT n.p, n.m, n.c AS tc, n.e AS te, b.c AS tc0, b.e AS te0
    FROM totals n JOIN totals b ON b.p = n.p AND b.m = (n.m - INTERVAL 1 MONTH)::DATE
), parts AS (
    SELECT a, s, p, l, m FROM keyed UNION SELECT a, s, p, l, (m + INTERVAL 1 MONTH)::DATE FROM keyed
), pairs AS (
    SELECT t.*, COALESCE(n.c, 0) AS c, COALESCE(n.e, 0) AS e, COALESCE(b.c, 0) AS c0, COALESCE(b.e, 0) AS e0
    FROM parts i JOIN months t USING (p, m)
    LEFT JOIN keyed n ON n.a = i.a AND n.s = i.s AND n.p = i.p AND n.l = i.l AND n.m = i.m
    LEFT JOIN keyed b ON b.a = i.a AND b.s = i.s AND b.p = i.p AND b.l = i.l AND b.m = (i.m - INTERVAL 1 MONTH)::DATE
), weighed AS (
    SELECT *, c > 0 AND e > 0 AND c0 > 0 AND e0 > 0 AS whole,
           CASE WHEN NOT (e > 0 AND e0 > 0) THEN 0 WHEN e = e0 THEN e ELSE (e - e0) / ln(e / e0) END AS w
    FROM pairs
)
SELECT p AS project_number, m AS usage_month, ROUND(te0, 6) AS previous_kg, ROUND(te, 6) AS emissions_kg,
       ROUND(SUM(CASE WHEN whole THEN w * ln(tc / tc0) ELSE 0 END), 6) AS growth_effect,
       ROUND(SUM(CASE WHEN whole THEN w * ln(c * tc0 / (c0 * tc)) ELSE e - e0 END), 6) AS mix_effect,
       ROUND(SUM(CASE WHEN whole THEN w * ln(e * c0 / (e0 * c)) ELSE 0 END), 6) AS intensity_effect
FROM weighed GROUP BY p, m, te0, te
"""
