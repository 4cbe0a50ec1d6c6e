"""Emission totals over the carbon rows that reach the report.

A carbon row reaches the report when at least one billing line of the currency
has its K5. The report repeats a row's emissions on every cost group of its K5,
so totals are taken here over the reaching rows themselves, each row once.
Reaching rows are found with a left-semi join against the distinct billed K5,
which is pre-aggregated map-side; no report row is materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import exact, round3
from greenledger.operators.billing import billed_keys, flat_lines, for_currency, label_elements
from greenledger.operators.carbon import carbon_keys, carbon_scopes, scope_sums
from greenledger.operators.topn import top_n_per_group
from greenledger.schemas import K5, SCOPE_COLUMNS

_SCOPE_FIELDS = [
    "carbon_footprint_kgCO2e.scope1",
    "carbon_footprint_kgCO2e.scope2.location_based",
    "carbon_footprint_kgCO2e.scope3",
    "carbon_footprint_total_kgCO2e.location_based",
]
TOTAL = SCOPE_COLUMNS[3]


def reaching_rows(billing: DataFrame, carbon: DataFrame, currency: str, *extra: Column) -> DataFrame:
    """Rounded carbon rows whose K5 has a line of the currency; ``extra`` columns ride along."""
    measures = [F.round(F.col(p), 3).alias(n) for p, n in zip(_SCOPE_FIELDS, SCOPE_COLUMNS)]
    rows = carbon.select(*carbon_keys(carbon), *extra, *measures)
    return rows.join(billed_keys(billing, currency), on=K5, how="left_semi")


def scope_split(billing: DataFrame, carbon: DataFrame, currency: str, by: str) -> DataFrame:
    """Emissions by scope per value of one K5 column, each reaching row counted once."""
    return scope_sums(reaching_rows(billing, carbon, currency), [by])


def emissions_rollup(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Scope totals per (account, service, location), (account, service), account, and overall."""
    rows = reaching_rows(billing, carbon, currency)
    gid = F.grouping_id("billing_account_id", "service_id", "location")
    rolled = rows.rollup("billing_account_id", "service_id", "location").agg(
        gid.alias("_gid"), *[round3(F.sum(exact(c))).alias(c) for c in SCOPE_COLUMNS]
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "billing_account_id", "service_id", "location", *SCOPE_COLUMNS)


def project_month_totals(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Exact total emissions per project number and month over reaching rows (NULL if all NULL)."""
    rows = reaching_rows(billing, carbon, currency)
    return rows.groupBy("project_number", "usage_month").agg(F.sum(exact(TOTAL)).alias("_total"))


def top_emitting_projects(billing: DataFrame, carbon: DataFrame, currency: str, n: int = 10) -> DataFrame:
    """The ``n`` projects with the highest total emissions per month (ties by project number)."""
    totals = project_month_totals(billing, carbon, currency)
    ranked = top_n_per_group(
        totals, ["usage_month"], [F.col("_total").desc_nulls_last(), F.col("project_number").asc_nulls_first()], n
    )
    return ranked.select(
        "usage_month", F.col("rank"), "project_number", round3(F.col("_total")).alias("carbon_footprint_kgCO2e")
    )


def emissions_month_over_month(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Each project's monthly total beside the previous calendar month's, with the change."""
    totals = project_month_totals(billing, carbon, currency)
    prev = totals.select(
        "project_number",
        F.add_months("usage_month", 1).alias("usage_month"),
        F.col("_total").alias("_prev"),
    )
    joined = totals.join(prev, on=["project_number", "usage_month"], how="left")
    return joined.select(
        "project_number",
        "usage_month",
        round3(F.col("_total")).alias("carbon_footprint_kgCO2e"),
        round3(F.col("_prev")).alias("previous_total"),
        round3(F.col("_total") - F.col("_prev")).alias("change"),
    )


def emissions_year_to_date(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Each project's emissions accumulated over the calendar year up to each month.

    The window is partitioned by project and year, so a partition holds at
    most twelve pre-aggregated rows however large the data.
    """
    totals = project_month_totals(billing, carbon, currency).withColumn(
        "_total", F.coalesce(F.col("_total"), F.lit(0).cast("decimal(38,9)"))
    )
    w = (
        Window.partitionBy("project_number", F.year("usage_month"))
        .orderBy("usage_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.select(
        "project_number",
        "usage_month",
        round3(F.col("_total")).alias("carbon_footprint_kgCO2e"),
        round3(F.sum("_total").over(w)).alias("year_to_date"),
    )


def emissions_by_country(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Scope totals per country; a row counts once toward each country its K5's lines name."""
    countries = (
        for_currency(billing, currency)
        .select(*carbon_keys_from_billing(), F.col("location.country").alias("country"))
        .distinct()
    )
    # A row that meets a country has a line, so no other check is needed.
    return scope_sums(carbon_scopes(carbon).join(countries, on=K5, how="inner"), ["country"])


def carbon_keys_from_billing() -> list[Column]:
    from greenledger.functions import invoice_month

    return [
        F.col("billing_account_id"),
        F.col("service.id").alias("service_id"),
        F.col("project.number").alias("project_number"),
        F.col("location.location").alias("location"),
        invoice_month().alias("usage_month"),
    ]


def emissions_by_label(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Total emissions per label pair, using each project's all-time label pairs.

    Totals are first summed per project (exact, so this changes nothing), which
    turns the join with label pairs into a one-row-per-project join: a project
    holding a third of all carbon rows costs no more than any other.
    """
    per_project = (
        reaching_rows(billing, carbon, currency)
        .groupBy("project_number")
        .agg(F.sum(exact(TOTAL)).alias("_total"))
    )
    pairs = label_elements(billing).distinct()
    return (
        per_project.join(pairs, on="project_number", how="inner")
        .groupBy(F.col("key").alias("label_key"), F.col("value").alias("label_value"))
        .agg(round3(F.sum("_total")).alias("carbon_footprint_kgCO2e"))
    )


def scope_shares(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Per month, each scope's share of scope 1 + 2 + 3 over reaching rows."""
    zero = F.lit(0).cast("decimal(38,9)")
    sums = (
        reaching_rows(billing, carbon, currency)
        .groupBy("usage_month")
        .agg(*[F.coalesce(F.sum(exact(c)), zero).alias(f"_s{i + 1}") for i, c in enumerate(SCOPE_COLUMNS[:3])])
    )
    total = F.col("_s1") + F.col("_s2") + F.col("_s3")

    def share(c: str) -> Column:
        return F.when(total == 0, F.lit(None).cast("double")).otherwise(
            F.col(c).cast("double") / total.cast("double")
        )

    return sums.select(
        "usage_month", share("_s1").alias("share_scope1"), share("_s2").alias("share_scope2"), share("_s3").alias("share_scope3")
    )


def market_vs_location_scope2(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Per month, location-based against market-based scope 2 over reaching rows (unrounded inputs)."""
    rows = reaching_rows(
        billing,
        carbon,
        currency,
        F.col("carbon_footprint_kgCO2e.scope2.location_based").alias("_loc"),
        F.col("carbon_footprint_kgCO2e.scope2.market_based").alias("_mkt"),
    )
    zero = F.lit(0).cast("decimal(38,9)")
    return rows.groupBy("usage_month").agg(
        round3(F.coalesce(F.sum(exact("_loc")), zero)).alias("location_based"),
        round3(F.coalesce(F.sum(exact("_mkt")), zero)).alias("market_based"),
        F.count("_mkt").alias("market_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def carbon_k5(carbon: DataFrame) -> DataFrame:
    """Distinct K5 of carbon rows, NULL parts excluded (they never match)."""
    keys = carbon.select(*carbon_keys(carbon))
    cond = F.lit(True)
    for c in K5:
        cond = cond & F.col(c).isNotNull()
    return keys.where(cond).distinct()


def emissions_per_cost(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Kilograms CO2e per unit of net cost per service and month, over K5 with both."""
    spend = flat_lines(for_currency(billing, currency)).groupBy(*K5).agg(F.sum("net").alias("_net"))
    emitted = carbon_scopes(carbon).groupBy(*K5).agg(F.sum(exact(TOTAL)).alias("_kg"))
    joined = spend.join(emitted, on=K5).groupBy("service_id", "usage_month").agg(F.sum("_net").alias("_net"), F.sum("_kg").alias("_kg"))
    ratio = F.when(F.col("_net") == 0, F.lit(None).cast("double")).otherwise(
        F.col("_kg").cast("double") / F.col("_net").cast("double")
    )
    return joined.select(
        "service_id",
        "usage_month",
        round3(F.col("_net")).alias("net_cost"),
        round3(F.col("_kg")).alias("emissions_kg"),
        ratio.alias("kg_per_cost"),
    )


# DuckDB statement of the scope split per month, over the exports registered
# as views named billing_export and carbon_export; the tests compare the two.
SCOPE_SPLIT_BY_MONTH_SQL = """
WITH billed AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month
    FROM billing_export
    WHERE currency = 'USD'
), reaching AS (
    SELECT c.usage_month,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3) AS s1,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3) AS s2,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3) AS s3,
           ROUND(CAST(c.carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS total
    FROM carbon_export AS c
    WHERE EXISTS (
        SELECT 1 FROM billed AS b
        WHERE b.billing_account_id = c.billing_account_id AND b.service_id = c.service.id
          AND b.project_number = c.project.number AND b.location = c.location.location
          AND b.usage_month = c.usage_month
    )
)
SELECT usage_month,
       CAST(ROUND(SUM(s1), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope1,
       CAST(ROUND(SUM(s2), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope2,
       CAST(ROUND(SUM(s3), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope3,
       CAST(ROUND(SUM(total), 3) AS DOUBLE) AS carbon_footprint_kgCO2e
FROM reaching
GROUP BY usage_month
"""


def _scope_split_sql(key: str, name: str) -> str:
    """DuckDB statement of a scope split by one carbon key field (see SCOPE_SPLIT_BY_MONTH_SQL)."""
    return f"""
WITH billed AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month
    FROM billing_export
    WHERE currency = 'USD'
), reaching AS (
    SELECT {key} AS {name},
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3) AS s1,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3) AS s2,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3) AS s3,
           ROUND(CAST(c.carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS total
    FROM carbon_export AS c
    WHERE EXISTS (
        SELECT 1 FROM billed AS b
        WHERE b.billing_account_id = c.billing_account_id AND b.service_id = c.service.id
          AND b.project_number = c.project.number AND b.location = c.location.location
          AND b.usage_month = c.usage_month
    )
)
SELECT {name},
       CAST(ROUND(SUM(s1), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope1,
       CAST(ROUND(SUM(s2), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope2,
       CAST(ROUND(SUM(s3), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope3,
       CAST(ROUND(SUM(total), 3) AS DOUBLE) AS carbon_footprint_kgCO2e
FROM reaching
GROUP BY {name}
"""


# DuckDB statements of the other scope splits, one per carbon key field.
SCOPE_SPLIT_BY_PROJECT_SQL = _scope_split_sql("c.project.number", "project_number")
SCOPE_SPLIT_BY_SERVICE_SQL = _scope_split_sql("c.service.id", "service_id")
SCOPE_SPLIT_BY_LOCATION_SQL = _scope_split_sql("c.location.location", "location")
SCOPE_SPLIT_BY_ACCOUNT_SQL = _scope_split_sql("c.billing_account_id", "billing_account_id")


# Shared start of the DuckDB statements below: the distinct K5 of the USD
# lines, and the carbon rows that reach the report with their rounded total.
_REACHING_TOTALS_SQL = """
WITH billed AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month
    FROM billing_export
    WHERE currency = 'USD'
), reaching AS (
    SELECT c.project.number AS project_number, c.usage_month,
           ROUND(CAST(c.carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS total
    FROM carbon_export AS c
    WHERE EXISTS (
        SELECT 1 FROM billed AS b
        WHERE b.billing_account_id = c.billing_account_id AND b.service_id = c.service.id
          AND b.project_number = c.project.number AND b.location = c.location.location
          AND b.usage_month = c.usage_month
    )
)"""

TOP_EMITTING_PROJECTS_SQL = _REACHING_TOTALS_SQL + """,
totals AS (
    SELECT usage_month, project_number, SUM(total) AS total FROM reaching GROUP BY ALL
), ranked AS (
    SELECT usage_month,
           CAST(row_number() OVER (PARTITION BY usage_month ORDER BY total DESC NULLS LAST, project_number) AS INTEGER)
               AS rank,
           project_number, total
    FROM totals
)
SELECT usage_month, rank, project_number, CAST(ROUND(total, 3) AS DOUBLE) AS carbon_footprint_kgCO2e
FROM ranked
WHERE rank <= 10
"""

EMISSIONS_YEAR_TO_DATE_SQL = _REACHING_TOTALS_SQL + """,
totals AS (
    SELECT project_number, usage_month, COALESCE(SUM(total), 0) AS total FROM reaching GROUP BY ALL
)
SELECT project_number, usage_month, CAST(ROUND(total, 3) AS DOUBLE) AS carbon_footprint_kgCO2e,
       CAST(ROUND(SUM(total) OVER (PARTITION BY project_number, year(usage_month) ORDER BY usage_month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3) AS DOUBLE) AS year_to_date
FROM totals
"""

EMISSIONS_MONTH_OVER_MONTH_SQL = _REACHING_TOTALS_SQL + """,
totals AS (
    SELECT project_number, usage_month, SUM(total) AS total FROM reaching GROUP BY ALL
)
SELECT t.project_number, t.usage_month, CAST(ROUND(t.total, 3) AS DOUBLE) AS carbon_footprint_kgCO2e,
       CAST(ROUND(p.total, 3) AS DOUBLE) AS previous_total,
       CAST(ROUND(t.total - p.total, 3) AS DOUBLE) AS change
FROM totals AS t
LEFT JOIN totals AS p
  ON p.project_number = t.project_number AND p.usage_month = CAST(t.usage_month - INTERVAL 1 MONTH AS DATE)
"""

MARKET_VS_LOCATION_SCOPE2_SQL = """
WITH billed AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month
    FROM billing_export
    WHERE currency = 'USD'
)
SELECT c.usage_month,
       CAST(ROUND(COALESCE(SUM(CAST(c.carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9))), 0), 3)
           AS DOUBLE) AS location_based,
       CAST(ROUND(COALESCE(SUM(CAST(c.carbon_footprint_kgCO2e.scope2.market_based AS DECIMAL(28, 9))), 0), 3)
           AS DOUBLE) AS market_based,
       COUNT(c.carbon_footprint_kgCO2e.scope2.market_based) AS market_rows,
       COUNT(*) AS rows
FROM carbon_export AS c
WHERE EXISTS (
    SELECT 1 FROM billed AS b
    WHERE b.billing_account_id = c.billing_account_id AND b.service_id = c.service.id
      AND b.project_number = c.project.number AND b.location = c.location.location
      AND b.usage_month = c.usage_month
)
GROUP BY c.usage_month
"""

# Reaching carbon rows with their keys and four rounded measures, for the statements below.
_REACHING_ROWS_SQL = """
WITH billed AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month
    FROM billing_export
    WHERE currency = 'USD'
), reaching AS (
    SELECT c.billing_account_id, c.service.id AS service_id, c.project.number AS project_number,
           c.location.location AS location, c.usage_month,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3) AS s1,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3) AS s2,
           ROUND(CAST(c.carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3) AS s3,
           ROUND(CAST(c.carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS total
    FROM carbon_export AS c
    WHERE EXISTS (
        SELECT 1 FROM billed AS b
        WHERE b.billing_account_id = c.billing_account_id AND b.service_id = c.service.id
          AND b.project_number = c.project.number AND b.location = c.location.location
          AND b.usage_month = c.usage_month
    )
)"""

_FOUR_SUMS_SQL = """CAST(ROUND(SUM(s1), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope1,
       CAST(ROUND(SUM(s2), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope2,
       CAST(ROUND(SUM(s3), 3) AS DOUBLE) AS carbon_footprint_kgCO2e_scope3,
       CAST(ROUND(SUM(total), 3) AS DOUBLE) AS carbon_footprint_kgCO2e"""

EMISSIONS_ROLLUP_SQL = _REACHING_ROWS_SQL + f"""
SELECT CAST(CASE GROUPING(billing_account_id, service_id, location) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1
            ELSE 0 END AS INTEGER) AS level,
       billing_account_id, service_id, location,
       {_FOUR_SUMS_SQL}
FROM reaching
GROUP BY ROLLUP (billing_account_id, service_id, location)
"""

EMISSIONS_BY_COUNTRY_SQL = _REACHING_ROWS_SQL + f""",
countries AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           location.country AS country
    FROM billing_export
    WHERE currency = 'USD'
)
SELECT k.country, {_FOUR_SUMS_SQL}
FROM reaching AS r
JOIN countries AS k USING (billing_account_id, service_id, project_number, location, usage_month)
GROUP BY k.country
"""

EMISSIONS_BY_LABEL_SQL = _REACHING_ROWS_SQL + """,
pairs AS (
    SELECT DISTINCT project.number AS project_number, l.key AS key, l.value AS value
    FROM billing_export, UNNEST(project.labels) AS t(l)
    WHERE project IS NOT NULL
)
SELECT p.key AS label_key, p.value AS label_value, CAST(ROUND(SUM(r.total), 3) AS DOUBLE) AS carbon_footprint_kgCO2e
FROM reaching AS r
JOIN pairs AS p USING (project_number)
GROUP BY p.key, p.value
"""

SCOPE_SHARES_SQL = _REACHING_ROWS_SQL + """,
sums AS (
    SELECT usage_month, COALESCE(SUM(s1), 0) AS s1, COALESCE(SUM(s2), 0) AS s2, COALESCE(SUM(s3), 0) AS s3
    FROM reaching
    GROUP BY usage_month
)
SELECT usage_month,
       CASE WHEN s1 + s2 + s3 = 0 THEN NULL ELSE CAST(s1 AS DOUBLE) / CAST(s1 + s2 + s3 AS DOUBLE) END AS share_scope1,
       CASE WHEN s1 + s2 + s3 = 0 THEN NULL ELSE CAST(s2 AS DOUBLE) / CAST(s1 + s2 + s3 AS DOUBLE) END AS share_scope2,
       CASE WHEN s1 + s2 + s3 = 0 THEN NULL ELSE CAST(s3 AS DOUBLE) / CAST(s1 + s2 + s3 AS DOUBLE) END AS share_scope3
FROM sums
"""

EMISSIONS_PER_COST_SQL = _REACHING_ROWS_SQL + """,
lines AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           CAST(cost AS DECIMAL(28, 9))
               + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS net
    FROM billing_export
    WHERE currency = 'USD'
), spend AS (
    SELECT l.service_id, l.usage_month, SUM(l.net) AS net
    FROM lines AS l
    WHERE EXISTS (
        SELECT 1 FROM carbon_export AS c
        WHERE l.billing_account_id = c.billing_account_id AND l.service_id = c.service.id
          AND l.project_number = c.project.number AND l.location = c.location.location
          AND l.usage_month = c.usage_month
    )
    GROUP BY l.service_id, l.usage_month
), emitted AS (
    SELECT service_id, usage_month, SUM(total) AS kg FROM reaching GROUP BY service_id, usage_month
)
SELECT e.service_id, e.usage_month, CAST(ROUND(s.net, 3) AS DOUBLE) AS net_cost,
       CAST(ROUND(e.kg, 3) AS DOUBLE) AS emissions_kg,
       CASE WHEN s.net = 0 THEN NULL ELSE CAST(e.kg AS DOUBLE) / CAST(s.net AS DOUBLE) END AS kg_per_cost
FROM emitted AS e
LEFT JOIN spend AS s ON s.service_id = e.service_id AND s.usage_month = e.usage_month
"""

UNMATCHED_SPEND_EMISSION_ESTIMATE_SQL = _REACHING_ROWS_SQL + """,
lines AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           CAST(cost AS DECIMAL(28, 9))
               + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS net
    FROM billing_export
    WHERE currency = 'USD'
), per_key AS (
    SELECT billing_account_id, service_id, project_number, location, usage_month, SUM(net) AS net
    FROM lines
    GROUP BY ALL
), flagged AS (
    SELECT p.*, EXISTS (
        SELECT 1 FROM carbon_export AS c
        WHERE p.billing_account_id = c.billing_account_id AND p.service_id = c.service.id
          AND p.project_number = c.project.number AND p.location = c.location.location
          AND p.usage_month = c.usage_month
    ) AS matched
    FROM per_key AS p
), matched_net AS (
    SELECT service_id, location, SUM(net) AS mnet FROM flagged WHERE matched GROUP BY ALL
), matched_kg AS (
    SELECT service_id, location, SUM(total) AS kg FROM reaching GROUP BY ALL
), factor AS (
    SELECT service_id, location,
           CASE WHEN mnet > 0 AND kg IS NOT NULL AND CAST(kg AS DOUBLE) / CAST(mnet AS DOUBLE) > 0
                THEN CAST(kg AS DOUBLE) / CAST(mnet AS DOUBLE) END AS kg_per_cost
    FROM matched_kg
    JOIN matched_net USING (service_id, location)
)
SELECT f.billing_account_id, f.service_id, f.project_number, f.location, f.usage_month,
       CAST(f.net AS DOUBLE) AS net_cost, x.kg_per_cost, CAST(f.net AS DOUBLE) * x.kg_per_cost AS estimated_kg
FROM flagged AS f
LEFT JOIN factor AS x ON x.service_id = f.service_id AND x.location = f.location
WHERE NOT f.matched AND f.billing_account_id IS NOT NULL AND f.service_id IS NOT NULL
  AND f.project_number IS NOT NULL AND f.location IS NOT NULL AND f.usage_month IS NOT NULL
"""
