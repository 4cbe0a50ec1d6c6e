"""Line-level and monthly transforms of the billing export.

All functions take the nested billing export (as read by
``greenledger.sources.read_billing``) and return lazy DataFrames; nothing is
collected. Sums are exact decimals (see ``greenledger.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions import WIDE, exact, invoice_month, line_net, round3
from greenledger.schemas import K5, K11


def for_currency(billing: DataFrame, currency: str) -> DataFrame:
    """Lines billed in exactly ``currency``; case and spaces count. Pushed into the scan."""
    return billing.where(F.col("currency") == F.lit(currency))


def flat_lines(billing: DataFrame, rate: Column | None = None, month: Column | None = None) -> DataFrame:
    """One flat row per line: the grouping fields lifted out of their structs,
    the invoice month parsed, and the exact net cost (decimal) beside the cost.

    With ``rate``, cost and net are converted by dividing each amount by it.
    ``month`` takes the place of the invoice month.
    """
    cost = F.col("cost") if rate is None else exact(F.col("cost") / rate)
    return billing.select(
        F.col("billing_account_id"),
        F.col("service.id").alias("service_id"),
        F.col("service.description").alias("service_description"),
        F.col("project.id").alias("project_id"),
        F.col("project.number").alias("project_number"),
        F.col("project.name").alias("project_name"),
        F.col("location.location").alias("location"),
        F.col("location.country").alias("country"),
        F.col("location.region").alias("region"),
        F.col("location.zone").alias("zone"),
        (invoice_month() if month is None else month).alias("usage_month"),
        F.col("currency"),
        cost.alias("cost"),
        line_net(rate=rate).alias("net"),
        F.col("usage.unit").alias("usage_unit"),
        F.col("usage.amount").alias("usage_amount"),
    )


def billing_flatten(billing: DataFrame) -> DataFrame:
    """The flat, typed line table, every currency, repeated lines kept."""
    return flat_lines(billing).select(
        *K11[:10],
        "usage_month",
        "currency",
        "cost",
        F.col("net").cast("double").alias("net_cost"),
        "usage_unit",
        "usage_amount",
    )


def line_net_cost(billing: DataFrame) -> DataFrame:
    """Each line's exact credit total and net cost (NULL cost loses its credits)."""
    from greenledger.functions import credit_total

    return billing.select(
        "billing_account_id",
        F.col("project.number").alias("project_number"),
        F.col("invoice.month").alias("invoice_month"),
        "currency",
        "cost",
        credit_total().cast("double").alias("credits_total"),
        line_net().cast("double").alias("net_cost"),
    )


def cost_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Gross and net cost per group of flat lines, exact then rounded to 3 places."""
    return lines.groupBy(*keys).agg(
        round3(F.sum(exact("cost"))).alias("monthly_cost"),
        round3(F.sum("net")).alias("monthly_net_cost"),
    )


def monthly_cost(billing: DataFrame, currency: str) -> DataFrame:
    """Gross and net cost per cost group (K11) in one currency; NULLs group together."""
    return cost_sums(flat_lines(for_currency(billing, currency)), K11)


def billed_keys(billing: DataFrame, currency: str) -> DataFrame:
    """Distinct K5 of the currency's lines that can match a carbon row (no NULL part)."""
    keys = flat_lines(for_currency(billing, currency)).select(*K5)
    return keys.where(_all_set(K5)).distinct()


def _all_set(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def usage_by_unit(billing: DataFrame, currency: str) -> DataFrame:
    """Usage per K5 and unit in one currency: exact sum, rounded to 3 places.

    Units are never converted; a NULL unit (or NULL usage) is a group of its own.
    """
    lines = flat_lines(for_currency(billing, currency))
    return lines.groupBy(*K5, F.col("usage_unit").alias("unit")).agg(
        round3(F.sum(exact("usage_amount", WIDE))).alias("amount")
    )


def usage_volume(billing: DataFrame, currency: str) -> DataFrame:
    """The usage array per K5: one (unit, amount) per unit, sorted by unit, NULL first."""
    return usage_by_unit(billing, currency).groupBy(*K5).agg(
        F.sort_array(F.collect_list(F.struct("unit", "amount"))).alias("monthly_usage_volume")
    )


def label_elements(billing: DataFrame, *extra: Column) -> DataFrame:
    """(project number, extra..., key, value) per label element of every line with a project.

    Empty and NULL label arrays give no rows.
    """
    return billing.where(F.col("project").isNotNull()).select(
        F.col("project.number").alias("project_number"),
        *extra,
        F.inline(F.col("project.labels")),
    )


def project_label_pairs(billing: DataFrame) -> DataFrame:
    """Distinct (project number, key, value) over all lines, any currency, account or month."""
    return label_elements(billing).distinct()


def project_labels(billing: DataFrame) -> DataFrame:
    """One sorted label array per project number, as the report attaches it.

    Repeated pairs go before anything is collected, already within each task,
    so the hot project's lines never travel to one reducer.
    """
    return label_arrays(project_label_pairs(billing))


def label_arrays(pairs: DataFrame) -> DataFrame:
    """One sorted label array per project from distinct (project number, key, value)."""
    return pairs.groupBy("project_number").agg(F.sort_array(F.collect_list(F.struct("key", "value"))).alias("labels"))


def _sorted_distinct_values(col: str) -> Column:
    """Sorted values of a string column without repeats in its group, NULL kept and first."""
    wrapped = F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"))))
    return F.transform(wrapped, lambda s: s["v"])


def label_history(billing: DataFrame) -> DataFrame:
    """The values of each label key per project and invoice month."""
    return (
        label_elements(billing, invoice_month().alias("usage_month"))
        .distinct()
        .groupBy("project_number", "key", "usage_month")
        .agg(_sorted_distinct_values("value").alias("values"))
    )


def label_conflicts(billing: DataFrame) -> DataFrame:
    """Project keys that have carried two or more distinct values (NULL is a value)."""
    return (
        project_label_pairs(billing)
        .groupBy("project_number", "key")
        .agg(_sorted_distinct_values("value").alias("values"))
        .withColumn("value_count", F.size("values").cast("bigint"))
        .where(F.col("value_count") >= 2)
    )


def project_renames(billing: DataFrame) -> DataFrame:
    """Project numbers billed under two or more distinct non-NULL names."""
    lines = billing.where(F.col("project").isNotNull()).select(
        F.col("project.number").alias("project_number"),
        F.col("project.name").alias("name"),
        invoice_month().alias("usage_month"),
    )
    named = lines.groupBy("project_number", "name").agg(F.min("usage_month").alias("first"), F.max("usage_month").alias("last"))
    return (
        named.groupBy("project_number")
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.min("first").alias("first_month"),
            F.max("last").alias("last_month"),
        )
        .where(F.size("names") >= 2)
    )


# DuckDB statements of what the queries above return, over the export
# registered as a view named billing_export. The tests compare the Spark
# results with them. Usage amounts reach 1e16; DuckDB turns such doubles into
# decimals from their binary value, so they are cast through their shortest
# text form, as Spark does.
MONTHLY_COST_SQL = """
SELECT billing_account_id, service.id AS service_id, service.description AS service_description,
       project.id AS project_id, project.number AS project_number, project.name AS project_name,
       location.location AS location, location.country AS country, location.region AS region,
       location.zone AS zone,
       make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS usage_month,
       CAST(ROUND(SUM(CAST(cost AS DECIMAL(28, 9))), 3) AS DOUBLE) AS monthly_cost,
       CAST(ROUND(SUM(CAST(cost AS DECIMAL(28, 9))
           + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0)), 3)
           AS DOUBLE) AS monthly_net_cost
FROM billing_export
WHERE currency = 'USD'
GROUP BY ALL
"""

USAGE_BY_UNIT_SQL = """
SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
       location.location AS location,
       make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS usage_month,
       usage.unit AS unit,
       CAST(ROUND(SUM(CAST(CAST(usage.amount AS VARCHAR) AS DECIMAL(38, 9))), 3) AS DOUBLE) AS amount
FROM billing_export
WHERE currency = 'USD'
GROUP BY ALL
"""

PROJECT_LABEL_PAIRS_SQL = """
SELECT DISTINCT project.number AS project_number, l.key AS key, l.value AS value
FROM billing_export, UNNEST(project.labels) AS t(l)
WHERE project IS NOT NULL
"""

LINE_NET_COST_SQL = """
SELECT billing_account_id, project.number AS project_number, invoice.month AS invoice_month, currency, cost,
       CAST(COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS DOUBLE)
           AS credits_total,
       CAST(CAST(cost AS DECIMAL(28, 9))
           + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS DOUBLE)
           AS net_cost
FROM billing_export
"""

PROJECT_LABELS_SQL = """
WITH pairs AS (
    SELECT DISTINCT project.number AS project_number, l.key AS key, l.value AS value
    FROM billing_export, UNNEST(project.labels) AS t(l)
    WHERE project IS NOT NULL
)
SELECT project_number, array_agg({'key': key, 'value': value} ORDER BY key NULLS FIRST, value NULLS FIRST) AS labels
FROM pairs
GROUP BY project_number
"""

USAGE_VOLUME_SQL = """
WITH per_unit AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           usage.unit AS unit,
           CAST(ROUND(SUM(CAST(CAST(usage.amount AS VARCHAR) AS DECIMAL(38, 9))), 3) AS DOUBLE) AS amount
    FROM billing_export
    WHERE currency = 'USD'
    GROUP BY ALL
)
SELECT billing_account_id, service_id, project_number, location, usage_month,
       array_agg({'unit': unit, 'amount': amount} ORDER BY unit NULLS FIRST, amount NULLS FIRST)
           AS monthly_usage_volume
FROM per_unit
GROUP BY ALL
"""

BILLING_FLATTEN_SQL = """
SELECT billing_account_id, service.id AS service_id, service.description AS service_description,
       project.id AS project_id, project.number AS project_number, project.name AS project_name,
       location.location AS location, location.country AS country, location.region AS region,
       location.zone AS zone,
       make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS usage_month,
       currency, cost,
       CAST(CAST(cost AS DECIMAL(28, 9))
           + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS DOUBLE)
           AS net_cost,
       usage.unit AS usage_unit, usage.amount AS usage_amount
FROM billing_export
"""

# The declared billing fields, nested as the export has them; a NULL record stays NULL.
BILLING_SCAN_SQL = """
SELECT billing_account_id,
       CASE WHEN service IS NULL THEN NULL ELSE {'id': service.id, 'description': service.description} END
           AS service,
       CASE WHEN project IS NULL THEN NULL
            ELSE {'id': project.id, 'number': project.number, 'name': project.name, 'labels': project.labels} END
           AS project,
       CASE WHEN location IS NULL THEN NULL
            ELSE {'location': location.location, 'country': location.country, 'region': location.region,
                  'zone': location.zone} END AS location,
       invoice, currency, cost,
       list_transform(credits, lambda c: CASE WHEN c IS NULL THEN NULL ELSE {'amount': c.amount} END) AS credits,
       CASE WHEN usage IS NULL THEN NULL ELSE {'unit': usage.unit, 'amount': usage.amount} END AS usage
FROM billing_export
"""

PROJECT_RENAMES_SQL = """
SELECT project.number AS project_number,
       list_sort(list_distinct(list(project.name))) AS names,
       min(make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1))
           AS first_month,
       max(make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1))
           AS last_month
FROM billing_export
WHERE project IS NOT NULL
GROUP BY project.number
HAVING count(DISTINCT project.name) >= 2
"""

LABEL_CONFLICTS_SQL = """
WITH pairs AS (
    SELECT DISTINCT project.number AS project_number, l.key AS key, l.value AS value
    FROM billing_export, UNNEST(project.labels) AS t(l)
    WHERE project IS NOT NULL
)
SELECT project_number, key, list(value ORDER BY value NULLS FIRST) AS "values", count(*) AS value_count
FROM pairs
GROUP BY project_number, key
HAVING count(*) >= 2
"""

LABEL_HISTORY_SQL = """
WITH elements AS (
    SELECT DISTINCT project.number AS project_number, l.key AS key,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           l.value AS value
    FROM billing_export, UNNEST(project.labels) AS t(l)
    WHERE project IS NOT NULL
)
SELECT project_number, key, usage_month, list(value ORDER BY value NULLS FIRST) AS "values"
FROM elements
GROUP BY ALL
"""
