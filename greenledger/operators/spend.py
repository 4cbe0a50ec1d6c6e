"""Spend analyses over the billing export: invoices, credits, daily series,
SKUs, resources, spikes, late lines, and the spend the report drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import (
    EXACT,
    WIDE,
    credit_total,
    exact,
    invoice_month,
    line_net,
    month_start_utc,
    round3,
    utc_date,
)
from greenledger.operators.billing import flat_lines, for_currency
from greenledger.operators.carbon import carbon_scopes
from greenledger.operators.emissions import carbon_k5, TOTAL
from greenledger.operators.topn import top_n_per_group
from greenledger.schemas import K5



def _zero() -> Column:
    return F.lit(0).cast("decimal(38,9)")


def _sum0(col: Column) -> Column:
    """Exact sum rounded to 3 places; 0 over no values."""
    return round3(F.coalesce(F.sum(col), _zero()))


def monthly_net_cost_by_account(billing: DataFrame) -> DataFrame:
    """Invoice-style gross, credits and net per account, currency and invoice month, every line."""
    lines = billing.select(
        "billing_account_id",
        "currency",
        invoice_month().alias("usage_month"),
        exact("cost").alias("_cost"),
        credit_total().alias("_credits"),
        line_net().alias("_net"),
    )
    return lines.groupBy("billing_account_id", "currency", "usage_month").agg(
        _sum0(F.col("_cost")).alias("gross_cost"),
        _sum0(F.col("_credits")).alias("credits"),
        _sum0(F.col("_net")).alias("net_cost"),
    )


def credits_by_type_month(billing: DataFrame) -> DataFrame:
    """Credit totals and counts per credit type, currency and invoice month."""
    elements = billing.select(
        "currency",
        invoice_month().alias("usage_month"),
        F.inline(F.arrays_zip(F.col("credits.type").alias("credit_type"), F.col("credits.amount").alias("amount"))),
    )
    return elements.groupBy("credit_type", "currency", "usage_month").agg(
        _sum0(exact("amount")).alias("amount"),
        F.count(F.lit(1)).alias("credit_count"),
    )


def daily_cost(billing: DataFrame) -> DataFrame:
    """Net cost and line count per project number, currency and UTC usage day."""
    lines = billing.select(
        F.col("project.number").alias("project_number"),
        "currency",
        utc_date("usage_start_time").alias("usage_day"),
        line_net().alias("_net"),
    )
    return lines.groupBy("project_number", "currency", "usage_day").agg(
        round3(F.sum("_net")).alias("net_cost"),
        F.count(F.lit(1)).alias("lines"),
    )


def cost_by_sku_month(billing: DataFrame, currency: str) -> DataFrame:
    """Gross and net cost and line count per service, SKU and invoice month in one currency."""
    lines = for_currency(billing, currency).select(
        F.col("service.id").alias("service_id"),
        F.col("sku.id").alias("sku_id"),
        invoice_month().alias("usage_month"),
        exact("cost").alias("_cost"),
        line_net().alias("_net"),
    )
    return lines.groupBy("service_id", "sku_id", "usage_month").agg(
        _sum0(F.col("_cost")).alias("gross_cost"),
        _sum0(F.col("_net")).alias("net_cost"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_cost_resources(billing: DataFrame, currency: str, n: int = 10) -> DataFrame:
    """The ``n`` resources with the highest net cost per invoice month in one currency."""
    per_resource = (
        for_currency(billing, currency)
        .where(F.col("resource.global_name").isNotNull())
        .select(
            invoice_month().alias("usage_month"),
            F.col("resource.global_name").alias("global_name"),
            line_net().alias("_net"),
        )
        .groupBy("usage_month", "global_name")
        .agg(F.sum("_net").alias("_net"))
    )
    ranked = top_n_per_group(
        per_resource, ["usage_month"], [F.col("_net").desc_nulls_last(), F.col("global_name").asc()], n
    )
    return ranked.select("usage_month", "rank", "global_name", round3(F.col("_net")).alias("net_cost"))


def project_month_net(billing: DataFrame, currency: str) -> DataFrame:
    """Exact net cost per project number (not NULL) and invoice month in one currency."""
    lines = flat_lines(for_currency(billing, currency)).where(F.col("project_number").isNotNull())
    return lines.groupBy("project_number", "usage_month").agg(F.sum("net").alias("_net"))


def cost_spikes(billing: DataFrame, currency: str, months: int = 6, min_months: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Project months whose net cost exceeds mean + 3 std of the previous six calendar months.

    Months without lines count as 0 in the baseline; at least three of the six
    must have lines. The window runs per project over pre-aggregated months, so
    a partition holds one row per month, however many lines a project has.
    """
    nets = project_month_net(billing, currency).withColumn(
        "_idx", (F.year("usage_month") * 12 + F.month("usage_month")).cast("long")
    )
    w = Window.partitionBy("project_number").orderBy("_idx").rangeBetween(-months, -1)
    prior = nets.withColumn("_prior", F.collect_list(F.coalesce(F.col("_net").cast("double"), F.lit(0.0))).over(w))
    mean = F.aggregate("_prior", F.lit(0.0), lambda a, x: a + x) / F.lit(float(months))
    with_mean = prior.withColumn("baseline_mean", mean)
    sq = F.aggregate("_prior", F.lit(0.0), lambda a, x: a + (x - F.col("baseline_mean")) * (x - F.col("baseline_mean")))
    missing = (F.lit(months) - F.size("_prior")).cast("double")
    var = (sq + missing * F.col("baseline_mean") * F.col("baseline_mean")) / F.lit(float(months))
    return (
        with_mean.withColumn("baseline_std", F.sqrt(var))
        .withColumn("net_cost", F.col("_net").cast("double"))
        .where(F.size("_prior") >= min_months)
        .where(F.col("net_cost") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
        .select("project_number", "usage_month", "net_cost", "baseline_mean", "baseline_std")
    )


def late_billing_lines(billing: DataFrame) -> DataFrame:
    """Lines invoiced in a later month than their UTC usage month, per both months and currency."""
    lines = billing.select(
        invoice_month().alias("invoice_month"),
        month_start_utc("usage_start_time").alias("usage_month"),
        "currency",
        exact("cost").alias("_cost"),
    ).where(F.col("invoice_month") > F.col("usage_month"))
    return lines.groupBy("invoice_month", "usage_month", "currency").agg(
        F.count(F.lit(1)).alias("lines"), _sum0(F.col("_cost")).alias("cost")
    )


def usage_unit_cost(billing: DataFrame, currency: str) -> DataFrame:
    """Effective price per service, SKU, usage unit and invoice month: cost over usage."""
    lines = for_currency(billing, currency).select(
        F.col("service.id").alias("service_id"),
        F.col("sku.id").alias("sku_id"),
        F.col("usage.unit").alias("unit"),
        invoice_month().alias("usage_month"),
        exact("usage.amount", WIDE).alias("_usage"),
        exact("cost").alias("_cost"),
    )
    sums = lines.groupBy("service_id", "sku_id", "unit", "usage_month").agg(
        F.sum("_usage").alias("_u"), F.sum("_cost").alias("_c")
    )
    price = F.when(F.coalesce(F.col("_u"), _zero()) == 0, F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("_c"), _zero()).cast("double") / F.col("_u").cast("double")
    )
    return sums.select(
        "service_id",
        "sku_id",
        "unit",
        "usage_month",
        round3(F.coalesce(F.col("_u"), _zero())).alias("usage_amount"),
        round3(F.coalesce(F.col("_c"), _zero())).alias("cost"),
        price.alias("cost_per_unit"),
    )


# Longs of 64 bits that mark which hashes occur again: about 60 MB on each executor when all are in use.
MARK_WORDS = 1 << 20


def repeated_billing_lines(billing: DataFrame) -> DataFrame:
    """Lines exported more than once, identical in every field, with their number of copies.

    Lines are compared by their text, which tells 0.0 from -0.0. Only lines that may
    have a copy are moved as a whole: each hash that occurs again sets one bit of a
    bitmap of fixed size, and lines whose bit is not set stay where they are.
    """
    text = F.to_json(F.struct(*billing.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    line_hash = F.xxhash64(*billing.columns)
    word, bit = F.shiftright("_hash", 6).bitwiseAND(MARK_WORDS - 1), F.expr("shiftleft(1L, cast(_hash & 63 AS int))")
    again = billing.groupBy(line_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marks = again.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    lines = billing.withColumn("_hash", line_hash).withColumn("_word", word)
    return (
        lines.join(F.broadcast(marks), "_word")
        .where(F.col("_bits").bitwiseAND(bit) != 0)
        .groupBy(text.alias("_text"))
        .agg(F.first(F.struct(*billing.columns)).alias("_line"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("_line.*", "copies")
    )


def unmatched_spend(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Spend per K5 of the currency that no carbon row matches (NULL parts never match)."""
    lines = flat_lines(for_currency(billing, currency))
    per_k5 = lines.groupBy(*K5).agg(
        round3(F.sum(exact("cost"))).alias("monthly_cost"), round3(F.sum("net")).alias("monthly_net_cost")
    )
    return per_k5.join(carbon_k5(carbon), on=K5, how="left_anti")


def unmatched_emissions(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Carbon rows (rounded) whose K5 has no line of the currency."""
    from greenledger.operators.billing import billed_keys

    rows = carbon_scopes(carbon, "carbon_model_version")
    out = rows.join(billed_keys(billing, currency), on=K5, how="left_anti")
    return out.select(*K5, "carbon_model_version", *[c for c in out.columns if c.startswith("carbon_footprint")])


def report_coverage(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Per account and month: total cost, cost reaching the report, and cost dropped."""
    per_k5 = flat_lines(for_currency(billing, currency)).groupBy(*K5).agg(F.sum(exact("cost")).alias("_cost"))
    matched = carbon_k5(carbon).withColumn("_matched", F.lit(True))
    flagged = per_k5.join(matched, on=K5, how="left")
    sums = flagged.groupBy("billing_account_id", "usage_month").agg(
        F.coalesce(F.sum("_cost"), _zero()).alias("_total"),
        F.coalesce(F.sum(F.when(F.col("_matched"), F.col("_cost"))), _zero()).alias("_reported"),
    )
    return sums.select(
        "billing_account_id",
        "usage_month",
        round3(F.col("_total")).alias("total_cost"),
        round3(F.col("_reported")).alias("reported_cost"),
        round3(F.col("_total") - F.col("_reported")).alias("dropped_cost"),
    )


def unmatched_spend_emission_estimate(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Estimated emissions of unmatched spend from matched spend's kg per unit of net cost.

    The factor is taken per service and location over all months of matched K5.
    """
    per_k5 = flat_lines(for_currency(billing, currency)).groupBy(*K5).agg(F.sum("net").alias("_net"))
    # Both uses below need the same columns, so Spark scans and sums each table once.
    emitted = carbon_scopes(carbon).groupBy(*K5).agg(F.struct(F.sum(exact(TOTAL)).alias("kg")).alias("_carbon"))
    flagged = per_k5.join(emitted, on=K5, how="left")
    matched = flagged.where(F.col("_carbon").isNotNull()).groupBy("service_id", "location").agg(
        F.sum("_net").alias("_mnet"), F.sum("_carbon.kg").alias("_kg")
    )
    factor = matched.select(
        "service_id",
        "location",
        F.when(
            (F.col("_mnet") > 0) & F.col("_kg").isNotNull(), F.col("_kg").cast("double") / F.col("_mnet").cast("double")
        ).alias("_factor"),
    )
    factor = factor.select(
        "service_id", "location", F.when(F.col("_factor") > 0, F.col("_factor")).alias("kg_per_cost")
    )
    cond = F.lit(True)
    for c in K5:
        cond = cond & F.col(c).isNotNull()
    unmatched = flagged.where(F.col("_carbon").isNull() & cond)
    out = unmatched.join(factor, on=["service_id", "location"], how="left")
    return out.select(
        *K5,
        F.col("_net").cast("double").alias("net_cost"),
        "kg_per_cost",
        (F.col("_net").cast("double") * F.col("kg_per_cost")).alias("estimated_kg"),
    )


def cost_by_label(billing: DataFrame, currency: str) -> DataFrame:
    """Chargeback: net cost per invoice month and label pair, by the labels each line carried.

    A line counts once toward each distinct pair of its own labels; a line
    without labels (no project, NULL or empty array) counts toward (NULL, NULL).
    Pairs overlap, so they do not add up to the total. The explode runs before
    the shuffle and the sums are partially aggregated in each task, so only
    (month, pair) partial sums travel, however hot one project is.
    """
    unlabelled = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    pairs = F.array_distinct(F.col("project.labels"))
    lines = for_currency(billing, currency).select(
        invoice_month().alias("usage_month"),
        line_net().alias("_net"),
        F.when(F.coalesce(F.size(pairs), F.lit(0)) > 0, pairs).otherwise(unlabelled).alias("_pairs"),
    )
    exploded = lines.select("usage_month", "_net", F.inline("_pairs"))
    return exploded.groupBy(
        "usage_month", F.col("key").alias("label_key"), F.col("value").alias("label_value")
    ).agg(_sum0(F.col("_net")).alias("net_cost"))


# DuckDB statements of what some queries above return, over the export
# registered as a view named billing_export; the tests compare the two.
COST_BY_LABEL_SQL = """
WITH lines AS (
    SELECT make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           CAST(cost AS DECIMAL(28, 9))
               + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS net,
           CASE WHEN len(project.labels) > 0 THEN list_distinct(project.labels)
                ELSE [{'key': NULL::VARCHAR, 'value': NULL::VARCHAR}] END AS pairs
    FROM billing_export
    WHERE currency = 'USD'
)
SELECT usage_month, p.key AS label_key, p.value AS label_value,
       CAST(ROUND(COALESCE(SUM(net), 0), 3) AS DOUBLE) AS net_cost
FROM lines, UNNEST(pairs) AS t(p)
GROUP BY ALL
"""

MONTHLY_NET_COST_BY_ACCOUNT_SQL = """
SELECT billing_account_id, currency,
       make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS usage_month,
       CAST(ROUND(COALESCE(SUM(CAST(cost AS DECIMAL(28, 9))), 0), 3) AS DOUBLE) AS gross_cost,
       CAST(ROUND(SUM(COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0)), 3)
           AS DOUBLE) AS credits,
       CAST(ROUND(COALESCE(SUM(CAST(cost AS DECIMAL(28, 9))
           + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0)), 0), 3)
           AS DOUBLE) AS net_cost
FROM billing_export
GROUP BY ALL
"""

DAILY_COST_SQL = """
SELECT project.number AS project_number, currency,
       CAST(usage_start_time AS DATE) AS usage_day,
       CAST(ROUND(SUM(CAST(cost AS DECIMAL(28, 9))
           + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0)), 3)
           AS DOUBLE) AS net_cost,
       COUNT(*) AS lines
FROM billing_export
GROUP BY ALL
"""

LATE_BILLING_LINES_SQL = """
SELECT make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS invoice_month,
       CAST(date_trunc('month', usage_start_time) AS DATE) AS usage_month,
       currency,
       COUNT(*) AS lines,
       CAST(ROUND(COALESCE(SUM(CAST(cost AS DECIMAL(28, 9))), 0), 3) AS DOUBLE) AS cost
FROM billing_export
WHERE make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
      > CAST(date_trunc('month', usage_start_time) AS DATE)
GROUP BY ALL
"""

CREDITS_BY_TYPE_MONTH_SQL = """
SELECT c.type AS credit_type, currency,
       make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS usage_month,
       CAST(ROUND(COALESCE(SUM(CAST(c.amount AS DECIMAL(28, 9))), 0), 3) AS DOUBLE) AS amount,
       COUNT(*) AS credit_count
FROM billing_export, UNNEST(credits) AS t(c)
GROUP BY ALL
"""

COST_BY_SKU_MONTH_SQL = """
SELECT service.id AS service_id, sku.id AS sku_id,
       make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
           AS usage_month,
       CAST(ROUND(COALESCE(SUM(CAST(cost AS DECIMAL(28, 9))), 0), 3) AS DOUBLE) AS gross_cost,
       CAST(ROUND(COALESCE(SUM(CAST(cost AS DECIMAL(28, 9))
           + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0)), 0), 3)
           AS DOUBLE) AS net_cost,
       COUNT(*) AS lines
FROM billing_export
WHERE currency = 'USD'
GROUP BY ALL
"""

UNMATCHED_SPEND_SQL = """
WITH lines AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           CAST(cost AS DECIMAL(28, 9)) AS cost,
           CAST(cost AS DECIMAL(28, 9))
               + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0) AS net
    FROM billing_export
    WHERE currency = 'USD'
), carbon_keys AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location, usage_month
    FROM carbon_export
)
SELECT billing_account_id, service_id, project_number, location, usage_month,
       CAST(ROUND(SUM(cost), 3) AS DOUBLE) AS monthly_cost, CAST(ROUND(SUM(net), 3) AS DOUBLE) AS monthly_net_cost
FROM lines AS l
WHERE NOT EXISTS (
    SELECT 1 FROM carbon_keys AS k
    WHERE k.billing_account_id = l.billing_account_id AND k.service_id = l.service_id
      AND k.project_number = l.project_number AND k.location = l.location AND k.usage_month = l.usage_month
)
GROUP BY ALL
"""

UNMATCHED_EMISSIONS_SQL = """
WITH billed AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month
    FROM billing_export
    WHERE currency = 'USD'
)
SELECT c.billing_account_id, c.service.id AS service_id, c.project.number AS project_number,
       c.location.location AS location, c.usage_month, c.carbon_model_version,
       CAST(ROUND(CAST(c.carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e_scope1,
       CAST(ROUND(CAST(c.carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e_scope2,
       CAST(ROUND(CAST(c.carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e_scope3,
       CAST(ROUND(CAST(c.carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e
FROM carbon_export AS c
WHERE NOT EXISTS (
    SELECT 1 FROM billed AS b
    WHERE b.billing_account_id = c.billing_account_id AND b.service_id = c.service.id
      AND b.project_number = c.project.number AND b.location = c.location.location
      AND b.usage_month = c.usage_month
)
"""

TOP_COST_RESOURCES_SQL = """
WITH per_resource AS (
    SELECT make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           resource.global_name AS global_name,
           SUM(CAST(cost AS DECIMAL(28, 9))
               + COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 9)))), 0)) AS net
    FROM billing_export
    WHERE currency = 'USD' AND resource.global_name IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT usage_month,
           CAST(row_number() OVER (PARTITION BY usage_month ORDER BY net DESC NULLS LAST, global_name) AS INTEGER)
               AS rank,
           global_name, net
    FROM per_resource
)
SELECT usage_month, rank, global_name, CAST(ROUND(net, 3) AS DOUBLE) AS net_cost
FROM ranked
WHERE rank <= 10
"""

REPORT_COVERAGE_SQL = """
WITH lines AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           CAST(cost AS DECIMAL(28, 9)) AS cost
    FROM billing_export
    WHERE currency = 'USD'
), carbon_keys AS (
    SELECT DISTINCT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location, usage_month
    FROM carbon_export
), flagged AS (
    SELECT l.*, EXISTS (
        SELECT 1 FROM carbon_keys AS k
        WHERE k.billing_account_id = l.billing_account_id AND k.service_id = l.service_id
          AND k.project_number = l.project_number AND k.location = l.location AND k.usage_month = l.usage_month
    ) AS matched
    FROM lines AS l
)
SELECT billing_account_id, usage_month,
       CAST(ROUND(COALESCE(SUM(cost), 0), 3) AS DOUBLE) AS total_cost,
       CAST(ROUND(COALESCE(SUM(CASE WHEN matched THEN cost END), 0), 3) AS DOUBLE) AS reported_cost,
       CAST(ROUND(COALESCE(SUM(cost), 0) - COALESCE(SUM(CASE WHEN matched THEN cost END), 0), 3) AS DOUBLE)
           AS dropped_cost
FROM flagged
GROUP BY billing_account_id, usage_month
"""

USAGE_UNIT_COST_SQL = """
WITH sums AS (
    SELECT service.id AS service_id, sku.id AS sku_id, usage.unit AS unit,
           make_date(CAST(substr(invoice.month, 1, 4) AS INTEGER), CAST(substr(invoice.month, 5, 2) AS INTEGER), 1)
               AS usage_month,
           COALESCE(SUM(CAST(CAST(usage.amount AS VARCHAR) AS DECIMAL(38, 9))), 0) AS u,
           COALESCE(SUM(CAST(cost AS DECIMAL(28, 9))), 0) AS c
    FROM billing_export
    WHERE currency = 'USD'
    GROUP BY ALL
)
SELECT service_id, sku_id, unit, usage_month,
       CAST(ROUND(u, 3) AS DOUBLE) AS usage_amount, CAST(ROUND(c, 3) AS DOUBLE) AS cost,
       CASE WHEN u = 0 THEN NULL ELSE CAST(c AS DOUBLE) / CAST(u AS DOUBLE) END AS cost_per_unit
FROM sums
"""
