"""What could be saved: emissions by moving to a greener region, cost by committing to hourly spend."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import exact, invoice_month, round3
from greenledger.operators.billing import for_currency
from greenledger.operators.carbon import carbon_latest_version, carbon_scopes
from greenledger.schemas import K5, SCOPE_COLUMNS
from greenledger.sources.stored import landed


def greener_location_savings(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """Per project, service and location, where that service emits least per unit of cost.

    Lines without a region are left out: global use has no place to move from.
    """
    lines = for_currency(billing, currency).where(F.col("location.region").isNotNull())
    costs = lines.select(
        "billing_account_id", F.col("service.id").alias("service_id"), F.col("project.number").alias("project_number"),
        F.col("location.location").alias("location"), invoice_month().alias("usage_month"), exact("cost").alias("cost"),
    ).groupBy(*K5).agg(F.sum("cost").alias("cost"))
    emitted = carbon_scopes(carbon_latest_version(carbon)).groupBy(*K5).agg(
        F.coalesce(F.sum(exact(SCOPE_COLUMNS[3])), F.lit(0)).alias("kg")
    )
    projects = landed(
        costs.join(emitted, K5).groupBy("project_number", "service_id", "location").agg(F.sum("kg").alias("kg"), F.sum("cost").alias("cost")),
        "project-locations",
    )
    rates = (
        projects.groupBy("service_id", "location").agg(F.sum("kg").alias("all_kg"), F.sum("cost").alias("all_cost"))
        .where((F.col("all_kg") > 0) & (F.col("all_cost") > 0))
        .select("service_id", "location", (F.col("all_kg").cast("double") / F.col("all_cost").cast("double")).alias("kg_per_cost"))
    )
    best = rates.groupBy("service_id").agg(F.min(F.struct("kg_per_cost", "location")).alias("best"))
    return projects.join(rates.join(best, "service_id"), ["service_id", "location"]).select(
        "project_number", "service_id", "location", F.col("kg").cast("double").alias("emissions_kg"), "kg_per_cost",
        F.col("best.location").alias("best_location"),
        (F.col("kg").cast("double") * (1 - F.col("best.kg_per_cost") / F.col("kg_per_cost"))).alias("saved_kg"),
    )


def spend_commitment_advice(billing: DataFrame, currency: str, discount: float) -> DataFrame:
    """The hourly commitment that would have made each account's regular spend cheapest.

    Raising a commitment pays as long as more hours spend above it than the
    discounted price of all hours is worth, so the best one is the smallest
    hourly spend that at most ``hours * (1 - discount)`` hours exceed. Windows see
    one row per account and hour.
    """
    keep = F.lit(1 - Decimal(str(discount))).cast("decimal(5,4)")
    hourly = (
        for_currency(billing, currency)
        .where((F.col("cost_type") == "regular") & F.col("cost").isNotNull())
        .select("billing_account_id", F.floor(F.unix_seconds("usage_start_time") / 3600).alias("hour"), exact("cost").alias("cost"))
        .groupBy("billing_account_id", "hour")
        .agg(F.greatest(F.sum("cost"), F.lit(0)).cast("decimal(22,9)").alias("spend"))
    )
    account = Window.partitionBy("billing_account_id")
    # Equal spends share one frame: they add nothing to what exceeds them.
    down = account.orderBy(F.desc("spend"))
    spends = (
        hourly.withColumn("hours", F.max("hour").over(account) - F.min("hour").over(account) + 1)
        .withColumn("above", F.rank().over(down) - 1)
        .withColumn("excess", F.sum("spend").over(down) - F.count("*").over(down) * F.col("spend"))
    )
    enough = F.col("above") <= F.col("hours") * keep
    best = spends.groupBy("billing_account_id", "hours").agg(
        F.sum("spend").alias("on_demand"),
        F.count(F.when(F.col("spend") > 0, 1)).alias("busy"),
        F.min(F.when(enough, F.struct("spend", "excess"))).alias("best"),
    )
    # Hours without lines spend nothing, so no commitment may be best although no line has cost 0.
    none = F.col("busy") <= F.col("hours") * keep
    committed = F.col("hours").cast("decimal(9,0)") * keep * F.col("best.spend") + F.col("best.excess").cast("decimal(30,9)")
    total = F.when(none, F.col("on_demand")).otherwise(committed)
    return best.select(
        "billing_account_id", "hours", round3(F.col("on_demand")).alias("on_demand_cost"),
        F.when(none, 0.0).otherwise(F.col("best.spend").cast("double")).alias("commitment"),
        round3(total).alias("committed_cost"), round3(F.col("on_demand") - total).alias("saving"),
    )


# DuckDB statement of greener_location_savings for USD, over the exports
# registered as views named billing_export and carbon_export.
GREENER_LOCATION_SAVINGS_SQL = """
WITH costs AS (
    SELECT billing_account_id AS a, service.id AS s, project.number AS p, location.location AS l,
           strptime(invoice.month, '%Y%m')::DATE AS m, SUM(CAST(cost AS DECIMAL(28, 9))) AS cost
    FROM billing_export WHERE currency = 'USD' AND location.region IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT billing_account_id AS a, service.id AS s, project.number AS p, location.location AS l, usage_month AS m,
           ROUND(CAST(carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS kg
    FROM carbon_export
    QUALIFY carbon_model_version = MAX(carbon_model_version) OVER (PARTITION BY a, s, p, l, m)
), emitted AS (SELECT a, s, p, l, m, COALESCE(SUM(kg), 0) AS kg FROM newest GROUP BY ALL
), keyed AS (SELECT * FROM costs JOIN emitted USING (a, s, p, l, m)
), rates AS (
    SELECT s, l, CAST(SUM(kg) AS DOUBLE) / CAST(SUM(cost) AS DOUBLE) AS rate
    FROM keyed GROUP BY ALL HAVING SUM(kg) > 0 AND SUM(cost) > 0
), best AS (SELECT s, l AS best, rate AS lowest FROM rates QUALIFY row_number() OVER (PARTITION BY s ORDER BY rate, l) = 1
), projects AS (SELECT p, s, l, CAST(SUM(kg) AS DOUBLE) AS kg FROM keyed GROUP BY ALL)
SELECT p AS project_number, s AS service_id, l AS location, kg AS emissions_kg, rate AS kg_per_cost,
       best AS best_location, kg * (1 - lowest / rate) AS saved_kg
FROM projects JOIN rates USING (s, l) JOIN best USING (s)
"""
