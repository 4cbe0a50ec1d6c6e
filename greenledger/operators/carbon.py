"""Transforms of the carbon export: rounded scopes, restatements, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import exact, round3
from greenledger.schemas import K5, SCOPE_COLUMNS

_SCOPE_FIELDS = [
    "carbon_footprint_kgCO2e.scope1",
    "carbon_footprint_kgCO2e.scope2.location_based",
    "carbon_footprint_kgCO2e.scope3",
    "carbon_footprint_total_kgCO2e.location_based",
]


def carbon_keys(carbon: DataFrame) -> list:
    return [
        F.col("billing_account_id"),
        F.col("service.id").alias("service_id"),
        F.col("project.number").alias("project_number"),
        F.col("location.location").alias("location"),
        F.col("usage_month"),
    ]


def carbon_scopes(carbon: DataFrame, *extra: str) -> DataFrame:
    """Each carbon row's K5 and its four measures rounded half away from zero to 3 places.

    The total is read from its own field, not summed from the rounded scopes.
    """
    measures = [F.round(F.col(p), 3).alias(n) for p, n in zip(_SCOPE_FIELDS, SCOPE_COLUMNS)]
    return carbon.select(*carbon_keys(carbon), *[F.col(e) for e in extra], *measures)


def carbon_latest_version(carbon: DataFrame) -> DataFrame:
    """Rows of the newest carbon_model_version per key (NULL key parts equal); ties all kept.

    A window over the key finds each key's newest version; the rows of one key
    are few (one per model version), so no partition grows with the data.
    """
    key = [F.col("billing_account_id"), F.col("service.id"), F.col("project.number"),
           F.col("location.location"), F.col("usage_month")]
    w = Window.partitionBy(*key)
    return (
        carbon.withColumn("_newest", F.max("carbon_model_version").over(w))
        .where(F.col("carbon_model_version").eqNullSafe(F.col("_newest")))
        .drop("_newest")
    )


def duplicate_carbon_keys(carbon: DataFrame) -> DataFrame:
    """Keys held by two or more carbon rows, with their model versions."""
    return (
        carbon.select(*carbon_keys(carbon), "carbon_model_version")
        .groupBy(*K5)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sort_array(F.collect_list("carbon_model_version")).alias("versions"),
        )
        .where(F.col("row_count") >= 2)
    )


def carbon_total_mismatch(carbon: DataFrame) -> DataFrame:
    """Rows whose rounded total differs from the exact sum of their rounded scopes."""
    rounded = carbon_scopes(carbon, "carbon_model_version")
    s1, s2, s3, total = (exact(F.col(c)) for c in SCOPE_COLUMNS)
    scope_sum = s1 + s2 + s3
    return (
        rounded.where(F.col(SCOPE_COLUMNS[0]).isNotNull() & F.col(SCOPE_COLUMNS[1]).isNotNull()
                      & F.col(SCOPE_COLUMNS[2]).isNotNull() & F.col(SCOPE_COLUMNS[3]).isNotNull())
        .where(total != scope_sum)
        .select(
            *K5,
            "carbon_model_version",
            scope_sum.cast("double").alias("scope_sum"),
            F.col(SCOPE_COLUMNS[3]).alias("carbon_footprint_kgCO2e"),
            (total - scope_sum).cast("double").alias("difference"),
        )
    )


def carbon_restatement_changes(carbon: DataFrame) -> DataFrame:
    """Per key and restated model version, what changed against the version before it.

    Rows are summed by key and version first, so the window sees one row per version.
    """
    version = "carbon_model_version"
    sums = (
        carbon_scopes(carbon, version)
        .where(F.col(version).isNotNull())
        .groupBy(*K5, version)
        .agg(*[F.sum(exact(c)).alias(c) for c in SCOPE_COLUMNS])
    )
    w = Window.partitionBy(*K5).orderBy(version)
    names = ["scope1_change", "scope2_change", "scope3_change", "total_change"]
    changes = [(F.col(c) - F.lag(c).over(w)).cast("double").alias(n) for c, n in zip(SCOPE_COLUMNS, names)]
    return sums.select(*K5, version, F.lag(version).over(w).alias("previous_version"), *changes).where(
        F.col("previous_version").isNotNull()
    )


def scope_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact sums of the four rounded measures per group (NULLs skipped, NULL if all NULL)."""
    return rows.groupBy(*keys).agg(*[round3(F.sum(exact(c))).alias(c) for c in SCOPE_COLUMNS])


# DuckDB statement of carbon_scopes over the export registered as a view named
# carbon_export; the tests compare the two.
CARBON_SCOPES_SQL = """
SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
       location.location AS location, usage_month,
       CAST(ROUND(CAST(carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e_scope1,
       CAST(ROUND(CAST(carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e_scope2,
       CAST(ROUND(CAST(carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e_scope3,
       CAST(ROUND(CAST(carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS DOUBLE)
           AS carbon_footprint_kgCO2e
FROM carbon_export
"""


# DuckDB statement of carbon_total_mismatch over the carbon export registered
# as a view named carbon_export; the tests compare the two.
CARBON_TOTAL_MISMATCH_SQL = """
WITH r AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location, usage_month, carbon_model_version,
           ROUND(CAST(carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3) AS s1,
           ROUND(CAST(carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3) AS s2,
           ROUND(CAST(carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3) AS s3,
           ROUND(CAST(carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS t
    FROM carbon_export
)
SELECT billing_account_id, service_id, project_number, location, usage_month, carbon_model_version,
       CAST(s1 + s2 + s3 AS DOUBLE) AS scope_sum, CAST(t AS DOUBLE) AS carbon_footprint_kgCO2e,
       CAST(t - (s1 + s2 + s3) AS DOUBLE) AS difference
FROM r
WHERE s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND t IS NOT NULL AND t <> s1 + s2 + s3
"""

# DuckDB statement of carbon_latest_version (window partitions treat NULL key parts as equal).
CARBON_LATEST_VERSION_SQL = """
SELECT *
FROM carbon_export
QUALIFY carbon_model_version = max(carbon_model_version) OVER (
    PARTITION BY billing_account_id, service.id, project.number, location.location, usage_month)
"""

# The declared carbon fields, nested as the export has them; a NULL record stays NULL.
CARBON_SCAN_SQL = """
SELECT billing_account_id, usage_month,
       CASE WHEN service IS NULL THEN NULL ELSE {'id': service.id} END AS service,
       CASE WHEN project IS NULL THEN NULL ELSE {'number': project.number} END AS project,
       CASE WHEN location IS NULL THEN NULL ELSE {'location': location.location} END AS location,
       CASE WHEN carbon_footprint_kgCO2e IS NULL THEN NULL
            ELSE {'scope1': carbon_footprint_kgCO2e.scope1,
                  'scope2': CASE WHEN carbon_footprint_kgCO2e.scope2 IS NULL THEN NULL
                                 ELSE {'location_based': carbon_footprint_kgCO2e.scope2.location_based} END,
                  'scope3': carbon_footprint_kgCO2e.scope3} END AS carbon_footprint_kgCO2e,
       CASE WHEN carbon_footprint_total_kgCO2e IS NULL THEN NULL
            ELSE {'location_based': carbon_footprint_total_kgCO2e.location_based} END
           AS carbon_footprint_total_kgCO2e
FROM carbon_export
"""

CARBON_RESTATEMENT_CHANGES_SQL = """
WITH sums AS (
    SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
           location.location AS location, usage_month, carbon_model_version AS version,
           SUM(ROUND(CAST(carbon_footprint_kgCO2e.scope1 AS DECIMAL(28, 9)), 3)) AS s1,
           SUM(ROUND(CAST(carbon_footprint_kgCO2e.scope2.location_based AS DECIMAL(28, 9)), 3)) AS s2,
           SUM(ROUND(CAST(carbon_footprint_kgCO2e.scope3 AS DECIMAL(28, 9)), 3)) AS s3,
           SUM(ROUND(CAST(carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3)) AS t
    FROM carbon_export
    GROUP BY ALL
)
SELECT billing_account_id, service_id, project_number, location, usage_month, version, lag(version) OVER w AS previous,
       CAST(s1 - lag(s1) OVER w AS DOUBLE), CAST(s2 - lag(s2) OVER w AS DOUBLE),
       CAST(s3 - lag(s3) OVER w AS DOUBLE), CAST(t - lag(t) OVER w AS DOUBLE)
FROM sums
WINDOW w AS (PARTITION BY billing_account_id, service_id, project_number, location, usage_month ORDER BY version)
QUALIFY previous IS NOT NULL
"""

DUPLICATE_CARBON_KEYS_SQL = """
SELECT billing_account_id, service.id AS service_id, project.number AS project_number,
       location.location AS location, usage_month, count(*) AS row_count,
       list(carbon_model_version ORDER BY carbon_model_version NULLS FIRST) AS versions
FROM carbon_export
GROUP BY ALL
HAVING count(*) >= 2
"""
