"""Quarantine checks for the exports.

Each check evaluates every rule on a line in one pass, keeps the names of the
rules it fails in an array, and splits the input into passing lines (unchanged)
and one quarantine row per failed rule. Nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions.dates import is_valid_month


def _not_finite(c: Column) -> Column:
    return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def billing_rules() -> list[tuple[str, Column]]:
    """(rule, failing condition) for billing lines."""
    amount = F.col("usage.amount")
    return [
        ("bad_month", ~is_valid_month("invoice.month")),
        (
            "null_key",
            F.col("billing_account_id").isNull()
            | F.col("service.id").isNull()
            | F.col("project.number").isNull()
            | F.col("location.location").isNull(),
        ),
        ("bad_cost", F.col("cost").isNull() | _not_finite(F.col("cost"))),
        ("bad_currency", ~F.coalesce(F.col("currency").rlike(r"\A[A-Z]{3}\z"), F.lit(False))),
        ("bad_usage", F.coalesce((amount < 0) | _not_finite(amount), F.lit(False))),
    ]


def carbon_rules() -> list[tuple[str, Column]]:
    """(rule, failing condition) for carbon rows."""
    measures = [
        F.col("carbon_footprint_kgCO2e.scope1"),
        F.col("carbon_footprint_kgCO2e.scope2.location_based"),
        F.col("carbon_footprint_kgCO2e.scope3"),
        F.col("carbon_footprint_total_kgCO2e.location_based"),
    ]
    any_null = measures[0].isNull() | measures[1].isNull() | measures[2].isNull() | measures[3].isNull()
    any_negative = F.coalesce(measures[0] < 0, F.lit(False))
    for m in measures[1:]:
        any_negative = any_negative | F.coalesce(m < 0, F.lit(False))
    loc = F.col("location.location")
    return [
        ("not_month_start", F.coalesce(F.dayofmonth("usage_month") != 1, F.lit(False))),
        (
            "null_key",
            F.col("billing_account_id").isNull()
            | F.col("service.id").isNull()
            | F.col("project.number").isNull()
            | loc.isNull(),
        ),
        ("null_scope", any_null),
        ("negative", any_negative),
        ("location_case", F.coalesce(loc != F.lower(loc), F.lit(False))),
    ]


def _failed(rules: list[tuple[str, Column]]) -> Column:
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def split_by_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, rows with a ``_rules`` array of failed rule names)."""
    tagged = df.withColumn("_rules", _failed(rules))
    passing = tagged.where(F.size("_rules") == 0).drop("_rules")
    failing = tagged.where(F.size("_rules") > 0)
    return passing, failing


def billing_validation(billing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines, quarantine rows: one per line and failed rule)."""
    passing, failing = split_by_rules(billing, billing_rules())
    quarantine = failing.select(
        F.explode("_rules").alias("rule"),
        "billing_account_id",
        F.col("project.number").alias("project_number"),
        F.col("location.location").alias("location"),
        F.col("invoice.month").alias("invoice_month"),
        "currency",
        "cost",
        "export_time",
    )
    return passing, quarantine


def carbon_validation(carbon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantine rows: one per row and failed rule)."""
    passing, failing = split_by_rules(carbon, carbon_rules())
    quarantine = failing.select(
        F.explode("_rules").alias("rule"),
        "billing_account_id",
        F.col("service.id").alias("service_id"),
        F.col("project.number").alias("project_number"),
        F.col("location.location").alias("location"),
        "usage_month",
        "carbon_model_version",
    )
    return passing, quarantine


DRIFT_SCHEMA = "table_name string, field string, expected_type string, found_type string, status string"


def schema_drift(spark, actual: dict, required: dict) -> DataFrame:
    """One row per required leaf path of each table: its expected and found type and a status.

    ``actual`` maps table names to the different schemas of their files,
    ``required`` to the schema needed. A field has its worst status over all
    files: missing before mistyped before ok. Only footers are read, and extra
    fields in the inputs are not reported.
    """
    from greenledger.sources.exports import find_leaf, leaf_paths

    rows = []
    for table, schema in required.items():
        for path, expected in leaf_paths(schema):
            found = [find_leaf(schema, path) for schema in actual[table]]
            worst = None if None in found else next((t for t in found if t != expected), expected)
            found_text = None if worst is None else worst.simpleString()
            status = "missing" if worst is None else ("ok" if worst == expected else "mistyped")
            rows.append((table, path, expected.simpleString(), found_text, status))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
