"""Runnable jobs: each takes a SparkSession and the folder holding the exports.

``tables_dir`` holds ``billing_export.parquet`` and ``carbon_export.parquet``
(and ``report_configs.parquet`` for the installer). Every job reads the whole
tables and returns a lazy DataFrame; the caller decides where it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenledger.operators import (
    approx, attribution, billing as bl, carbon as cb, drivers, emissions as em, overlaps, quality, rematch, report, savings, shifts, spend, suggestions,
)
from greenledger.sources import read_billing, read_billing_export, read_carbon, read_carbon_export
from greenledger.sources.exports import file_schemas
from greenledger.sources.stored import write_table

DEFAULT_CURRENCY = "USD"


def billing_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/billing_export.parquet"


def carbon_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/carbon_export.parquet"


def _billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_billing(spark, billing_path(tables_dir))


def _billing_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_billing_export(spark, billing_path(tables_dir))


def _carbon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_carbon(spark, carbon_path(tables_dir))


def _carbon_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_carbon_export(spark, carbon_path(tables_dir))


# Scans and line-level tables.
def billing_scan(spark, tables_dir):
    return _billing(spark, tables_dir)


def carbon_scan(spark, tables_dir):
    return _carbon(spark, tables_dir)


def billing_flatten(spark, tables_dir):
    """Write the flat line table and read it back."""
    return write_table(bl.billing_flatten(_billing(spark, tables_dir)), "billing-lines")


def line_net_cost(spark, tables_dir):
    return bl.line_net_cost(_billing(spark, tables_dir))


def carbon_scopes(spark, tables_dir):
    return cb.carbon_scopes(_carbon(spark, tables_dir))


# Report branches and the report.
def monthly_cost(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return bl.monthly_cost(_billing(spark, tables_dir), currency)


def cost_carbon_join(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return report.cost_carbon_join(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def project_label_pairs(spark, tables_dir):
    return bl.project_label_pairs(_billing(spark, tables_dir))


def project_labels(spark, tables_dir):
    return bl.project_labels(_billing(spark, tables_dir))


def usage_by_unit(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return bl.usage_by_unit(_billing(spark, tables_dir), currency)


def usage_volume(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return bl.usage_volume(_billing(spark, tables_dir), currency)


def cost_carbon_report(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return report.cost_carbon_report(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def cost_carbon_report_latest_carbon(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return report.cost_carbon_report_latest_carbon(
        _billing(spark, tables_dir), _carbon_all(spark, tables_dir), currency
    )


def cost_carbon_report_all_currencies(spark, tables_dir):
    return report.cost_carbon_report_all_currencies(_billing(spark, tables_dir), _carbon(spark, tables_dir))


def cost_carbon_report_converted(spark, tables_dir):
    return report.cost_carbon_report_converted(_billing_all(spark, tables_dir), _carbon(spark, tables_dir))


def report_by_usage_month(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return report.report_by_usage_month(_billing_all(spark, tables_dir), _carbon(spark, tables_dir), currency)


# Emission totals over rows that reach the report.
def scope_split_by_month(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.scope_split(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency, "usage_month")


def scope_split_by_project(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.scope_split(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency, "project_number")


def scope_split_by_service(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.scope_split(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency, "service_id")


def scope_split_by_location(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.scope_split(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency, "location")


def scope_split_by_account(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.scope_split(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency, "billing_account_id")


def emissions_rollup(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.emissions_rollup(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def top_emitting_projects(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.top_emitting_projects(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def emissions_month_over_month(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.emissions_month_over_month(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def emissions_year_to_date(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.emissions_year_to_date(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def emissions_by_country(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.emissions_by_country(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def emissions_by_label(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.emissions_by_label(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def scope_shares(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.scope_shares(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def market_vs_location_scope2(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.market_vs_location_scope2(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), currency)


def emissions_per_cost(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return em.emissions_per_cost(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


# Spend.
def monthly_net_cost_by_account(spark, tables_dir):
    return spend.monthly_net_cost_by_account(_billing(spark, tables_dir))


def credits_by_type_month(spark, tables_dir):
    return spend.credits_by_type_month(_billing_all(spark, tables_dir))


def daily_cost(spark, tables_dir):
    return spend.daily_cost(_billing_all(spark, tables_dir))


def cost_by_sku_month(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.cost_by_sku_month(_billing_all(spark, tables_dir), currency)


def top_cost_resources(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.top_cost_resources(_billing_all(spark, tables_dir), currency)


def cost_by_label(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.cost_by_label(_billing(spark, tables_dir), currency)


def cost_spikes(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.cost_spikes(_billing(spark, tables_dir), currency)


def late_billing_lines(spark, tables_dir):
    return spend.late_billing_lines(_billing_all(spark, tables_dir))


def usage_unit_cost(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.usage_unit_cost(_billing_all(spark, tables_dir), currency)


def repeated_billing_lines(spark, tables_dir):
    return spend.repeated_billing_lines(_billing_all(spark, tables_dir))


def unmatched_spend(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.unmatched_spend(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def unmatched_emissions(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.unmatched_emissions(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), currency)


def report_coverage(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.report_coverage(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def unmatched_spend_emission_estimate(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return spend.unmatched_spend_emission_estimate(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


# Who bears costs and emissions.
def credit_coverage_by_service(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return attribution.credit_coverage_by_service(_billing_all(spark, tables_dir), currency)


def label_chargeback_reconciliation(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return attribution.label_chargeback_reconciliation(_billing(spark, tables_dir), currency)


def shared_cost_allocation(spark, tables_dir):
    return attribution.shared_cost_allocation(_billing(spark, tables_dir))


def resource_emissions(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return attribution.resource_emissions(_billing_all(spark, tables_dir), _carbon_all(spark, tables_dir), currency)


def greener_location_savings(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return savings.greener_location_savings(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), currency)


def spend_commitment_advice(spark, tables_dir, currency=DEFAULT_CURRENCY, discount=0.46):
    return savings.spend_commitment_advice(_billing_all(spark, tables_dir), currency, discount)


# Changes, faults and gaps to act on.
def cost_change_drivers(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return drivers.cost_change_drivers(_billing_all(spark, tables_dir), currency)


def emissions_change_drivers(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return drivers.emissions_change_drivers(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), currency)


def double_billed_usage(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return overlaps.double_billed_usage(_billing_all(spark, tables_dir), currency)


def dropped_emissions_rematch(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return rematch.dropped_emissions_rematch(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), currency)


def spend_level_shifts(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return shifts.spend_level_shifts(_billing_all(spark, tables_dir), currency)


def label_suggestions(spark, tables_dir, min_hits=3, min_confidence=0.5):
    return suggestions.label_suggestions(_billing(spark, tables_dir), min_hits, min_confidence)


# Labels and data quality.
def label_history(spark, tables_dir):
    return bl.label_history(_billing(spark, tables_dir))


def label_conflicts(spark, tables_dir):
    return bl.label_conflicts(_billing(spark, tables_dir))


def project_renames(spark, tables_dir):
    return bl.project_renames(_billing(spark, tables_dir))


def carbon_total_mismatch(spark, tables_dir):
    return cb.carbon_total_mismatch(_carbon_all(spark, tables_dir))


def duplicate_carbon_keys(spark, tables_dir):
    return cb.duplicate_carbon_keys(_carbon_all(spark, tables_dir))


def carbon_latest_version(spark, tables_dir):
    return cb.carbon_latest_version(_carbon_all(spark, tables_dir))


def carbon_restatement_changes(spark, tables_dir):
    return cb.carbon_restatement_changes(_carbon_all(spark, tables_dir))


def report_repeated_emissions(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return report.report_repeated_emissions(_billing(spark, tables_dir), _carbon(spark, tables_dir), currency)


def billing_validation(spark, tables_dir):
    """Write passing lines and quarantined ones to tables of their own; returns the quarantine."""
    return _written(quality.billing_validation(_billing_all(spark, tables_dir)), "billing")


def carbon_validation(spark, tables_dir):
    """Write passing rows and quarantined ones to tables of their own; returns the quarantine."""
    return _written(quality.carbon_validation(_carbon_all(spark, tables_dir)), "carbon")


def _written(sides, name):
    passing, quarantine = sides
    write_table(passing, f"{name}-passing")
    return write_table(quarantine, f"{name}-quarantine")


# Approximate aggregates.
def approx_distinct_resources(spark, tables_dir):
    return approx.approx_distinct_resources(_billing_all(spark, tables_dir))


def approx_cost_percentiles(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return approx.approx_cost_percentiles(_billing(spark, tables_dir), currency)


def approx_heavy_cost_skus(spark, tables_dir, currency=DEFAULT_CURRENCY):
    return approx.approx_heavy_cost_skus(_billing_all(spark, tables_dir), currency)


# Publishing to the catalog.
SOURCE_NAMESPACE = "exports"
REPORT_NAMESPACE = "reports"


def publish_report_view(spark, tables_dir, currency=DEFAULT_CURRENCY):
    """Register the exports as catalog tables, publish the report view, read it back."""
    from greenledger.plans.publish import catalog_part
    from greenledger.plans.publish import publish_report_view as publish
    from greenledger.sources.catalog import register_exports

    register_exports(spark, tables_dir, SOURCE_NAMESPACE)
    return publish(
        spark,
        (REPORT_NAMESPACE, catalog_part(f"cost_carbon_{currency}")),
        (SOURCE_NAMESPACE, "billing_export"),
        (SOURCE_NAMESPACE, "carbon_export"),
        currency,
    )


def install_report_from_config(spark, tables_dir):
    """Install one view per row of report_configs; one outcome row per request.

    The folder plays the part of the export dataset the requests point at: its
    two export files are registered under every source project and dataset
    the requests name, so a request that names any other table finds none.
    """
    from pyspark.sql import functions as F

    from greenledger.plans.publish import catalog_name, install_reports
    from greenledger.sources.catalog import register_table

    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/report_configs.parquet")
    sources = (
        requests.select(F.col("billing_project").alias("p"), F.col("billing_dataset").alias("d"), F.lit("billing_export").alias("t"))
        .union(requests.select("carbon_project", "carbon_dataset", F.lit("carbon_export")))
        .where(F.col("p").isNotNull() & F.col("d").isNotNull())
        .distinct()
        .collect()
    )
    for p, d, t in sources:
        namespace, name = catalog_name(p, d, t)
        register_table(spark, namespace, name, f"{tables_dir.rstrip('/')}/{t}.parquet")
    return install_reports(spark, requests)


def schema_drift_check(spark, tables_dir):
    """The report's required fields against both exports' actual schemas."""
    from greenledger.schemas import BILLING_REPORT_SCHEMA, CARBON_REPORT_SCHEMA

    required = {"billing_export": BILLING_REPORT_SCHEMA, "carbon_export": CARBON_REPORT_SCHEMA}
    actual = {
        "billing_export": file_schemas(spark, billing_path(tables_dir), BILLING_REPORT_SCHEMA),
        "carbon_export": file_schemas(spark, carbon_path(tables_dir), CARBON_REPORT_SCHEMA),
    }
    return quality.schema_drift(spark, actual, required)


# Forecasts.
def spend_forecast(spark, tables_dir, horizon=3):
    from greenledger.operators import forecast

    return forecast.spend_forecast(_billing_all(spark, tables_dir), horizon)


def emissions_forecast(spark, tables_dir, horizon=3):
    from greenledger.operators import forecast

    return forecast.emissions_forecast(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), horizon)


def project_emission_clusters(spark, tables_dir, k=5):
    from greenledger.operators import clusters

    return clusters.project_emission_clusters(_billing(spark, tables_dir), _carbon_all(spark, tables_dir), k)
