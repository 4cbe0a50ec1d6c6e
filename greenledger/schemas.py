"""Declared schemas of the two exports, the report, and the key sets.

The billing and carbon exports are wide, nested tables. The report needs only a
subset of their fields; these schemas name that subset so readers can ask the
Parquet scan for exactly those leaves and reject inputs that lack them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LABEL = _struct(("key", _S), ("value", _S))

# Fields of the billing export that the report reads.
BILLING_REPORT_SCHEMA = _struct(
    ("billing_account_id", _S),
    ("service", _struct(("id", _S), ("description", _S))),
    ("project", _struct(("id", _S), ("number", _S), ("name", _S), ("labels", T.ArrayType(LABEL)))),
    ("location", _struct(("location", _S), ("country", _S), ("region", _S), ("zone", _S))),
    ("invoice", _struct(("month", _S))),
    ("currency", _S),
    ("cost", _D),
    ("credits", T.ArrayType(_struct(("amount", _D)))),
    ("usage", _struct(("unit", _S), ("amount", _D))),
)

# The billing export as it lands, every field.
BILLING_EXPORT_SCHEMA = _struct(
    ("billing_account_id", _S),
    ("service", _struct(("id", _S), ("description", _S))),
    ("sku", _struct(("id", _S), ("description", _S))),
    ("usage_start_time", T.TimestampType()),
    ("usage_end_time", T.TimestampType()),
    ("project", _struct(("id", _S), ("number", _S), ("name", _S), ("labels", T.ArrayType(LABEL)))),
    ("resource", _struct(("name", _S), ("global_name", _S))),
    ("location", _struct(("location", _S), ("country", _S), ("region", _S), ("zone", _S))),
    ("export_time", T.TimestampType()),
    ("cost", _D),
    ("currency", _S),
    ("currency_conversion_rate", _D),
    ("usage", _struct(("amount", _D), ("unit", _S), ("amount_in_pricing_units", _D), ("pricing_unit", _S))),
    ("credits", T.ArrayType(_struct(("name", _S), ("amount", _D), ("id", _S), ("type", _S)))),
    ("invoice", _struct(("month", _S))),
    ("cost_type", _S),
)

# Fields of the carbon export that the report reads.
CARBON_REPORT_SCHEMA = _struct(
    ("billing_account_id", _S),
    ("usage_month", T.DateType()),
    ("service", _struct(("id", _S))),
    ("project", _struct(("number", _S))),
    ("location", _struct(("location", _S))),
    ("carbon_footprint_kgCO2e", _struct(("scope1", _D), ("scope2", _struct(("location_based", _D))), ("scope3", _D))),
    ("carbon_footprint_total_kgCO2e", _struct(("location_based", _D))),
)

# The carbon export as it lands, every field.
CARBON_EXPORT_SCHEMA = _struct(
    ("billing_account_id", _S),
    ("usage_month", T.DateType()),
    ("service", _struct(("id", _S), ("description", _S))),
    ("project", _struct(("id", _S), ("number", _S))),
    ("location", _struct(("location", _S), ("region", _S))),
    (
        "carbon_footprint_kgCO2e",
        _struct(("scope1", _D), ("scope2", _struct(("location_based", _D), ("market_based", _D))), ("scope3", _D)),
    ),
    ("carbon_footprint_total_kgCO2e", _struct(("location_based", _D), ("market_based", _D))),
    ("carbon_model_version", T.LongType()),
)

# The report, column by column.
REPORT_SCHEMA = _struct(
    ("billing_account_id", _S),
    ("service", _struct(("id", _S), ("description", _S))),
    ("project", _struct(("id", _S), ("number", _S), ("name", _S))),
    ("location", _struct(("location", _S), ("country", _S), ("region", _S), ("zone", _S))),
    ("usage_month", T.DateType()),
    ("monthly_cost", _D),
    ("monthly_net_cost", _D),
    ("carbon_footprint_kgCO2e_scope1", _D),
    ("carbon_footprint_kgCO2e_scope2", _D),
    ("carbon_footprint_kgCO2e_scope3", _D),
    ("carbon_footprint_kgCO2e", _D),
    ("labels", T.ArrayType(LABEL)),
    ("monthly_usage_volume", T.ArrayType(_struct(("unit", _S), ("amount", _D)))),
)

# Join key of spend and emissions: account, service, project, location, month.
K5 = ["billing_account_id", "service_id", "project_number", "location", "usage_month"]

# Cost grain: K5 plus the descriptive fields the report shows.
K11 = [
    "billing_account_id",
    "service_id",
    "service_description",
    "project_id",
    "project_number",
    "project_name",
    "location",
    "country",
    "region",
    "zone",
    "usage_month",
]

# The four emission measures, as the report names them.
SCOPE_COLUMNS = [
    "carbon_footprint_kgCO2e_scope1",
    "carbon_footprint_kgCO2e_scope2",
    "carbon_footprint_kgCO2e_scope3",
    "carbon_footprint_kgCO2e",
]
