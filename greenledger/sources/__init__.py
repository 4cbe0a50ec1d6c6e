"""Sources and sinks: declared-schema readers of the exports, schema checks, views."""

from greenledger.sources.exports import (
    SchemaMismatch,
    read_billing,
    read_billing_export,
    read_carbon,
    read_carbon_export,
)

__all__ = [
    "SchemaMismatch",
    "read_billing",
    "read_billing_export",
    "read_carbon",
    "read_carbon_export",
]
