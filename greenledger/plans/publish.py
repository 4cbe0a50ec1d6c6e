"""Publishing the report as a catalog view, and installing views from request rows.

A DataFrame can only become a temporary view, and a catalog view cannot name a
temporary one, so the published report is the Spark SQL statement in
``report_view.sql`` over two catalog tables. The view is logical: every read
plans the report afresh over whatever the source tables hold then.

Names, currency and table identifiers are bound as parameters (``IDENTIFIER``
and a named marker), never pasted into the statement, so a quote in the
currency is compared as data and matches nothing.

Spark's built-in catalog keeps one namespace level and accepts only letters,
digits and ``_`` in names. A request names its view and tables as
``project.dataset.name``; ``catalog_name`` maps that to the namespace
``project__dataset`` and the table ``name``. Parts of lower-case words and digits
with single ``_`` between them are used as given. Any other part starts with
``q_x``, and each character in it but those letters and digits becomes ``_`` and its code point in
six hex digits (``green ops`` becomes ``q_xgreen_000020ops``). The mapping can be reversed, also in
a catalog that ignores case, so different request names stay different catalog names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from greenledger.sources.catalog import qualified, table_exists

REPORT_VIEW_SQL = Path(__file__).with_name("report_view.sql").read_text(encoding="utf-8")

_AS_GIVEN = re.compile(r"(?!q_x)[a-z0-9]+(_[a-z0-9]+)*")
_ESCAPED = re.compile(r"[^a-z0-9]")

# The ten settings a request must carry, in request-column order.
REQUEST_SETTINGS = [
    "view_project",
    "view_dataset",
    "view_name",
    "billing_project",
    "billing_dataset",
    "billing_table",
    "carbon_project",
    "carbon_dataset",
    "carbon_table",
    "currency",
]

INSTALL_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType(), False),
        T.StructField("view_name", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("report_rows", T.LongType(), True),
    ]
)


class MissingSourceTable(LookupError):
    """A source table named for the report does not exist in the catalog."""


def catalog_part(name: str) -> str:
    """One name part in the characters the built-in catalog accepts (see module notes)."""
    return name if _AS_GIVEN.fullmatch(name) else "q_x" + _ESCAPED.sub(lambda c: f"_{ord(c[0]):06x}", name)


def catalog_name(project: str, dataset: str, name: str) -> tuple[str, str]:
    """The (namespace, table) that stands for ``project.dataset.name`` in the catalog."""
    return f"{catalog_part(project)}__{catalog_part(dataset)}", catalog_part(name)


def publish_report_view(
    spark: SparkSession,
    view: Sequence[str],
    billing_table: Sequence[str],
    carbon_table: Sequence[str],
    currency: str,
) -> DataFrame:
    """Create or replace the report view ``view`` for one currency; returns the view read back.

    ``view`` and the two tables are name parts (namespace..., name). Both
    tables must exist before anything is created; the view's namespace is
    created when missing. Publishing the same name again replaces it.
    """
    for parts in (billing_table, carbon_table):
        if not table_exists(spark, *parts):
            raise MissingSourceTable(f"source table not found: {'.'.join(parts)}")
    *namespace, _ = view
    if namespace:
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": qualified(*namespace)})
    spark.sql(
        REPORT_VIEW_SQL,
        args={
            "view_name": qualified(*view),
            "billing_table": qualified(*billing_table),
            "carbon_table": qualified(*carbon_table),
            "currency": currency,
        },
    )
    return spark.table(qualified(*view))


def _blank(value: object) -> bool:
    return value is None or str(value).strip() == ""


def dotted_view_name(request: dict) -> str | None:
    parts = [request.get("view_project"), request.get("view_dataset"), request.get("view_name")]
    return None if any(p is None for p in parts) else ".".join(parts)


def install_reports(
    spark: SparkSession,
    requests: DataFrame,
    resolve: Callable[[str, str, str], tuple[str, str]] = catalog_name,
) -> DataFrame:
    """Install one report view per request row, in ascending config_id; one outcome row each.

    status is ``missing_setting`` when any of the ten settings is NULL or blank,
    ``missing_input`` when a named source table does not exist, else
    ``installed`` with report_rows the row count of the view just installed.
    A later request for the same view replaces the earlier one.

    The request table is a small control table (one row per install), so its
    rows are brought to the driver to drive the installs; each report count
    runs as an ordinary distributed job.
    """
    rows = [r.asDict() for r in requests.select("config_id", *REQUEST_SETTINGS).orderBy("config_id").collect()]
    outcomes = []
    for req in rows:
        name = dotted_view_name(req)
        if any(_blank(req[s]) for s in REQUEST_SETTINGS):
            outcomes.append((req["config_id"], name, "missing_setting", None))
            continue
        billing = resolve(req["billing_project"], req["billing_dataset"], req["billing_table"])
        carbon = resolve(req["carbon_project"], req["carbon_dataset"], req["carbon_table"])
        view = resolve(req["view_project"], req["view_dataset"], req["view_name"])
        try:
            published = publish_report_view(spark, view, billing, carbon, req["currency"])
        except MissingSourceTable:
            outcomes.append((req["config_id"], name, "missing_input", None))
            continue
        outcomes.append((req["config_id"], name, "installed", published.count()))
    return spark.createDataFrame(outcomes, INSTALL_SCHEMA)


__all__ = [
    "INSTALL_SCHEMA",
    "MissingSourceTable",
    "REPORT_VIEW_SQL",
    "REQUEST_SETTINGS",
    "catalog_name",
    "catalog_part",
    "install_reports",
    "publish_report_view",
]
