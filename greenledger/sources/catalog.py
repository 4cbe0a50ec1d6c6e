"""Catalog tables over the export files, and checks that named tables exist.

Publishing the report as a view needs the two exports as catalog tables, so
the view can name them and pick up new files on every read. The tables are
external: the catalog only points at the files, and dropping or moving an
entry never touches the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def quote(part: str) -> str:
    """One identifier part in backticks, doubling any backtick inside it."""
    return "`" + part.replace("`", "``") + "`"


def qualified(*parts: str) -> str:
    return ".".join(quote(p) for p in parts)


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Point ``namespace.name`` at the Parquet files under ``path``; returns the quoted name.

    An existing entry that points elsewhere is moved to ``path``.
    """
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": quote(namespace)})
    full = qualified(namespace, name)
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION :path", args={"path": path})
    else:
        spark.sql(f"ALTER TABLE {full} SET LOCATION :path", args={"path": path})
        spark.sql(f"REFRESH TABLE {full}")
    return full


def register_exports(spark: SparkSession, tables_dir: str, namespace: str = "exports") -> tuple[str, str]:
    """The billing and carbon exports under ``tables_dir`` as catalog tables in ``namespace``."""
    base = tables_dir.rstrip("/")
    billing = register_table(spark, namespace, "billing_export", f"{base}/billing_export.parquet")
    carbon = register_table(spark, namespace, "carbon_export", f"{base}/carbon_export.parquet")
    return billing, carbon


def table_exists(spark: SparkSession, *parts: str) -> bool:
    """Whether the catalog holds a table or view under the given name parts."""
    try:
        spark.table(qualified(*parts)).schema
        return True
    except Exception as err:
        if "TABLE_OR_VIEW_NOT_FOUND" in str(err) or "SCHEMA_NOT_FOUND" in str(err):
            return False
        raise
