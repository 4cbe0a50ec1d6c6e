"""Readers for the billing and carbon exports.

Each reader declares the nested fields it needs and hands that schema to the
Parquet scan, so only those leaves are read from storage, extra upstream fields
are ignored, and NULL structs and arrays arrive unchanged. Before reading, the
schema of every file (from its footer) is checked against the declared one: a
field that any file lacks or holds under another type fails the read with its
dotted path, instead of surfacing later as silent NULLs. Footers are compared in
one job, however many files there are. Columns that the folder names carry, as in
``usage_month=2024-01-01``, count as present.
"""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.schemas import (
    BILLING_EXPORT_SCHEMA,
    BILLING_REPORT_SCHEMA,
    CARBON_EXPORT_SCHEMA,
    CARBON_REPORT_SCHEMA,
)


# Where Spark keeps a table's schema in the footers it writes.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
FOOTERS_PER_TASK = 100


class SchemaMismatch(ValueError):
    """An input lacks a required field or holds it under another type."""


def leaf_paths(schema: T.DataType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted leaf paths of a schema; array elements are named by the array's path."""
    out: list[tuple[str, T.DataType]] = []
    if isinstance(schema, T.ArrayType):
        return leaf_paths(schema.elementType, prefix)
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            out.extend(leaf_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
        return out
    return [(prefix, schema)]


def find_leaf(schema: T.DataType, path: str) -> T.DataType | None:
    """The type at a dotted path, looking through arrays; None if the path is absent."""
    node: T.DataType = schema
    for part in path.split("."):
        while isinstance(node, T.ArrayType):
            node = node.elementType
        if not isinstance(node, T.StructType) or part not in node.fieldNames():
            return None
        node = node[part].dataType
    while isinstance(node, T.ArrayType):
        node = node.elementType
    return node


def schema_problems(actual: T.StructType, required: T.StructType) -> list[tuple[str, str, str | None]]:
    """(path, expected type, found type or None) for each required leaf that does not match."""
    problems = []
    for path, expected in leaf_paths(required):
        found = find_leaf(actual, path)
        if found is None or found != expected:
            problems.append((path, expected.simpleString(), None if found is None else found.simpleString()))
    return problems


def check_schema(actual: T.StructType, required: T.StructType, table: str) -> None:
    problems = schema_problems(actual, required)
    if problems:
        detail = "; ".join(
            f"{p} missing" if found is None else f"{p} is {found}, expected {exp}" for p, exp, found in problems
        )
        raise SchemaMismatch(f"{table}: {detail}")


def _one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Files that between them have every schema found in ``files``.

    One job reads all footers. On a store that only Spark can open, every file
    stands for itself.
    """

    # Both functions are nested so that they travel to executors that don't have this package.
    def opened(uri):
        store, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        return store.open_input_file(path)

    def footers(batches):
        for batch in batches:
            rows = []
            for uri in batch.column(0).to_pylist():
                with opened(uri) as file:
                    footer = pq.read_metadata(file)
                # The first line of the text names the object in memory.
                columns = str(footer.schema).partition("\n")[2].encode()
                rows.append((hashlib.sha256(columns + (footer.metadata or {}).get(SPARK_SCHEMA, b"")).hexdigest(), uri))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["footer", "file"])

    if len(files) < 2:
        return files
    try:
        opened(files[0]).close()
    except (OSError, pa.ArrowException):
        return files
    table = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FOOTERS_PER_TASK))
    return [r["file"] for r in table.mapInArrow(footers, "footer string, file string").groupBy("footer").agg(F.min("file").alias("file")).collect()]


def file_schemas(spark: SparkSession, path: str, required: T.StructType, threads: int = 16) -> list[T.StructType]:
    """The different schemas of the Parquet files at ``path``, partition columns included.

    Values in folder names are read as the type that ``required`` gives them.
    """
    table = spark.read.parquet(path)
    files = _one_file_per_schema(spark, table.inputFiles())
    if not files:
        return [table.schema]

    def schema(file: str) -> T.StructType:
        # inputFiles() gives addresses; a path has no escapes.
        found = table.schema if len(files) == 1 else spark.read.parquet(unquote(file)).schema
        for name in [part.partition("=")[0] for part in unquote(file).split("/")[:-1] if "=" in part]:
            if name in table.schema.names:
                column = required[name] if name in required.names else table.schema[name]
                found = T.StructType([*[f for f in found if f.name != name], column])
        return found

    with ThreadPoolExecutor(threads) as pool:
        return list({found.json(): found for found in pool.map(schema, files)}.values())


def read_declared(spark: SparkSession, path: str, required: T.StructType, table: str) -> DataFrame:
    """Read Parquet at ``path`` by a declared schema after checking that every file carries it."""
    for schema in file_schemas(spark, path, required):
        check_schema(schema, required, table)
    # Spark puts partition columns last; the declared order holds.
    return spark.read.schema(required).parquet(path).select(required.names)


def read_billing(spark: SparkSession, path: str) -> DataFrame:
    """Billing lines with the fields the report needs."""
    return read_declared(spark, path, BILLING_REPORT_SCHEMA, "billing_export")


def read_billing_export(spark: SparkSession, path: str) -> DataFrame:
    """Billing lines with every field of the export."""
    return read_declared(spark, path, BILLING_EXPORT_SCHEMA, "billing_export")


def read_carbon(spark: SparkSession, path: str) -> DataFrame:
    """Carbon rows with the fields the report needs."""
    return read_declared(spark, path, CARBON_REPORT_SCHEMA, "carbon_export")


def read_carbon_export(spark: SparkSession, path: str) -> DataFrame:
    """Carbon rows with every field of the export."""
    return read_declared(spark, path, CARBON_EXPORT_SCHEMA, "carbon_export")
