"""Readers for the repository tables and for entry files in other formats."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from entryflow.functions.columns import JSON_TIMESTAMP_FORMAT
from entryflow.schema import ENTRY_INDEX_DDL, TABLE_DDL, compact_ddl


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one repository table; known tables use their declared schema."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(compact_ddl(TABLE_DDL[name]))
    return reader.parquet(table_path(tables_dir, name))


def scan_entries(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: str | None = ENTRY_INDEX_DDL,
) -> DataFrame:
    """Read the nested entry corpus with a declared schema.

    ``fmt`` is ``parquet``, ``json`` (JSON lines) or ``table`` (``path`` is
    then a catalog table name, read as declared there). Every stored row is
    returned: older versions and copies are kept, nesting and nulls unchanged.
    Declaring the schema avoids an inference pass and keeps JSON and Parquet
    reads of the same rows identical.
    """
    if fmt == "table":
        return spark.table(path)
    paths = [path] if isinstance(path, str) else list(path)
    if not paths:
        raise ValueError("scan_entries needs at least one path")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(compact_ddl(schema))
    if fmt == "parquet":
        return reader.parquet(*paths)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(paths)
    raise ValueError(f"unsupported entry format {fmt!r}")


def write_entries_json(entries: DataFrame, path: str) -> str:
    """Write entries as JSON lines that ``scan_entries(fmt="json")`` reads back unchanged."""
    entries.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP_FORMAT).option(
        "ignoreNullFields", "false"
    ).json(path)
    return path
