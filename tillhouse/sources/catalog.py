"""Manage namespaces and external tables in Spark's catalog without copying or deleting files."""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.files import Location, resolve_arrow_path


class SchemaMismatchError(ValueError):
    """A declared column is missing from the data or has a different type."""


def quote_qualified_name(*parts: str) -> str:
    """Return a dot-separated SQL identifier with each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def require_columns(actual_schema: StructType, expected_ddl: str, source: str) -> None:
    """Raise unless `actual_schema` has every column in `expected_ddl` with a matching type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    for field in StructType.fromDDL(expected_ddl):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower(), "absent")
        if actual != expected:
            raise SchemaMismatchError(
                f"{source}: {field.name} must be {expected} but is {actual}"
            )


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create the namespace if it is missing. Raise if it exists at a different location."""
    name = quote_qualified_name(namespace)
    location = Location(spark, folder).uri
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
        )
    elif (
        existing_location := unquote(
            spark.catalog.getDatabase(name).locationUri
        ).rstrip("/")
    ) != location:
        raise ValueError(
            f"The namespace {namespace} belongs to {existing_location}, not to {location}"
        )


def _external_table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the external table exists. Raise if it is managed, as Spark owns its files."""
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} is not an external table and is left alone")
    return exists


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return an external table's location, or None if it is not in the catalog."""
    if not _external_table_exists(spark, table):
        return None
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    return Location(spark, json.loads(details)["location"]).uri


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop the table from the catalog if it exists, keeping its data files."""
    if _external_table_exists(spark, table):
        spark.sql(f"DROP TABLE {table}")


def define_external_table(
    spark: SparkSession,
    table: str,
    schema: str,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace an external table over the Parquet files at `path`."""
    drop_external_table(spark, table)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause} "
        f"LOCATION {quote_sql_string(Location(spark, path).uri)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)


def point_table_at(
    spark: SparkSession,
    table: str,
    schema: str,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Set the table's location in place if it is unpartitioned and unchanged, else recreate it."""
    expected_types = _get_declared_types(StructType.fromDDL(schema))
    can_alter_in_place = (
        not partition_by
        and _external_table_exists(spark, table)
        and _get_declared_types(spark.table(table).schema) == expected_types
    )
    if can_alter_in_place:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_sql_string(path)}")
    else:
        define_external_table(spark, table, schema, path, partition_by)


def _get_declared_types(schema: StructType) -> list[tuple[str, str]]:
    """Return (name, type) pairs. Spark reads CHAR/VARCHAR as string, with the type in metadata."""
    return [
        (
            field.name,
            field.metadata.get(
                "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
            ),
        )
        for field in schema
    ]


def register_files(
    spark: SparkSession, table: str, schema: str, path: str
) -> DataFrame:
    """Validate externally written files against `schema`, then read them as an external table.

    Every file is validated, because a column missing from one would silently be read as null.
    """
    for file in _select_one_file_per_schema(
        spark, spark.read.schema(schema).parquet(path).inputFiles()
    ):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
        require_columns(spark.read.parquet(escaped_path).schema, schema, file)
    define_external_table(spark, table, schema, path)
    return spark.table(table)


def _select_one_file_per_schema(
    spark: SparkSession, file_urls: Sequence[str]
) -> list[str]:
    """Return one Parquet file per distinct schema. Footers are read on the executors."""
    files = [unquote(url) for url in file_urls]
    if len(files) < 2:
        return files
    files_df = spark.createDataFrame(pa.table({"file": files}))
    files_by_schema = files_df.groupBy(
        F.arrow_udf(_read_file_schemas, "string")("file")
    )
    return sorted(
        row.example
        for row in files_by_schema.agg(F.min("file").alias("example")).collect()
    )


def _read_file_schemas(files: pa.Array) -> pa.Array:
    """Return each file's schema, or its path if PyArrow fails, so Spark checks it individually."""

    def read_schema(file: str) -> str:
        try:
            filesystem, path = resolve_arrow_path(file)
            return str(pq.read_schema(path, filesystem=filesystem).remove_metadata())
        except (OSError, pa.ArrowException):
            return file

    return pa.array(map(read_schema, files.to_pylist()), pa.string())
