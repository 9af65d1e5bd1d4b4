"""Read input tables, each stored as a Parquet file or folder at `<data_dir>/<name>.parquet`.

A warehouse root can also be used as `data_dir`, so jobs can read the output of other jobs.
"""

import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Location
from tillhouse.schemas import INPUT_SCHEMAS

PUBLISHED_MARKER = "_PUBLISHED"


class TableVersion(NamedTuple):
    """The folder, DDL schema and partition columns of one version of a warehouse table."""

    folder: Location
    schema: str
    partition_by: list[str]


def list_versions(table_location: Location) -> list[str]:
    """List a warehouse table's version folder names, oldest first, including unpublished ones."""
    return [name for name in table_location.names() if re.fullmatch(r"v\d+", name)]


def get_published_version(root: Location, table: str) -> TableVersion | None:
    """Return the latest published version of a warehouse table, or None if there is none.

    The markers of tables published together reference a shared commit file and take effect only
    once it exists.
    """
    for name in reversed(list_versions(root / table)):
        folder = root / f"{table}/{name}"
        if (marker := folder / PUBLISHED_MARKER).exists():
            metadata = json.loads(marker.read_text())
            commit_path = metadata.pop("commit", None)
            if commit_path is None or (root / commit_path).exists():
                return TableVersion(folder, **metadata)
    return None


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    unversioned_location = Location(spark, f"{data_dir}/{name}.parquet")
    version = (
        None
        if unversioned_location.exists()
        else get_published_version(Location(spark, data_dir), name)
    )
    return version.folder.uri if version else unversioned_location.uri


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added Parquet files."""
    table_location = Location(spark, resolve_table_path(spark, data_dir, name))
    if not table_location.exists():
        raise FileNotFoundError(f"No table at {table_location.uri}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **build_stream_options(files_per_batch)
    )
    # A file stream source requires a folder or glob, so pass a single-file table as a glob.
    glob_pattern = table_location.uri.removesuffix(".parquet") + "[.]parquet"
    return reader.parquet(
        glob_pattern if table_location.is_file() else table_location.uri
    )


def build_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Build file stream options. By default Spark would skip files a week older than the newest."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return {"maxFileAge": "36500d", **rate_limit_options}
