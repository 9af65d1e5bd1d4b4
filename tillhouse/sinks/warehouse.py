"""Versioned Parquet tables in one catalog namespace, safe from corruption by failed runs.

An in-place overwrite deletes the existing data first. `replace` instead writes to a new folder,
such as `<root>/<table>/v000002`, then updates the catalog location and writes a publish marker.
The markers are the source of truth, and the catalog is synced to them. Previous versions are
retained for in-flight readers and rollback. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.files import Location, OwnedFolder
from tillhouse.sources import catalog
from tillhouse.sources.tables import (
    PUBLISHED_MARKER,
    TableVersion,
    get_published_version,
    list_versions,
)


class StagedVersion(NamedTuple):
    """A table version that is written but not yet published; `rows` reads the staged data."""

    table: str
    version: TableVersion
    rows: DataFrame


class Warehouse:
    """The catalog namespace and root folder that jobs write their tables to."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "shop"):
        self.spark = spark
        self.root = Location(spark, root)
        self.namespace = namespace
        self._in_catalog: dict[str, str | None] = {}
        catalog.create_namespace(spark, namespace, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, dropped when the scope exits."""
        folder = scratch.create_temp_folder(spark, "warehouse")
        namespace = f"shop_{uuid.uuid4().hex}"

        def drop_namespaces() -> None:
            for database in spark.catalog.listDatabases(f"{namespace}*"):
                spark.sql(
                    f"DROP DATABASE {catalog.quote_qualified_name(database.name)} CASCADE"
                )

        scratch.register_cleanup(drop_namespaces)
        return cls(spark, folder, namespace)

    def child(self, name: str) -> "Warehouse":
        """Return a warehouse in a subfolder, with its own namespace `<namespace>_<name>`."""
        return Warehouse(self.spark, self.folder(name), f"{self.namespace}_{name}")

    def folder(self, name: str) -> str:
        return f"{self.root.uri}/{name}"

    @contextmanager
    def replacing_folder(self, name: str) -> Iterator[str]:
        """Yield a staging folder that replaces the folder `name` if the block succeeds.

        Use this for outputs that other systems read by path. The previous contents are moved to
        `_superseded`. Only folders created by this warehouse's jobs can be replaced.
        """
        target = self.root / name
        ownership_marker = self.root / f"_outputs/{name}"
        run_id = uuid.uuid4().hex
        if not ownership_marker.exists():
            if target.exists():
                raise FileExistsError(f"{target.uri} holds someone else's data")
            ownership_marker.create("")
        staging = OwnedFolder(self.spark, self.folder(f"_drafts/{name}-{run_id}"))
        backup = self.root / f"_superseded/{name}-{run_id}"
        try:
            yield staging.uri
            if target.exists():
                target.move_to(backup)
            staging.move_to(target)
        except BaseException:
            if backup.exists():
                backup.move_to(target)
            staging.remove()
            raise

    def superseded(self) -> list[str]:
        """List the folders of superseded versions and outputs, for a retention policy to delete."""
        superseded_paths = [
            f"_superseded/{name}" for name in (self.root / "_superseded").names()
        ]
        for table in self.root.names():
            if current := get_published_version(self.root, table):
                paths = (f"{table}/{name}" for name in list_versions(self.root / table))
                superseded_paths += [
                    path for path in paths if self.folder(path) < current.folder.uri
                ]
        return [self.folder(path) for path in superseded_paths]

    def name_of(self, table: str) -> str:
        return catalog.quote_qualified_name(self.namespace, table)

    def has(self, table: str) -> bool:
        """Return whether the table exists, syncing the catalog with its published version."""
        version = get_published_version(self.root, table)
        if version is None:
            if table in self._in_catalog:
                catalog.drop_external_table(self.spark, self.name_of(table))
                del self._in_catalog[table]
            return self.spark.catalog.tableExists(self.name_of(table))
        if table not in self._in_catalog:
            self._in_catalog[table] = catalog.get_table_location(
                self.spark, self.name_of(table)
            )
        if self._in_catalog[table] != version.folder.uri:
            self._point(table, version)
        return True

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            raise LookupError(f"No table {table} in {self.root.uri}")
        return self.spark.table(self.name_of(table))

    def create(self, table: str, schema: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table from the `schema` DDL if it does not exist."""
        if not self.has(table):
            self._switch(
                {
                    table: TableVersion(
                        self._next_folder(table), schema, list(partition_by)
                    )
                }
            )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may derive from the same table."""
        self.publish(self.draft(table, df, partition_by))
        return self.spark.table(self.name_of(table))

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        schema: str = "",
    ) -> StagedVersion:
        """Stage the table's next version, which is invisible to readers until published.

        Length limits in `schema` are enforced on later inserts; `df` must already satisfy them.
        """
        folder = self._next_folder(table)
        df.write.mode("append").partitionBy(*partition_by).parquet(folder.uri)
        version = TableVersion(folder, schema or df.schema.toDDL(), list(partition_by))
        return StagedVersion(
            table, version, self.spark.read.schema(df.schema).parquet(folder.uri)
        )

    def publish(self, *staged_versions: StagedVersion) -> None:
        """Publish the staged versions atomically. This is a metadata-only operation."""
        self._switch({staged.table: staged.version for staged in staged_versions})

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df`, matching columns by name. Create the table from `df` if it is missing."""
        if self.has(table):
            insert_sql = (
                f"INSERT INTO {self.name_of(table)} BY NAME SELECT * FROM {{rows}}"
            )
            df.sparkSession.sql(insert_sql, rows=df)
        else:
            self.replace(table, df)

    def replace_dates(
        self, table: str, df: DataFrame, date_column: str, dates: Sequence[date]
    ) -> None:
        """Overwrite only the partitions for `dates` in a date-partitioned table.

        Dynamic partition overwrite replaces the partitions present in `df` once all are written.
        A date that no longer has rows would keep its stale files, so it is truncated afterwards.
        """
        qualified_name = self.name_of(table)
        schema = self.read(table).schema
        partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        stale_dates = {day for day in dates if f"{date_column}={day}" in partitions}
        if stale_dates:
            df = scratch.checkpoint(df)
            stale_dates -= {
                row[date_column] for row in df.select(date_column).distinct().collect()
            }
        writer = df.to(schema).write.partitionBy(date_column)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(get_published_version(self.root, table).folder.uri)
        self.spark.catalog.recoverPartitions(qualified_name)
        empty_query = f"SELECT {', '.join(['NULL'] * (len(schema) - 1))} WHERE false"
        for day in stale_dates:
            self.spark.sql(
                f"INSERT OVERWRITE {qualified_name} PARTITION ({date_column} = '{day}') {empty_query}"
            )

    def _switch(self, versions: dict[str, TableVersion]) -> None:
        """Publish atomically. The commit point is the commit file, or a single table's marker."""
        commit_path = f"_commits/{uuid.uuid4().hex}" if len(versions) > 1 else None
        try:
            for table, version in versions.items():
                self._point(table, version)
            for folder, schema, partition_by in versions.values():
                metadata = {
                    "schema": schema,
                    "partition_by": partition_by,
                    "commit": commit_path,
                }
                (folder / PUBLISHED_MARKER).create(json.dumps(metadata))
            if commit_path:
                (self.root / commit_path).create(json.dumps(list(versions)))
        except BaseException:
            for table in versions:
                self.has(table)
            raise

    def _point(self, table: str, version: TableVersion) -> None:
        folder, schema, partition_by = version
        self._in_catalog[table] = None
        catalog.point_table_at(
            self.spark, self.name_of(table), schema, folder.uri, partition_by
        )
        self._in_catalog[table] = folder.uri

    def _next_folder(self, table: str) -> Location:
        latest_version = max(
            (int(name[1:]) for name in list_versions(self.root / table)), default=0
        )
        return OwnedFolder(
            self.spark, self.folder(f"{table}/v{latest_version + 1:06d}")
        )
