"""JDBC access to a relational database, registered as a Spark catalog."""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.session import is_single_process
from tillhouse.sources.catalog import quote_qualified_name
from tillhouse.sources.dialects import dialect_of

SETTINGS_PREFIX = "spark.tillhouse.database."
_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class ColumnMetadata(NamedTuple):
    """JDBC column metadata. `number_type` is the Spark type of an exact numeric column."""

    name: str
    limit: int | None
    number_type: str | None
    required: bool
    is_self_assigned: bool


class Database:
    """A JDBC database whose tables are addressed by case-sensitive `schema.table` names.

    The constructor registers the database as the catalog `name`. This only sets session
    options, so it is idempotent and never connects to the database. `options` are Spark JDBC
    options, such as `user` and `password`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        name: str | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.dialect = dialect_of(url)
        self.name = name or f"db_{hashlib.sha256(url.encode()).hexdigest()[:12]}"
        self.connections = connections
        self.options = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        self.options.update(options or {})

        catalog_key = f"spark.sql.catalog.{self.name}"
        if spark.conf.get(f"{catalog_key}.url", url) != url:
            raise ValueError(
                f"The catalog {self.name} already stands for another database"
            )
        spark.conf.set(catalog_key, _CATALOG_CLASS)
        for option, value in self.options.items():
            spark.conf.set(f"{catalog_key}.{option}", value)

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Return the database at `url` or `spark.tillhouse.database.url`, else a new embedded one.

        Other settings with that prefix, except `connections`, are passed as JDBC options.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        connections = int(options.pop("connections", 8))
        return cls(
            spark,
            url or configured_url or _create_embedded_database_url(spark),
            options,
            None,
            connections,
        )

    def catalog_name(self, table: str) -> str:
        """Return the table's fully qualified name in Spark SQL."""
        return quote_qualified_name(self.name, *table.split("."))

    def quoted(self, name: str) -> str:
        """Quote a table or column name for the database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ".".join(dialect.quoteIdentifier(part) for part in name.split("."))

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(table))

    def has_namespace(self, namespace: str) -> bool:
        return self.spark.catalog.databaseExists(self.catalog_name(namespace))

    def has_function(self, name: str) -> bool:
        with self._transaction() as connection:
            return connection.getMetaData().getFunctions(None, None, name).next()

    def columns(self, table: str) -> dict[str, ColumnMetadata]:
        """Return the table's column metadata, keyed by lowercase column name."""
        with self._transaction() as connection:
            query = f"SELECT * FROM {self.quoted(table)} WHERE 1 = 0"
            metadata = connection.createStatement().executeQuery(query).getMetaData()
            columns = [
                _describe_column(metadata, index + 1)
                for index in range(metadata.getColumnCount())
            ]
        return {column.name.lower(): column for column in columns}

    def spelled(self, table: str, *columns: str) -> list[str]:
        """Resolve lowercase column names to quoted identifiers in the table's own casing."""
        table_columns = self.columns(table)
        return [self.quoted(table_columns[column].name) for column in columns]

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """Read a table lazily over parallel connections, range-partitioned on an integer column.

        The partition column is `key`, else the auto-increment column, else the first integer one.
        Column names are lowercased. Column pruning and numeric filters are pushed down. Strings
        are compared in Spark, since a database may ignore case or trailing spaces:
        `repeat(text, 1)` is a no-op that blocks pushdown because it has no JDBC translation.
        """
        table_columns = self.columns(table)
        reader = self.spark.read
        integer_columns = [
            column
            for column in table_columns.values()
            if column.number_type in ("int", "bigint")
        ]
        partition_column = (
            table_columns[key]
            if key
            else max(integer_columns, key=lambda c: c.is_self_assigned, default=None)
        )
        if partition_column:
            low, high = self._bounds(table, self.quoted(partition_column.name))
            partition_options = {
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": self.connections,
            }
            reader = reader.options(
                partitionColumn=partition_column.name, **partition_options
            )
        df = reader.table(self.catalog_name(table))
        return df.select(
            [
                (F.repeat(df[name], 1) if dtype == "string" else df[name]).alias(
                    name.lower()
                )
                for name, dtype in df.dtypes
            ]
        )

    def query_in_ranges(
        self, table: str, key: str, build_query: Callable[[str], str]
    ) -> DataFrame:
        """Union the results of `build_query(predicate)` over one integer key range per connection.

        The predicates match every row exactly once, including null keys and concurrent inserts.
        """
        (column,) = self.spelled(table, key)
        low, high = self._bounds(table, column)
        boundaries = sorted(
            {
                low + (high - low) * n // self.connections
                for n in range(self.connections)
            }
        )
        predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        predicates.append(
            f"({column} >= {boundaries[-1]} OR {column} < {low} OR {column} IS NULL)"
        )
        options = {**self.options, "pushDownPredicate": "false"}
        partition_dfs = (
            self.spark.read.format("jdbc").load(query=build_query(predicate), **options)
            for predicate in predicates
        )
        return reduce(DataFrame.union, partition_dfs)

    def fetch(self, query: str) -> list[tuple]:
        """Run a query and fetch all rows to the driver. Use only for small results."""
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getObject, column_indexes)))
        return rows

    def execute(self, *statements: str) -> None:
        """Execute statements directly on the database in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _bounds(self, table: str, column: str) -> tuple[int, int]:
        ((low, high),) = self.fetch(
            f"SELECT MIN({column}), MAX({column}) FROM {self.quoted(table)}"
        )
        return low or 0, high or 0

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _describe_column(metadata, index: int) -> ColumnMetadata:
    """Describe a column from JDBC result set metadata. Type codes are from `java.sql.Types`."""
    type_code = metadata.getColumnType(index)
    precision = metadata.getPrecision(index)
    decimal_type = (
        f"decimal({precision},{metadata.getScale(index)})"
        if 0 < precision <= 38
        else None
    )
    return ColumnMetadata(
        name=metadata.getColumnName(index),
        limit=precision if type_code in (1, 12) and precision > 0 else None,
        number_type={
            -5: "bigint",
            2: decimal_type,
            3: decimal_type,
            4: "int",
            5: "smallint",
        }.get(type_code),
        required=metadata.isNullable(index) == 0,
        is_self_assigned=metadata.isAutoIncrement(index),
    )


def _create_embedded_database_url(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database. Spark bundles Derby; it needs no server."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url: a cluster's executors cannot see an embedded database"
        )
    folder = urlparse(scratch.create_temp_folder(spark, "database")).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return f"jdbc:derby:{folder}/shop;create=true"
