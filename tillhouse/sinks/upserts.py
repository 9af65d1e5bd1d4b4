"""A merge-on-read table for streaming upserts, backed by plain Parquet.

Each micro-batch writes only its changed rows to a new delta folder, followed by a commit file that
lists the table's folders. A catalog view resolves each key to its latest version. Deltas are
compacted into the base folder once they exceed its size, which amortises the cost of rewriting the
table across batches.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.files import Location, OwnedFolder
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.catalog import quote_qualified_name

DELETED_COLUMN = "_deleted"
_MOST_FOLDERS = 16


class UpsertTable:
    """A table with one row per combination of `keys`, compared using null-safe equality.

    A new table is seeded with the `initial` rows, if any. Commit n is the state before batch n.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        schema: StructType,
        keys: Sequence[str],
        initial: DataFrame | None = None,
    ):
        self._spark = warehouse.spark
        self._name = warehouse.name_of(table)
        self._root = warehouse.root / table
        self._schema = schema
        self._keys = keys
        self._written: dict[str, OwnedFolder] = {}
        if commits := self._commits():
            self._define_view(self._folders(commits[-1]))
        else:
            self._commit(0, [] if initial is None else [self._write(initial, 0)])

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the snapshot before a batch, stable across retries; None if nothing is stored."""
        folders = self._folders(batch_id)
        return self._spark.sql(self._current_rows(folders)) if folders else None

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch exactly once. `rows` must contain at most one row per key.

        A row whose `_deleted` column is true is a tombstone that deletes its key.
        """
        number = batch_id + 1
        if self._commit_file(number).exists():
            # A replayed batch must still be executed so that Spark advances the query's state.
            rows.write.format("noop").mode("append").save()
            return
        previous_folders = self._folders(batch_id)
        if not previous_folders and DELETED_COLUMN in rows.columns:
            rows = rows.filter(~F.col(DELETED_COLUMN))
        folders = self._compact([*previous_folders, self._write(rows, number)], number)
        self._commit(number, folders)
        for name in self._written.keys() - {*folders, *previous_folders}:
            self._written.pop(name).remove()

    def upsert_next(self, rows: DataFrame) -> None:
        """Upsert `rows` as the next batch, for use outside a streaming query."""
        self.upsert(rows, self._commits()[-1])

    def _commits(self) -> list[int]:
        return [
            int(name) for name in (self._root / "_commits").names() if name.isdigit()
        ]

    def _compact(self, folders: list[str], number: int) -> list[str]:
        base, *deltas = folders
        if (
            sum((self._root / name).size() for name in deltas)
            > (self._root / base).size()
        ):
            return [self._write(self._spark.sql(self._current_rows(folders)), number)]
        if len(folders) > _MOST_FOLDERS:
            return [
                base,
                self._write(self._spark.sql(self._last_changes(deltas)), number),
            ]
        return folders

    def _write(self, rows: DataFrame, number: int) -> str:
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        folder = self._written[name] = OwnedFolder(
            self._spark, f"{self._root.uri}/{name}"
        )
        deleted = (
            F.col(DELETED_COLUMN)
            if DELETED_COLUMN in rows.columns
            else F.lit(False).alias(DELETED_COLUMN)
        )
        commit = F.lit(number).cast("bigint").alias("_commit")
        rows.select(*self._schema.names, deleted, commit).write.mode("append").parquet(
            folder.uri
        )
        return name

    def _files(self, folders: Sequence[str]) -> str:
        return "parquet." + quote_qualified_name(
            f"{self._root.uri}/{{{','.join(folders)}}}"
        )

    def _last_changes(self, folders: Sequence[str]) -> str:
        return f"""
            SELECT last_change.* FROM (
                SELECT max_by(struct(*), _commit) AS last_change
                FROM {self._files(folders)} GROUP BY {", ".join(self._keys)})
        """

    def _current_rows(self, folders: Sequence[str]) -> str:
        select_clause = f"SELECT {', '.join(self._schema.names)}"
        if not folders:
            return f"{select_clause} FROM inline(CAST(array() AS array<{self._schema.simpleString()}>))"
        base, *deltas = folders
        if not deltas:
            return f"{select_clause} FROM {self._files([base])}"
        join_condition = " AND ".join(
            f"base.{key} <=> changed.{key}" for key in self._keys
        )
        return f"""
            WITH changed AS ({self._last_changes(deltas)})
            {select_clause} FROM {self._files([base])} AS base ANTI JOIN changed ON {join_condition}
            UNION ALL
            {select_clause} FROM changed WHERE NOT {DELETED_COLUMN}
        """

    def _commit_file(self, number: int) -> Location:
        return self._root / f"_commits/{number:012d}"

    def _folders(self, number: int) -> list[str]:
        return json.loads(self._commit_file(number).read_text())

    def _commit(self, number: int, folders: list[str]) -> None:
        self._commit_file(number).create(json.dumps(folders))
        self._define_view(folders)

    def _define_view(self, folders: list[str]) -> None:
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._name} AS {self._current_rows(folders)}"
        )
