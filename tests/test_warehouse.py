"""Tests that warehouse publishing is atomic, whichever step fails."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from tillhouse.files import Location
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources import catalog


def fail_once(patch, target, name, at_call):
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args):
        if next(call_counter) == at_call:
            raise ConnectionError
        return original(*args)

    patch.setattr(target, name, wrapper)


def create_drafts(warehouse, tables, value):
    return [
        warehouse.draft(table, warehouse.spark.sql(f"SELECT {value} AS n"))
        for table in tables
    ]


def test_publish_failure_at_any_step_preserves_previous_tables(
    spark, reopen, monkeypatch
):
    warehouse = reopen()
    warehouse.publish(*create_drafts(warehouse, "ab", 1))
    failure_points = [(catalog, "point_table_at", call) for call in (1, 2, 3)]
    failure_points += [(Location, "create", call) for call in (1, 2, 3, 4)]
    for failure_point in failure_points:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            fail_once(patch, *failure_point)
            warehouse.publish(*create_drafts(warehouse, "acb", 2))
        assert [
            collect_sorted_rows(spark.table(warehouse.name_of(table))) for table in "ab"
        ] == [[(1,)]] * 2
        assert not spark.catalog.tableExists(warehouse.name_of("c"))
        restarted = reopen()
        assert [collect_sorted_rows(restarted.read(table)) for table in "ab"] == [
            [(1,)]
        ] * 2
        assert not restarted.has("c")

    restarted.publish(*create_drafts(restarted, "acb", 3))
    assert [collect_sorted_rows(warehouse.read(table)) for table in "abc"] == [
        [(3,)]
    ] * 3
    assert len(warehouse.superseded()) == 2 + 3 * len(failure_points)


@pytest.mark.parametrize("failing_move", [0, 1, 2])
def test_folder_replacement_is_atomic(warehouse, monkeypatch, failing_move):
    def replace_folder(name, fail_after_write=False):
        with warehouse.replacing_folder("output") as folder:
            Path(folder.removeprefix("file:"), name).touch()
            if fail_after_write:
                raise ConnectionError

    replace_folder("first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_once(patch, Location, "move_to", failing_move)
        replace_folder("second", fail_after_write=not failing_move)
    assert (warehouse.root / "output").names() == ["first"]
    replace_folder("third")
    assert (warehouse.root / "output").names() == ["third"]


def test_varchar_limit_is_enforced_for_external_writers(spark, warehouse):
    for _ in range(2):
        warehouse.publish(
            warehouse.draft("t", spark.sql("SELECT 'ab' AS s"), schema="s varchar(2)")
        )
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {warehouse.name_of('t')} VALUES ('abc')")


def test_crash_recovery_repairs_only_inconsistent_catalog_entries(
    spark, warehouse, monkeypatch
):
    warehouse.publish(*create_drafts(warehouse, "ab", 1))
    (uncommitted,) = create_drafts(warehouse, "a", 2)
    catalog.point_table_at(
        spark, warehouse.name_of("a"), "n int", uncommitted.version.folder.uri
    )

    restarted = Warehouse(spark, warehouse.root.uri, warehouse.namespace)
    fail_once(monkeypatch, catalog, "point_table_at", at_call=2)
    assert [collect_sorted_rows(restarted.read(table)) for table in "ab"] == [
        [(1,)]
    ] * 2
