import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import LARGE_DATA_CONF, add_rows
from tillhouse.session import build_session
from tillhouse.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with DST to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture
def data(tmp_path) -> Callable[..., str]:
    """Append rows to this test's input tables (one new file each) and return their directory."""
    return lambda **tables: add_rows(tmp_path / "data", **tables)


@pytest.fixture
def reopen(spark, tmp_path) -> Callable[[], Warehouse]:
    """Open this test's warehouse directory under a new namespace to simulate a process restart."""
    return lambda: Warehouse(
        spark, str(tmp_path / "the warehouse"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def warehouse(reopen) -> Warehouse:
    return reopen()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"))
