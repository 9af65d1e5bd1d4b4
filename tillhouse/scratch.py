"""Materialise intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import OwnedFolder
from tillhouse.session import is_single_process

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared root and return its URI."""
    folder = OwnedFolder(spark, f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    register_cleanup(folder.remove)
    return folder.uri


@contextmanager
def scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def register_cleanup(cleanup: Callable[[], None]) -> None:
    """Register `cleanup` to run when the current `scope` exits.

    This is a no-op outside a scope, since a lazily evaluated result may still need the data.
    """
    if (exit_stack := _scope.get()) is not None:
        exit_stack.callback(cleanup)


def use_scoped_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to a new folder that is deleted when the current scope exits."""
    spark.sparkContext.setCheckpointDir(create_temp_folder(spark, "checkpoints"))
    register_cleanup(lambda: spark.sparkContext.setCheckpointDir(None))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Intended for narrow results that are reread in full."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise `df` to temporary Parquet files and read it back.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size
    statistics, which matters for wide rows and in loops.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
