"""Run a user-supplied review transform script maintained outside this library.

The script is plain PySpark and defines `transform(reviews: DataFrame) -> DataFrame`; see
`example_script.py`. It runs with the job's privileges, so only use scripts from trusted sources.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.files import Location
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.plans.reviews.flags import write_flags
from tillhouse.registry import job
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.catalog import require_columns
from tillhouse.sources.tables import read_table

_EXAMPLE_SCRIPT = "example_script.py"


def load_transform(
    spark: SparkSession, script: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Load the `transform` function from a script path or URI, defaulting to the example script."""
    if script:
        code = Location(spark, script).read_text()
    else:
        code = (
            resources.files(__package__)
            .joinpath(_EXAMPLE_SCRIPT)
            .read_text(encoding="utf-8")
        )
    namespace = {"__name__": "review_script"}
    exec(compile(code, script or _EXAMPLE_SCRIPT, "exec"), namespace)
    if not callable(namespace.get("transform")):
        raise ValueError(f"{script} must define transform(reviews)")
    return namespace["transform"]


@contextmanager
def _job_timeout(spark: SparkSession, limit: timedelta | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise TimeoutError if it runs longer than `limit`."""
    if limit is None:
        yield
        return
    sc = spark.sparkContext
    tag = f"review-script-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = limit.total_seconds()
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)
            wait_seconds = 1

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)
        if timed_out.is_set():
            raise TimeoutError(f"The review script ran for more than {limit}")


@job
def reviews_script_job(
    spark: SparkSession,
    data_dir: str,
    *,
    script: str | None = None,
    time_limit: timedelta | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a custom transform script on the raw reviews and store its output as the flags.

    The script is not retried. The stored flags are replaced only if it finishes within
    `time_limit` and returns a string `cid` and a `positive_review` of 0, 1 or null.
    """
    transform = load_transform(spark, script)
    with _job_timeout(spark, time_limit):
        flags = transform(
            ensure_min_parallelism(read_table(spark, data_dir, "reviews_raw"))
        )
        require_columns(
            flags.schema, INPUT_SCHEMAS["positive_reviews"], "The script's result"
        )
        flags = scratch.checkpoint(flags.select("cid", "positive_review"))
    if not flags.filter("positive_review NOT BETWEEN 0 AND 1").isEmpty():
        raise ValueError("The script gave flags other than 0, 1 and null")
    return write_flags(flags, warehouse or Warehouse.temporary(spark))
