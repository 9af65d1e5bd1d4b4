"""Daily pipeline: load purchases, flag reviews, then write the daily snapshot."""

import logging
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import side_by_side
from tillhouse.plans.ingest.loads import VALID_TABLE, replace_purchases
from tillhouse.plans.metric.snapshots import MetricTable
from tillhouse.plans.metric.totals import compute_behavior_metric
from tillhouse.plans.reviews.flags import (
    FlagRule,
    mentions_good,
    read_flags,
    reviews_transform,
)
from tillhouse.registry import job
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.exports import resolve_export_source, read_exports

_log = logging.getLogger(__name__)


@job
def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    source: str | None = None,
    warehouse: Warehouse | None = None,
    rule: FlagRule = mentions_good,
    stop_before: str | None = None,
) -> DataFrame:
    """Load purchases, flag reviews and write the daily snapshot, resuming any interrupted run.

    The `purchases` and `reviews` stages run concurrently, followed by `snapshot`. Each completed
    stage writes a success marker under `_runs/<date>` in the warehouse and is skipped on reruns for
    that date. Stages overwrite their own output, so retrying one that failed before writing its
    marker is idempotent. `stop_before` ends the run early, for example to inspect quarantined
    records before the snapshot is taken.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    run_date = run_date or date.today()
    table = MetricTable(warehouse)

    def load_purchases() -> None:
        replace_purchases(
            read_exports(spark, resolve_export_source(data_dir, source)), warehouse
        )

    def transform_reviews() -> None:
        reviews_transform(spark, data_dir, rule=rule, warehouse=warehouse)

    def write_snapshot() -> None:
        metric = compute_behavior_metric(
            warehouse.read(VALID_TABLE), read_flags(warehouse)
        )
        table.replace_day(metric, run_date)

    stages = {
        "purchases": load_purchases,
        "reviews": transform_reviews,
        "snapshot": write_snapshot,
    }
    if stop_before not in (None, *stages):
        raise ValueError(f"No stage {stop_before}; there are {', '.join(stages)}")

    def run_stage_once(name: str) -> None:
        marker = warehouse.root / f"_runs/{run_date}/{name}"
        if marker.exists():
            _log.info("Skipping the %s stage of %s, which has finished", name, run_date)
        else:
            stages[name]()
            marker.create("finished\n")

    selected_stages = list(takewhile(lambda name: name != stop_before, stages))
    side_by_side(
        spark,
        *(
            partial(run_stage_once, name)
            for name in selected_stages
            if name != "snapshot"
        ),
    )
    if "snapshot" in selected_stages:
        run_stage_once("snapshot")
    return table.read()


@job
def daily_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    source: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Test recovery on your storage by stopping the daily run before its snapshot and resuming."""
    options = {
        "run_date": run_date or date.today(),
        "source": source,
        "warehouse": warehouse or Warehouse.temporary(spark),
    }
    daily_run(spark, data_dir, stop_before="snapshot", **options)
    return daily_run(spark, data_dir, **options)
