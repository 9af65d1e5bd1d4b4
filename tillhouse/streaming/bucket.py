"""Exactly-once ingestion of purchase files as they arrive in a bucket."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import scratch
from tillhouse.concurrency import side_by_side
from tillhouse.files import Location
from tillhouse.functions.text import matches_wildcard
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.ingest import records as parsing
from tillhouse.plans.ingest.arrivals import POLL_INTERVAL, WAIT_TIMEOUT, WATCHED_KEYS
from tillhouse.registry import job
from tillhouse.schemas import LINE_SCHEMA
from tillhouse.sinks.upserts import DELETED_COLUMN, UpsertTable
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.exports import require_readable
from tillhouse.sources.lines import assemble_records, read_lines
from tillhouse.sources.tables import build_stream_options
from tillhouse.streaming.runner import Stream

LINES_TABLE = "arrived_purchases"
FILES_TABLE = "arrived_files"
QUARANTINE_TABLE = "arrived_purchases_quarantine"
_RECORD_KEY = ["object_key", "record_no"]


class ArrivalLoader:
    """Writes each micro-batch of records to its own partition, which is overwritten on replay.

    A source table may split a file across batches, so header validation results are persisted.
    Records that arrive before their header are released from quarantine once it arrives.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        warehouse.create(
            LINES_TABLE, f"object_key string, {LINE_SCHEMA}, batch bigint", ["batch"]
        )
        warehouse.create(
            FILES_TABLE, "object_key string, header_ok boolean, batch bigint", ["batch"]
        )
        schema = StructType.fromDDL(parsing.QUARANTINE_SCHEMA)
        self._quarantine = UpsertTable(warehouse, QUARANTINE_TABLE, schema, _RECORD_KEY)

    def load(self, records_df: DataFrame, batch_id: int) -> None:
        self._store(FILES_TABLE, parsing.validate_headers(records_df), batch_id)
        headers_df = self._warehouse.read(FILES_TABLE)
        released_df = None
        if (quarantined_df := self._quarantine.before(batch_id)) is not None:
            batch_files_df = headers_df.filter(F.col("batch") == batch_id)
            header_rejects_df = quarantined_df.filter("reason = 'header'").select(
                *records_df.columns
            )
            valid_files_df = batch_files_df.filter("header_ok")
            released_df = scratch.stage(
                join_dimension(
                    header_rejects_df, valid_files_df, ["object_key"], "semi"
                )
            )
            records_df = records_df.union(released_df)
            headers_df = headers_df.join(batch_files_df, "object_key", "semi")

        file_status_df = headers_df.groupBy("object_key").agg(
            F.max("header_ok").alias("header_ok")
        )
        parsed_df = scratch.stage(
            parsing.parse_records(
                parsing.with_header_status(records_df, file_status_df)
            )
        )
        valid_df, rejected_df = parsing.conforming(parsed_df).drop(
            "record_no"
        ), parsing.rejected(parsed_df)
        if released_df is not None:
            changes_df = rejected_df.join(
                released_df.select(*_RECORD_KEY), _RECORD_KEY, "full"
            )
            rejected_df = changes_df.withColumn(
                DELETED_COLUMN, F.col("reason").isNull()
            )
        side_by_side(
            records_df.sparkSession,
            lambda: self._store(LINES_TABLE, valid_df, batch_id),
            lambda: self._quarantine.upsert(rejected_df, batch_id),
        )

    def deliveries(self) -> int:
        """Return the number of whole or partial files received across all runs."""
        return self._warehouse.read(FILES_TABLE).count()

    def lines(self) -> DataFrame:
        return self._warehouse.read(LINES_TABLE).drop("batch")

    def _store(self, table: str, df: DataFrame, batch_id: int) -> None:
        table_name = self._warehouse.name_of(table)
        insert_sql = f"INSERT OVERWRITE {table_name} PARTITION (batch = {batch_id}) SELECT * FROM {{rows}}"
        df.sparkSession.sql(insert_sql, rows=df)
        self._warehouse.spark.catalog.refreshTable(table_name)


@job
def watch_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str | None = None,
    pattern: str = WATCHED_KEYS,
    check_every: timedelta = POLL_INTERVAL,
    wait_limit: timedelta = WAIT_TIMEOUT,
    keep_watching: bool = False,
    wait_for_new: bool = False,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Poll for files whose key matches `pattern`, load each once, and return all loaded lines.

    Reads the CSV files in `bucket`, or the table of exported records if no bucket is given.
    Returns as soon as a matching file is loaded, or at `wait_limit` if `keep_watching` is set.
    Raises `TimeoutError` if none has arrived by then. A restart skips files already loaded.
    Daily runs need `wait_for_new`, so that files from previous runs do not end the wait.
    """
    stream = Stream(spark, LINES_TABLE, warehouse, files_per_batch)
    matches_pattern = matches_wildcard(F.col("object_key"), pattern)
    if bucket:
        reader = spark.readStream.options(**build_stream_options(files_per_batch))
        source_df = read_lines(reader, Location(spark, bucket))
    else:
        source_df = stream.follow(data_dir, "purchase_csv")
    loader = ArrivalLoader(stream.warehouse)
    baseline_count = loader.deliveries() if wait_for_new else 0

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.load(assemble_records(batch_df) if bucket else batch_df, batch_id)

    deadline = time.monotonic() + wait_limit.total_seconds()
    while True:
        if bucket:
            require_readable(spark, Location(spark, bucket), matches_pattern)
        stream.run(source_df.filter(matches_pattern), write_batch)
        remaining_seconds = deadline - time.monotonic()
        if loader.deliveries() > baseline_count and (
            remaining_seconds <= 0 or not keep_watching
        ):
            return loader.lines()
        if remaining_seconds <= 0:
            raise TimeoutError(
                f"No file matching {pattern} arrived within {wait_limit}"
            )
        time.sleep(min(check_every.total_seconds(), remaining_seconds))


@job
def file_arrival_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the matching files currently available by running `watch_bucket` with a zero timeout."""
    return watch_bucket(
        spark, data_dir, bucket=bucket, wait_limit=timedelta(0), warehouse=warehouse
    )
