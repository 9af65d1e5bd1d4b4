"""Read and write indexed WARC archives.

An archive is a folder with `.warc.gz` files in `records/` and a Parquet `index/` that stores the
file, offset, length, URL and digest of every record. Readers filter the index and fetch only the
byte ranges of the selected records, in order, with nearby ranges coalesced into one request.

Files are accessed through PyArrow, so the folder can be on shared storage, HDFS, S3 or GCS.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse import scratch
from tillhouse.files import Location, resolve_arrow_path
from tillhouse.llm import warc_format
from tillhouse.llm.texts import sanitize_text
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.partitions import get_shuffle_partitions

_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, *_PAGE_FIELDS, ("payload_digest", pa.string())]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        *((name, pa.string()) for name in ("date", "record_id", "refers_to")),
    ]
).append(pa.field("payload", pa.binary()))

# Selected records within a file region of this size are read by the same task.
_REGION_BYTES = 32 << 20
# Cap the records per file, since their index entries are buffered in memory until the file is renamed.
_MAX_RECORDS_PER_FILE = 100_000
_WRITE_BATCH_ROWS = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records. Duplicate rows and rows with a null id are written like any
    other. A null URL is written as `about:blank`.

    A file is renamed to its content digest only once it is complete, and the index references only
    files from successful tasks, so failed or retried tasks cannot corrupt the archive.
    """
    spark = pages.sparkSession
    records_uri = Location(pages.sparkSession, f"{folder}/records").uri
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumns({"payload_digest": F.sha1("payload"), "size": F.length("payload")})
    originals = (
        payloads.where(F.col("size") >= min_revisit_bytes)
        .groupBy("payload_digest", "size")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder=records_uri, date=date, file_bytes=file_bytes
    )
    (
        join_dimension(payloads, originals, ["payload_digest", "size"], "left")
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: `file`, `offset`, `length`, `page_id`, `url`, `record_type`, `payload_digest`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame,
    folder: str,
    *,
    max_gap: int = 64 << 10,
    max_request: int = 4 << 20,
) -> DataFrame:
    """Fetch one record per row of a full or filtered index.

    Returns `page_id`, `url`, `record_type`, `date`, `record_id`, `refers_to` (the referenced record id)
    and `payload`, which is null for revisits. Rows with a null file, offset or length are skipped.
    A corrupt record raises an error that includes its file and offset.
    """
    records_uri = Location(index_df.sparkSession, f"{folder}/records").uri
    read_partition = partial(
        _read_ranges, folder=records_uri, max_gap=max_gap, max_request=max_request
    )
    # Set the partition count explicitly, or Spark would coalesce this small table into a few tasks.
    num_partitions = get_shuffle_partitions(index_df.sparkSession)
    return (
        index_df.select("file", "offset", "length")
        .dropna()
        .repartition(num_partitions, "file", F.floor(F.col("offset") / _REGION_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(records: DataFrame, content: Column) -> DataFrame:
    """Replace `payload` with the `content` derived from it, filling revisits from their response record.

    Also adds that response's page id as `original_id`. Both columns are null for a revisit whose
    response is not in `records`.
    """
    is_revisit = F.col("record_type") == "revisit"
    staged = scratch.stage(
        records.withColumn("content", content).drop("payload", "original_id")
    )
    responses = staged.where(~is_revisit)
    revisits = staged.where(is_revisit).drop("content")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.first("content").alias("content"), F.first("page_id").alias("original_id")
    )
    resolved = join_dimension(revisits, originals, ["refers_to"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_request: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted [start, end) ranges into requests with at most `max_gap` bytes between ranges."""
    request: list[tuple[int, int]] = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > max_gap or end - request[0][0] > max_request
        ):
            yield request
            request = []
        request.append((start, end))
    if request:
        yield request


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page["page_id"]} {digest} {page["url"]}').urn}>"


def _build_page_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Build a page's compressed WARC record and its index entry."""
    original = page["original"]
    digest = page["payload_digest"]
    record_type = "revisit" if original else "response"
    url = warc_format.escape_uri(page["url"])
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = warc_format.escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    block = warc_format.build_http_response(
        b"" if original else page["payload"], page["size"]
    )
    entry = {
        "page_id": page["page_id"],
        "url": url,
        "record_type": record_type,
        "payload_digest": digest,
    }
    return warc_format.write_record(fields, block), entry


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_path(folder)
    records = (
        _build_page_record(page, date)
        for batch in batches
        for start in range(0, len(batch), _WRITE_BATCH_ROWS)
        for page in batch.slice(start, _WRITE_BATCH_ROWS).to_pylist()
    )
    for first_record in records:
        fs.create_dir(path)
        temp_path = f"{path}/{uuid.uuid4().hex}.warc.gz.open"
        hasher = hashlib.sha256()
        entries, offset = [], 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for member, entry in chain([first_record], records):
                stream.write(member)
                hasher.update(member)
                entries.append({**entry, "offset": offset, "length": len(member)})
                offset += len(member)
                if offset >= file_bytes or len(entries) >= _MAX_RECORDS_PER_FILE:
                    break
        file_name = f"{hasher.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [{**entry, "file": file_name} for entry in entries], _INDEX_SCHEMA
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_request: int
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_path(folder)
    locations = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file_name, file_locations in groupby(
        locations, key=lambda location: location[0]
    ):
        ranges = ((offset, offset + length) for _, offset, length in file_locations)
        with fs.open_input_file(f"{path}/{file_name}") as source:
            for request in coalesce_ranges(ranges, max_gap, max_request):
                base = request[0][0]
                buffer = source.read_at(request[-1][1] - base, base)
                rows = [
                    _parse_record(buffer[start - base : end - base], file_name, start)
                    for start, end in request
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_record(member: bytes, file_name: str, offset: int) -> dict:
    try:
        fields, block = warc_format.read_record(member)
    except (OSError, EOFError, ValueError, zlib.error) as error:
        raise ValueError(
            f"Damaged record in {file_name} at offset {offset}: {error}"
        ) from error
    page_id = fields.get("warc-page-id")
    record_type = fields.get("warc-type")
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": record_type,
        "date": fields.get("warc-date"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": (
            None
            if record_type == "revisit"
            else warc_format.extract_http_payload(block)
        ),
    }
