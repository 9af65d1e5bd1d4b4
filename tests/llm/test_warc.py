"""Tests for writing WARC archives and reading them back through their index."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import write_tables
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.equivalents import load_equivalent_sql
from tillhouse.llm import warc
from tillhouse.llm.jobs import archive_pages

# Synthetic pages. One payload mimics a record terminator followed by the next record's header.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
BODIES = [
    None,
    "",
    WARC_LIKE_PAYLOAD,
    *["a" * 999] * 2,
    *["é" * 500] * 3,
    "long" * 800_000,
    *["hot" * 400] * 40,
]
PAGES = [(n, f"https://example.org/{n}", html) for n, html in enumerate(BODIES)]
EDGE_CASE_PAGES = [
    (None, None, "no id"),
    (70, "http://a.example/x y\r\nWARC-Type: z", "é" * 500),
    PAGES[2],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive 100%"
    df = spark.createDataFrame(
        PAGES + EDGE_CASE_PAGES, "page_id bigint, url string, html string"
    )
    df = df.withColumns(dict.fromkeys(("size", "original", "payload"), F.lit("clash")))
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    warc.write_archive(
        df.coalesce(2), str(archive_dir), captured_at=captured_at, file_bytes=4000
    )
    return archive_dir


def test_all_payloads_round_trip(spark, archive, as_if_large):
    records_df = warc.read_records(warc.read_index(spark, archive), archive)
    resolved_df = warc.resolve_revisits(records_df, F.col("payload"))
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in PAGES + EDGE_CASE_PAGES
    ]
    assert collect_sorted_rows(resolved_df.select("page_id", "content")) == sort_rows(
        expected
    )
    urls = dict(resolved_df.select("page_id", "url").collect())
    assert (urls[None], urls[70]) == (
        "about:blank",
        "http://a.example/x%20y%0D%0AWARC-Type:%20z",
    )


def test_index_covers_files_with_contiguous_valid_records(spark, archive):
    end_offsets = {}
    bodies = {page_id: html or "" for page_id, _, html in PAGES + EDGE_CASE_PAGES}
    for entry in sorted(warc.read_index(spark, archive).collect()):
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        member = (archive / "records" / entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in header
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert (
            entry.payload_digest
            == hashlib.sha1(bodies[entry.page_id].encode()).hexdigest()
        )
    assert end_offsets == {
        file.name: file.stat().st_size for file in (archive / "records").iterdir()
    }
    assert len(end_offsets) > 2


def test_parses_only_selected_ranges_and_reports_corrupt_record_location(
    spark, archive, tmp_path
):
    index_df = warc.read_index(spark, archive)
    valid_df, corrupt_df = (index_df.filter(F.col("page_id") == n) for n in (3, 4))
    entry = corrupt_df.first()
    content = bytearray(Path(archive, "records", entry.file).read_bytes())
    content[entry.offset + entry.length // 2] ^= 0xFF
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / entry.file).write_bytes(content)
    assert [row.payload for row in warc.read_records(valid_df, tmp_path).collect()] == [
        b"a" * 999
    ]
    with pytest.raises(
        PySparkException, match=f"{entry.file} at offset {entry.offset}"
    ):
        warc.read_records(corrupt_df, tmp_path).collect()


def test_coalesces_nearby_ranges_up_to_max_request_size():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (41, 70), (70, 200), (200, 201)]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_request=50)) == [
        ranges[:3],
        ranges[3:5],
        ranges[5:6],
        ranges[6:],
    ]


def test_archive_pages_matches_sql(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pages=pa.table(list(zip(*PAGES)), ["page_id", "url", "html"])
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").to_view("pages")
        expected = sort_rows(conn.sql(load_equivalent_sql("archive_pages")).fetchall())
    assert collect_sorted_rows(archive_pages(spark, data_dir)) == expected
    assert [row[-1] for row in expected[:10]] == [None] * 5 + [7, 7, None, None, 48]


def test_task_retry_after_failure_leaves_one_complete_file(tmp_path):
    page = {
        "page_id": 1,
        "url": "about:blank",
        "payload": b"",
        "payload_digest": "",
        "size": 0,
    }
    batch = pa.RecordBatch.from_pylist([page | {"original": None}])

    def run_write_task(batches):
        return list(
            warc._write_files(
                batches, f"file:{tmp_path}", "2024-05-06T00:00:00Z", 1 << 20
            )
        )

    def fail_after_first_batch():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_write_task(fail_after_first_batch())
    assert not list(tmp_path.glob("*.gz"))
    (entries,) = run_write_task([batch, batch])
    assert run_write_task([batch, batch]) == [entries]
    assert [file.name for file in tmp_path.glob("*.gz")] == entries[
        "file"
    ].unique().to_pylist()
