"""Tests for reading on-disk CSV files from a bucket. The malformed files are synthetic."""

import random

import pytest

from tests.support import HEADER, make_csv_record, collect_sorted_rows
from tillhouse import scratch
from tillhouse.files import Location
from tillhouse.plans.ingest.scans import named_object_scan, wildcard_scan
from tillhouse.sources.exports import read_exports
from tillhouse.sources.lines import assemble_records, read_lines


@pytest.fixture
def bucket(tmp_path):
    def write_files(files: dict[str, bytes]) -> str:
        for key, content in files.items():
            path = tmp_path / "the bucket" / key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        return str(tmp_path / "the bucket")

    return write_files


@pytest.fixture
def read_in_splits(spark, configure):
    def read(source: str, split_bytes: int):
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        lines_df = scratch.checkpoint(read_lines(spark.read, Location(spark, source)))
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return assemble_records(lines_df)

    return read


@pytest.mark.parametrize("split_bytes", [23, 400, 1 << 20])
def test_assembles_records_across_split_boundaries(bucket, read_in_splits, split_bytes):
    rng = random.Random(split_bytes)
    fields = [
        b"",
        b"a",
        b'a"b',
        b"\xff",
        b'"\n"',
        b'"a\r\n,\n\n""b"',
        b'","',
        b'"\n,"',
        b'"""\n"""',
    ]
    records = [b",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(90)]
    records.insert(40, b'"' + b"long\n" * 30 + b'"')
    expected, line_number = [], 0
    for raw in records:
        expected.append(("a b/süd+1%.csv", line_number, raw))
        line_number += raw.count(b"\n") + 1
    content = b"".join(raw + rng.choice([b"\n", b"\r\n"]) for raw in records)
    assert (
        collect_sorted_rows(
            read_in_splits(bucket({"a b/süd+1%.csv": content}), split_bytes)
        )
        == expected
    )


def test_unclosed_quote_affects_only_its_own_line(bucket, read_in_splits, as_if_large):
    records_df = read_in_splits(bucket({"a": b'"x\ny"\nb,"open\nthird\nlast'}), 8)
    expected = [(0, b'"x\ny"'), (2, b'b,"open'), (3, b"third"), (4, b"last")]
    assert collect_sorted_rows(records_df.drop("object_key")) == expected


def test_wildcard_scan_selects_first_matching_key_even_if_header_only(spark, bucket):
    csv_content = HEADER + b"\n" + make_csv_record()
    source = bucket(
        {"in/2.csv": csv_content, "in/1/deep.csv": HEADER, "In/0.csv": csv_content}
    )
    assert wildcard_scan(spark, "", pattern="in*.csv", source=source).count() == 0
    row = wildcard_scan(spark, "", pattern="in/?.csv", source=source).first()
    assert (row.object_key, row.record_no) == ("in/2.csv", 1)


def test_single_file_uses_filename_as_object_key(spark, bucket):
    source = bucket({"in/a.csv": b"x"}) + "/in/a.csv"
    assert collect_sorted_rows(read_exports(spark, source)) == [("a.csv", 0, b"x")]


def test_assembles_multiline_record_after_unclosed_quotes(bucket, read_in_splits):
    records = [b'a,"one', b'b,"",c', b'"two', b'd,"x\ny",e', b'"three', b'f,"g"']
    records_df = read_in_splits(bucket({"a": b"\r\n".join(records)}), 9)
    assert collect_sorted_rows(records_df.drop("object_key")) == list(
        zip((0, 1, 2, 3, 5, 6), records)
    )
