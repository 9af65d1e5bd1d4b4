"""Test radix-partitioned exact deduplication against in-memory grouping by full text."""

import hashlib
import random
from collections import defaultdict

import duckdb

from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from tests.support import sort_rows, collect_sorted_rows, get_sample_data_dir
from tillhouse.equivalents import load_equivalent_sql
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.jobs import exact_copies


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1])
        for members in groups.values()
        for _, doc_id in members
    )


def test_handles_texts_that_differ_or_end_at_any_byte(spark, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaé \n", k=rng.randint(0, 7))) for _ in range(200)]
    texts += [
        "x" * size + suffix
        for size in (33, 34, 35, 546)
        for suffix in ("", "", " ", "y", "\0")
    ]
    texts += [None, "", " \t\x0b\x0c\r", "\xa0", "\x1f", "A", "a"] + ["hot copy"] * 150
    rows = list(enumerate(texts, -5))
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), first_digit=2)
    ) == brute_force(rows)


def test_very_long_texts_are_compared_in_full(spark):
    prefix = "word " * 300_000
    rows = [(1, prefix + "a"), (2, prefix + "b"), (3, prefix + "\na")]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows))
    ) == brute_force(rows)


def test_drops_duplicates_and_preserves_columns_and_null_id_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "ab"),
        (3, "c"),
        (3, "cc"),
        (None, "ab"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows, clashing=True))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(None, "ab"), (1, "a b"), (3, "cc"), (4, None)]
    ]


def test_job_matches_equivalent_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        expected = sort_rows(conn.sql(load_equivalent_sql("exact_copies")).fetchall())
        (first_text,) = conn.sql(
            "SELECT arg_min(text, doc_id) FROM documents"
        ).fetchall()[0]
    assert collect_sorted_rows(exact_copies(spark, data_dir)) == expected
    assert (
        expected[0][-1]
        == hashlib.sha256(b"".join(first_text.encode().split())).hexdigest()
    )
