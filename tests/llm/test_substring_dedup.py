"""Test compact windows and substring deduplication against brute-force implementations."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_words
from tests.support import collect_sorted_rows, get_sample_data_dir, count_shuffled_rows
from tillhouse.llm import excerpts
from tillhouse.llm.compact_windows import compact_windows, sliding_jaccard
from tillhouse.llm.jobs import repeated_passages
from tillhouse.llm.passages import PassageMatchRule
from tillhouse.llm.substring_dedup import remove_duplicate_passages


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8))
@settings(deadline=None)
def test_each_long_subsequence_is_covered_once_by_its_min_hash_window(hashes, width):
    windows = compact_windows(
        np.array([0, *hashes]), np.array([1]), np.array([len(hashes) + 1]), width
    )
    covered = [
        (start, end, centre)
        for left, centre, right, _ in (windows - 1).T.tolist()
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + width), right + 1)
    ]
    assert sorted(covered) == [
        (start, end, hashes.index(min(hashes[start:end]), start))
        for start in range(len(hashes))
        for end in range(start + width, len(hashes) + 1)
    ]


def test_sliding_jaccard_matches_set_based_jaccard():
    left, right = np.random.default_rng(0).choice(
        [0, 1, 2, 3, 2**31, 2**32 - 1], (2, 9, 20)
    )
    for row, actual in enumerate(
        sliding_jaccard(left.astype("<u4"), right.astype("<u4"), 5)
    ):
        sets = [
            (set(left[row, i : i + 5]), set(right[row, i : i + 5])) for i in range(16)
        ]
        assert actual.tolist() == [len(a & b) / len(a | b) for a, b in sets]


def expected_duplicate_positions(rows, ngram_size):
    """Return each document's word positions covered by an n-gram seen in an earlier document."""
    first_doc_by_hash, positions_by_doc = {}, {}
    for doc_id, text in sorted(rows):
        words, positions_by_doc[doc_id] = text.encode().lower().split(), set()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                != doc_id
            ):
                positions_by_doc[doc_id].update(range(start, start + ngram_size))
    return positions_by_doc


def get_removed_positions(row):
    return {pos for span in row.spans for pos in range(span.start, span.end)}


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = generate_words(0, 120)
    edited = [*passage[:30], "changed", *passage[31:70], "inserted", *passage[70:]]
    bodies = [
        passage,
        [word.upper() for word in passage],
        edited,
        passage[:50],
        passage[:49],
        [],
    ]
    bodies.append(generate_words(1, 60) * 2)
    texts = [
        [*generate_words(10 + n, 40), f"<{n}", *body, f"{n}>", "é"]
        for n, body in enumerate(bodies)
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    removed_counts = {1: 120, 2: 121, 3: 50}
    assert collect_sorted_rows(remove_duplicate_passages(documents(spark, rows))) == [
        (
            (
                n,
                " ".join(words[:41] + words[41 + removed_counts[n] :]),
                [(41, 41 + removed_counts[n], 0)],
            )
            if n in removed_counts
            else (*rows[n], [])
        )
        for n, words in enumerate(texts)
    ]


def test_finds_exact_duplicates_despite_signature_collisions(spark, as_if_large):
    # With a three-word vocabulary, every signature first appears in an unrelated document.
    rng = random.Random(3)
    texts = [rng.choices("abc", k=60) for _ in range(150)]
    for words in texts[1::2]:
        words[20:20] = rng.choice(texts)[5 : rng.randint(15, 30)]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rule = PassageMatchRule(min_words=14, shingle_words=5, similarity=1)
    actual = {
        row.doc_id: get_removed_positions(row)
        for row in remove_duplicate_passages(documents(spark, rows), rule).collect()
    }
    assert actual == expected_duplicate_positions(rows, 14)


def expected_near_duplicate_positions(rows, rule):
    """Return word positions to remove per document, by comparing with all earlier documents."""
    windows_by_shingle = defaultdict(set)
    positions_by_doc = {}
    for doc_id, text in sorted(rows):
        words = text.split()
        shingles = list(map(hash, zip(*(words[n:] for n in range(rule.shingle_words)))))
        starts = range(len(shingles) - rule.width + 1)
        windows, runs = [frozenset(shingles[n : n + rule.width]) for n in starts], []
        run_end = -1
        for start, window in enumerate(windows):
            candidates = set().union(
                *(windows_by_shingle[shingle] for shingle in window)
            )
            matches = [
                x
                for x in candidates
                if len(window & x) / len(window | x) >= rule.similarity
            ]
            if matched_shingles := set().union(*matches):
                if start > run_end:
                    runs.append([])
                run_end = start + rule.width
                runs[-1] += [
                    n for n in range(start, run_end) if shingles[n] in matched_shingles
                ]
        spans = [range(min(run), max(run) + rule.shingle_words) for run in runs]
        positions_by_doc[doc_id] = {
            pos for span in spans if len(span) >= rule.min_words for pos in span
        }
        for window in windows:
            for shingle in window:
                windows_by_shingle[shingle].add(window)
    return positions_by_doc


def get_removed_positions_by_doc(spark, rows, rule=PassageMatchRule()):
    result_df = remove_duplicate_passages(documents(spark, rows), rule)
    return {row.doc_id: get_removed_positions(row) for row in result_df.collect()}


def changed(words, *positions):
    # The replacement words are synthetic test data.
    return " ".join(
        f"changed{n}" if n in positions else word for n, word in enumerate(words)
    )


def test_finds_near_duplicates_despite_earlier_variants(spark, as_if_large):
    variants = [(18, 42), (12, 47), (), (30,)]
    texts = [
        changed(generate_words(seed, 60), *positions)
        for seed in range(40)
        for positions in variants
    ]
    rows = list(enumerate(texts))
    actual = get_removed_positions_by_doc(spark, rows)
    assert all(actual[doc_id] == set(range(60)) for doc_id, _ in rows[3::4])
    assert actual == expected_near_duplicate_positions(rows, PassageMatchRule())


def test_finds_near_duplicates_when_many_documents_share_signatures(spark, as_if_large):
    prefix = generate_words(0, 38)
    texts = [[*prefix, *(f"own{n}.{k}" for k in range(14))] for n in range(2500)]
    rows = list(
        enumerate([*map(" ".join, texts), *(changed(x, 44) for x in texts[50::100])])
    )
    actual = get_removed_positions_by_doc(spark, rows)
    assert actual == {n: set() if n < len(texts) else set(range(52)) for n, _ in rows}


def test_dedup_of_chained_edits_matches_brute_force(spark):
    # Synthetic edits: each text replaces, inserts or deletes words of an earlier one.
    rng, texts = random.Random(5), []
    for seed in range(25):
        variants = [generate_words(seed, rng.randint(55, 90))]
        for _ in range(7):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = generate_words(
                    rng.random(), rng.randint(0, 1)
                )
            variants.append(words)
        texts += variants
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    assert get_removed_positions_by_doc(
        spark, rows
    ) == expected_near_duplicate_positions(rows, PassageMatchRule())


def test_frequent_passage_is_kept_only_in_first_document(spark, configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": "12"})
    passage = " ".join(generate_words(0, 52))
    rows = [(n, f"own{n} {passage} end{n}") for n in range(600)]
    expected = [(*rows[0], [])] + [
        (n, f"own{n} end{n}", [(1, 53, 0)]) for n in range(1, 600)
    ]
    assert (
        collect_sorted_rows(remove_duplicate_passages(documents(spark, rows)))
        == expected
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long = " ".join(generate_words(0, 150_000))
    repetitive = "la " * 20_000
    short = " ".join(generate_words(1, 60))
    unchanged_rows = [
        (None, short),
        (1, None),
        (2, ""),
        (3, long),
        (4, repetitive),
        (5, short),
        (5, short),
    ]
    duplicate_rows = [(6, f"new\n{long}"), (7, repetitive), (8, short), (8, short)]
    result_df = remove_duplicate_passages(
        documents(spark, unchanged_rows + duplicate_rows, clashing=True)
    )
    assert set(result_df.columns) == {"doc_id", "text", *CONFLICTING_COLUMNS}
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        *unchanged_rows,
        (6, "new\n"),
        (7, ""),
        (8, ""),
        (8, ""),
    ]


def test_job_removes_all_exact_duplicate_passages_and_shuffles_texts_once(
    spark, as_if_large, capsys
):
    docs_df = spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/documents.parquet")
    texts = dict(docs_df.select("doc_id", "text").collect())
    required = expected_duplicate_positions(texts.items(), 50)
    plausible = expected_duplicate_positions(texts.items(), 20)
    result_df = repeated_passages(spark, get_sample_data_dir("sf0.01"))
    for row in result_df.collect():
        removed = get_removed_positions(row)
        assert required[row.doc_id] <= removed and row.removed_words == len(removed)
        assert len(removed - plausible[row.doc_id]) <= len(removed) / 2
        words = texts.pop(row.doc_id).split()
        assert row.text.split() == [
            word for n, word in enumerate(words) if n not in removed
        ]
    assert not texts and any(required.values())
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange [doc_id") >= 2


def test_rejects_unsatisfiable_match_rule():
    with pytest.raises(ValueError, match="Nothing could match"):
        PassageMatchRule(hashes=2, min_collisions=3)


def test_comparing_repetitive_excerpts_uses_bounded_memory():
    tokens = (np.arange(91) % 2).astype("<u4").tobytes()
    known_runs = [{"first": 0, "last": 0, "start": 0, "end": 50}]
    excerpt = {
        "bucket": 0,
        "first": 0,
        "tokens": tokens,
        "is_open": True,
        "known": known_runs,
    }
    batch = pa.RecordBatch.from_pylist([{"doc_id": n, **excerpt} for n in range(6)])
    tracemalloc.start()
    try:
        (runs,) = excerpts.compare(iter([batch]), PassageMatchRule())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [tuple(run.values()) for run in runs.to_pylist()] == [
        (n, 1, 45, 1, 95, 0) for n in range(1, 6)
    ]
    assert peak_bytes < 3_000_000


def test_windows_are_shuffled_without_known_runs(spark, configure, as_if_large):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [(n, " ".join(generate_words(n % 10, 300))) for n in range(20)]
    assert (
        count_shuffled_rows(remove_duplicate_passages(documents(spark, rows)), "known")
        == 0
    )


def test_passthrough_columns_are_shuffled_only_for_rows_with_spans(
    spark, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [(n, " ".join(generate_words(n % 295, 60))) for n in range(300)]
    result_df = remove_duplicate_passages(
        documents(spark, rows).selectExpr("*", "string(doc_id) AS label")
    )
    assert count_shuffled_rows(result_df, "label") < 20
    assert collect_sorted_rows(result_df) == [
        (n, text, str(n), []) if n < 295 else (n, "", str(n), [(0, 60, n - 295)])
        for n, text in rows
    ]
