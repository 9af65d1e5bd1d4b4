"""Test splitting documents into pieces and bin-packing them into sequences."""

import random
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_words
from tests.support import sort_rows, get_sample_data_dir
from tillhouse.llm.bins import best_fit_decreasing, refine_bins
from tillhouse.llm.jobs import packed_sequences
from tillhouse.llm.packing import assemble_sequences, pack_sequences
from tillhouse.llm.pieces import split_into_pieces
from tillhouse.llm.vocabularies import read_vocabulary


def expected_pieces(rows, tokenizer_json, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sort_rows(pieces)


def validate_and_get_fill_sizes(packed_rows, capacity):
    fill_sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == fill_sizes[row.sequence_id]
        fill_sizes[row.sequence_id] += row.length or 0
    assert max(fill_sizes.values()) <= capacity
    return list(fill_sizes.values())


def test_refinement_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(initial_bins) == 3
    refined_bins = refine_bins(initial_bins, lengths, 10)
    assert [sorted(lengths[item] for item in items) for items in refined_bins] == [
        [3, 3, 4]
    ] * 2


def test_refinement_swaps_two_items_for_one():
    lengths = [11, 8, 5, 4, 10]
    refined_bins = refine_bins([[0, 1], [2, 3, 4]], lengths, 20)
    assert sorted(sum(lengths[item] for item in items) for items in refined_bins) == [
        18,
        20,
    ]


@pytest.mark.parametrize("low, high", [(1, 100), (20, 45), (51, 60), (0, 3)])
def test_refinement_preserves_items_and_never_adds_bins(low, high):
    lengths = random.Random(low).choices(range(low, high + 1), k=600)
    initial_bins = best_fit_decreasing(lengths, 100)
    refined_bins = refine_bins(initial_bins, lengths, 100)
    assert sorted(item for items in refined_bins for item in items) == list(range(600))
    assert max(sum(lengths[item] for item in items) for items in refined_bins) <= 100
    assert len(refined_bins) <= len(initial_bins) - 5 * (low == 20)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_split_pack_and_assemble_preserve_edge_case_documents(spark, name, by_word):
    tokenizer = read_vocabulary(spark, name)
    texts = [None, "", " \n", "a " * 63, "a " * 64, "ΟΔΟΣ İt's é ́x\xa0y\x1cz 123"]
    texts += [
        "a<|endoftext|>b <|startoftext|>",
        "<|ENDOFTEXT|> A\u0301b., I'd. .",
        "x" * 500,
        " ".join(generate_words(0, 30_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs_df = documents(spark, rows, clashing=True)
    pieces_df = split_into_pieces(
        docs_df, tokenizer, capacity=64, end_id=0, by_word=by_word
    )
    packed_df = pack_sequences(pieces_df, capacity=64, shard_pieces=300)
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == expected_pieces(
        rows, tokenizer, 64
    )
    validate_and_get_fill_sizes(packed_rows, 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_null_lengths_conflicting_columns_and_oversized_pieces(spark):
    rows = [(1, 0, 6), (2, None, 4), (None, None, None)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, piece int, length bigint"
    ).coalesce(1)
    conflicting_df = pieces_df.withColumns(
        dict.fromkeys(("number", "row", "shard", "offset"), F.lit("own"))
    )
    packed_rows = pack_sequences(conflicting_df, capacity=10).collect()
    assert (
        validate_and_get_fill_sizes(packed_rows, 10) == [10]
        and [row.shard for row in packed_rows] == ["own"] * 3
    )
    with pytest.raises(PySparkException, match="between 0 and 5"):
        pack_sequences(pieces_df, capacity=5).collect()


def test_job_packs_within_one_sequence_of_lower_bound(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = expected_pieces(rows, read_vocabulary(spark, "word_bpe_49k.json"), 2048)
    packed_rows = packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    fill_sizes = validate_and_get_fill_sizes(packed_rows, 2048)
    assert len(fill_sizes) <= -(-sum(fill_sizes) // 2048) + 1


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    tokenizer = read_vocabulary(spark, "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        split_into_pieces(
            documents(spark, []), tokenizer, capacity=8, end_id=0, by_word=True
        )
