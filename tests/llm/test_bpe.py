"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import hashlib
import random
import string
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_words
from tests.support import sort_rows, collect_sorted_rows, get_sample_data_dir
from tillhouse.llm import bpe
from tillhouse.llm.jobs import token_round_trip
from tillhouse.llm.pretokens import SPLIT_PATTERN, split_words
from tillhouse.llm.vocabularies import read_vocabulary


def load(spark, name):
    ranks = bpe.parse_ranks(read_vocabulary(spark, name))
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return ranks, tiktoken.Encoding(name, **options).encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@given(
    st.lists(
        st.text(
            "'''strevmld   \n\t\x1c\x85\xa0\u2003é世\U0001f6001².\x00", max_size=14
        ),
        max_size=5,
    )
)
@settings(max_examples=1000, deadline=None)
def test_split_words_matches_split_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "name, common_words",
    [("byte_bpe_50k.tiktoken", 300), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, common_words):
    ranks, encode = load(spark, name)
    rng = random.Random(0)
    alphabet = "aaeinst'  \n\r\t019é世ж\U0001f600́\x00\x1c\x85\xa0 ²Ⅳ.-"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        None,
        "",
        "<|endoftext|>",
        "I'LL don't  ",
        "a" * 5001,
        "=" * 777,
        "ab" * 300 + "a",
    ]
    texts += [
        " ".join(generate_words(0, 100_000)),
        "".join(generate_words(1, 300)),
        "".join(map(chr, range(0x2100))),
    ]
    texts.append("".join(rng.choices(string.ascii_lowercase, k=30_000)))
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    docs_df = documents(spark, rows, clashing=True)
    encoded_df = bpe.encode(docs_df, ranks, common_words=common_words, block_bytes=1000)
    decoded_df = encoded_df.withColumn("decoded", bpe.decode(F.col("ids"), ranks))
    expected = [
        (doc_id, pack_token_ids(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(pack_token_ids([1, 9, 2**32 - 1, 0]),), (b"",), (None,)], "ids binary"
    )
    decoded_df = ids_df.select(bpe.decode(F.col("ids"), {b"\xa9": 0, b"\xc3": 1}))
    assert [row[0] for row in decoded_df.collect()] == ["é".encode(), b"", None]


def test_job_hashes_token_ids_and_decoded_bytes(spark):
    data_dir, (_, encode) = get_sample_data_dir("sf0.001"), load(
        spark, "byte_bpe_50k.tiktoken"
    )
    expected = []
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = encode(row.text)
        payloads = pack_token_ids(ids), row.text.encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert collect_sorted_rows(token_round_trip(spark, data_dir)) == sorted(expected)
