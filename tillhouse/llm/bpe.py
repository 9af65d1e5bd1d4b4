"""Byte-level BPE that produces tiktoken-compatible ids as little-endian 32-bit integers.

Spark applies the ranked merges to distinct words only. Joining the results back would shuffle every
word in the corpus twice, and skew could send a third of them to one task. Instead, a capped number
of common words are encoded up front and broadcast, and all other words are encoded within the block
of texts that contains them. No text is shuffled, and both paths produce the same ids.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import arrays
from tillhouse.llm.merges import MergeExpressionBuilder, Ranks, concat_binary, let
from tillhouse.llm.pretokens import find_unmergeable_pairs, split_words
from tillhouse.llm.texts import chunks, lookup_token_ids, chunk_slices, sanitize_text
from tillhouse.operators.ordering import build_histogram
from tillhouse.operators.partitions import ensure_min_parallelism

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_COMMON_WORD_LENGTH = 24
# A text is a list of parts. Each has a run of precomputed token ids, optionally followed by an
# index into the block's uncommon words.
_PARTS_TYPE = "array<struct<known:binary,word:int>>"


def parse_ranks(contents: str) -> dict[bytes, int]:
    """Parse a `.tiktoken` file's contents. Each line has a Base64 token and its rank (token id)."""
    entries = (line.split() for line in contents.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    documents_df: DataFrame,
    ranks: Ranks,
    *,
    common_words: int = 1 << 19,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, regardless of its id. Null text has no tokens.

    Each match of `pretokens.SPLIT_PATTERN` is encoded independently, with no special tokens.
    `ranks` must come from BPE training, where each merged token combines two lower-ranked tokens.
    At most `common_words` words are broadcast, at about 35 bytes each and never more than 128.
    """
    texts_df = documents_df.select("doc_id", sanitize_text())
    merge_builder = MergeExpressionBuilder(ranks)
    split = partial(split_words, is_seam=find_unmergeable_pairs(ranks))
    common_df = _find_common_words(texts_df, split, common_words, block_bytes)
    encoded_common_df = common_df.withColumn(
        "ids", merge_builder.encode_word(F.col("word"))
    )
    common_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        encoded_common_df.toArrow()
    )
    _release_arrow_memory()

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    blocks_df = texts_df.mapInArrow(
        partial(
            _build_blocks, split=split, common=common_broadcast, block_bytes=block_bytes
        ),
        f"words array<binary>, texts array<struct<doc_id:{id_type},parts:{_PARTS_TYPE}>>",
    )

    def assemble_document(text: Column, encoded_words: Column) -> Column:
        def get_part_ids(part: Column) -> Column:
            return F.concat(
                part["known"], F.coalesce(encoded_words[part["word"]], F.lit(b""))
            )

        token_ids = concat_binary(F.transform(text["parts"], get_part_ids))
        return F.struct(text["doc_id"].alias("doc_id"), token_ids.alias("ids"))

    encoded_documents = let(
        F.transform("words", merge_builder.encode_word),
        lambda encoded_words: F.transform(
            "texts", lambda text: assemble_document(text, encoded_words)
        ),
    )
    return blocks_df.select(F.inline_outer(encoded_documents))


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to concatenated bytes. Nulls are preserved and unknown ids are skipped."""
    by_rank = {rank: token for token, rank in ranks.items()}
    pieces = pa.array(
        [by_rank.get(rank, b"") for rank in range(max(by_rank) + 2)], pa.binary()
    )

    def join_pieces(rows: pa.Array) -> pa.Array:
        decoded = pa.concat_arrays(
            [_concat_pieces(rows[chunk], pieces) for chunk in chunk_slices(rows)]
        )
        _release_arrow_memory()
        return pc.if_else(rows.is_null(), None, decoded)

    return F.arrow_udf(join_pieces, "binary")(ids)


def _concat_pieces(rows: pa.Array, pieces: pa.Array) -> pa.Array:
    packed_ids = rows.fill_null(b"").to_pylist()
    counts, remainders = np.divmod(
        np.fromiter(map(len, packed_ids), np.int64), _TOKEN_ID_DTYPE.itemsize
    )
    if remainders.any():
        raise ValueError("Token ids must be whole 32-bit integers")
    ids = np.frombuffer(b"".join(packed_ids), _TOKEN_ID_DTYPE)
    offsets, data = arrays.get_binary_buffers(
        pieces.take(np.minimum(ids, len(pieces) - 1))
    )
    return arrays.binary_array(offsets[arrays.sizes_to_offsets(counts)], data)


def _find_common_words(
    texts_df: DataFrame, split: Callable, max_words: int, block_bytes: int
) -> DataFrame:
    """Select up to `max_words` short words found in multiple blocks, prioritized by block count."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, block_bytes):
            yield pa.record_batch({"word": split(block["text"])[0].unique()})
        _release_arrow_memory()

    ranked_df = scratch.stage(
        texts_df.mapInArrow(extract_distinct_words, "word binary")
        .filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("word")
        .agg((-F.count("*")).alias("rarity"))
        .filter("rarity < -1")
    )
    within_limit_df = build_histogram(ranked_df, ["rarity"]).filter(
        F.col("before") + F.col("count") <= max_words
    )
    max_rarity = within_limit_df.agg(F.max("rarity")).first()[0]
    return ensure_min_parallelism(
        ranked_df.filter(F.col("rarity") <= max_rarity).select("word"), "word"
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch],
    split: Callable,
    common: Broadcast,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its distinct uncommon words and its texts split into parts."""
    for block in chunks(batches, block_bytes):
        words, text_offsets = split(block["text"])
        dict_encoded = words.dictionary_encode()
        known_ids = lookup_token_ids(dict_encoded.dictionary, common.value)
        is_uncommon = known_ids.is_null().to_numpy(zero_copy_only=False)
        indices = dict_encoded.indices.to_numpy()

        part_offsets = np.union1d(
            np.flatnonzero(is_uncommon[indices]) + 1, text_offsets
        )
        offsets, data = arrays.get_binary_buffers(
            known_ids.fill_null(b"").take(indices)
        )
        last_words = indices[part_offsets[1:] - 1]
        uncommon_indices = pa.array(
            np.cumsum(is_uncommon)[last_words] - 1,
            pa.int32(),
            mask=~is_uncommon[last_words],
        )
        parts = pa.StructArray.from_arrays(
            [arrays.binary_array(offsets[part_offsets], data), uncommon_indices],
            ["known", "word"],
        )
        parts_by_text = arrays.list_array(
            np.searchsorted(part_offsets, text_offsets), parts
        )
        columns = {
            "words": dict_encoded.dictionary.filter(is_uncommon),
            "texts": pa.StructArray.from_arrays(
                [block["doc_id"], parts_by_text], ["doc_id", "parts"]
            ),
        }
        yield pa.record_batch(
            {
                name: arrays.list_array([0, len(values)], values)
                for name, values in columns.items()
            }
        )
    _release_arrow_memory()


def _release_arrow_memory() -> None:
    """Return unused Arrow memory to the OS.

    Arrow's pool retains freed memory, and a task that both encodes and decodes runs two Python
    workers, each with its own pool.
    """
    pa.default_memory_pool().release_unused()
