"""Tokenize documents and split them into pieces that fit in a training sequence."""

import functools
import uuid
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm import arrays
from tillhouse.llm.texts import Words, chunks, lookup_token_ids, sanitize_text

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 << 20
# Each worker caches token ids by word and clears the cache once it exceeds this size.
_MAX_CACHE_BYTES = 48 << 20
_EMPTY_WORD_CACHE = pa.table(
    {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
)
_PROBE_TEXTS = pa.array(["Some  Words, and\nXqzvéj. It's 1,5.\t"])


def split_into_pieces(
    documents_df: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, the `piece` index, `start` and `length` in tokens, and
    `ids` as little-endian 32-bit integers. Every input row is processed regardless of its id. A
    null or empty text produces a single piece containing only `end_id`.

    Use `by_word` with tokenizers that ignore case, drop whitespace and split on punctuation. They
    produce the same ids word by word, so each distinct word only needs to be tokenized once.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least one token")
    if by_word and not _Encoder(tokenizer_json).works_by_word():
        raise ValueError(
            "This tokenizer gives other ids word by word than for whole texts"
        )
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )
    job = uuid.uuid4()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(tokenizer_broadcast.value, job)
        for chunk in chunks(batches, _CHUNK_BYTES):
            ids, offsets = (encoder.by_word if by_word else encoder.by_text)(
                chunk["text"]
            )
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _build_pieces_batch(
                chunk["doc_id"],
                ids_with_eos,
                np.diff(offsets).astype(np.int64) + 1,
                capacity,
            )

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    return documents_df.select("doc_id", sanitize_text()).mapInArrow(
        tokenize_and_split,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


class _Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _EMPTY_WORD_CACHE

    def works_by_word(self) -> bool:
        return np.array_equal(
            self.by_word(_PROBE_TEXTS)[0], self.by_text(_PROBE_TEXTS)[0]
        )

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, _TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), arrays.sizes_to_offsets(list(map(len, ids)))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_normalized_words(texts)
        dict_encoded = words.dictionary_encode()
        offsets, data = arrays.get_binary_buffers(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            data[: offsets[-1]].view(_TOKEN_ID_DTYPE),
            offsets[text_offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = _EMPTY_WORD_CACHE
        ids = lookup_token_ids(words, self._known)
        if not ids.null_count:
            return ids
        cache_misses = words.filter(ids.is_null())
        encoded = self._encode_words(cache_misses.to_numpy(zero_copy_only=False))
        self._known = pa.concat_tables(
            (self._known, pa.table({"word": cache_misses, "ids": encoded}))
        )
        return pc.replace_with_mask(ids, ids.is_null(), encoded)

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        ids, offsets = array("I"), [0]
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        for word in words:
            # Words of only a-z need no normalization or pre-tokenization; call the model directly.
            if word.isascii() and word.isalpha() and word.islower():
                ids.extend([token.id for token in tokenize(word)])
            else:
                ids.extend(encode(word, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return arrays.binary_array(
            np.array(offsets) * _TOKEN_ID_DTYPE.itemsize, np.array(ids, _TOKEN_ID_DTYPE)
        )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return words and per-text word offsets, normalizing where safe to reduce cardinality.

    Lowercases a leading A-Z and splits off a trailing period or comma that follows a-z.
    """
    words = Words(texts)
    offsets, data = arrays.get_binary_buffers(words.strings())
    data = data.copy()
    first_idx = offsets[:-1]
    last_idx = offsets[1:][words.sizes > 1] - 1
    data[
        first_idx[(data[first_idx] >= ord("A")) & (data[first_idx] <= ord("Z"))]
    ] += ord("a") - ord("A")
    punct_idx = last_idx[(data[last_idx] == ord(".")) | (data[last_idx] == ord(","))]
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    boundaries = np.insert(offsets, np.searchsorted(offsets, punct_idx), punct_idx)
    return arrays.binary_array(boundaries, data, pa.string()), np.searchsorted(
        boundaries, offsets[words.offsets]
    )


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer_json: str, job: uuid.UUID) -> _Encoder:
    """Return one encoder per worker and job, so later tasks reuse its word cache."""
    return _Encoder(tokenizer_json)


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = arrays.parent_indices(piece_counts)
    piece_idx = arrays.concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": arrays.binary_array(
                arrays.sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize, token_ids
            ),
        }
    )
