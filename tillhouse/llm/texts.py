"""Vectorised word tokenization and hashing that operate directly on Arrow buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm import arrays

# ASCII whitespace: the space and the control characters from tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WHITE_SPACE_BYTES = b" \t\n\v\f\r"
# Bytes of text a task processes at a time, sized so that its arrays fit in the CPU caches.
CHUNK_BYTES = 1 << 20

_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices with about `chunk_bytes` of text each. Individual texts are never split."""
    offsets = arrays.sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(offsets // chunk_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` in their `text` column."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch["text"], chunk_bytes))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to the `text` column as an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply, result_type)(sanitize_text())


def lookup_token_ids(words: pa.Array, lookup_table: pa.Table) -> pa.Array:
    """Look up distinct words in a table of `word` and `ids`, returning null for missing words.

    The hash table is built on `words`, which is much smaller than the lookup table.
    """
    word_indices = pc.index_in(lookup_table["word"], words).fill_null(-1).to_numpy()
    rows = np.full(len(words) + 1, -1)
    rows[word_indices] = np.arange(len(word_indices))
    return (
        lookup_table["ids"]
        .take(pa.array(rows[:-1], mask=rows[:-1] < 0))
        .combine_chunks()
    )


class Words:
    """The whitespace-delimited words in an array of non-null texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]` and has
    `counts[t]` words, starting at word index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.text_starts = arrays.sizes_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(padded.buffers()[2], np.uint8, self.text_starts[-1])
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = arrays.runs(self._inside)
        self.sizes = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def lowered(self) -> np.ndarray:
        """Return `data` with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return self.data + is_upper * np.uint8(ord("a") - ord("A"))

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return the lowercased words, each followed by one space, and their byte offsets."""
        data = self.lowered()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), arrays.sizes_to_offsets(self.sizes + 1)

    def strings(self) -> pa.StringArray:
        return arrays.binary_array(
            arrays.sizes_to_offsets(self.sizes), self.data[self._inside], pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each lowercased word, reading it in 8-byte lanes."""
        padded = np.concatenate((self.lowered(), np.zeros(8, np.uint8)))
        lane_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lane_counts = (self.sizes + 7) >> 3
        word_idx = arrays.parent_indices(lane_counts)
        lane_offsets = 8 * arrays.concat_ranges(0, lane_counts)
        remaining = self.sizes[word_idx] - lane_offsets
        lanes = (
            lane_view[self.starts[word_idx] + lane_offsets]
            & _LANE_MASKS[np.minimum(remaining, 8)]
        )
        return arrays.sums(
            arrays.splitmix64(lanes ^ arrays.splitmix64(remaining)),
            arrays.sizes_to_offsets(lane_counts),
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within their own texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        continuation_counts = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - continuation_counts
