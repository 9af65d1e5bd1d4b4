"""Per-document operations for near-duplicate passage detection.

A passage is `min_words` consecutive words, identified by the index of its first word. Longer
duplicates are represented as runs of overlapping passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.compact_windows import (
    compact_windows,
    shingle_tokens,
    sliding_jaccard,
)
from tillhouse.llm.texts import Words, chunks, chunk_slices

# Number of passages per page when fetching a source document for verification.
PAGE_SIZE = 128
_BATCH_ROWS = 256

# Whether a window's min-hash occurs more than once in none, some or all of its passages.
NO_TIES, SOME_TIES, ALL_TIES = range(3)

WINDOWS_SCHEMA = "signature bigint, doc_id bigint, centre int, shape bigint"
PAGES_SCHEMA = "source_id bigint, page int, tokens binary"
# A run covers the overlapping similar passages from `first` to `last`. [start, end) is its word
# range after trimming to the outermost shared shingles.
RUN_FIELDS = ("first", "last", "start", "end", "source_id")
RUNS_SCHEMA = ", ".join(f"{name} bigint" for name in ("doc_id", *RUN_FIELDS))
_EMPTY_RUNS = np.empty((len(RUN_FIELDS), 0), np.int64)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PassageMatchRule:
    """Criteria for treating two passages as near-duplicates.

    Their word shingle sets must have a Jaccard similarity of at least `similarity`, and they must
    be aligned, i.e. share a shingle at the same position. Word comparison ignores ASCII case.
    Every earlier document that shares one of a passage's `hashes` min-hashes is a candidate. The
    earliest document that shares `min_collisions` of them is checked first.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_collisions: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_collisions <= self.hashes
        ):
            raise ValueError(f"Nothing could match under {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def windows(batches: Batches, rule: PassageMatchRule) -> Batches:
    """Yield each compact window's min-hash, min-hash position and `shape` (see `unpack_shape`)."""
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        tokens, counts = shingle_tokens(words, rule.shingle_words)
        doc_starts = words.offsets[:-1]
        for seed in range(rule.hashes):
            hashes = arrays.splitmix64(tokens, seed)
            nodes = compact_windows(hashes, doc_starts, doc_starts + counts, rule.width)
            centre, first, last, ties = _passage_ranges(nodes, rule.width)
            doc_idx = np.searchsorted(doc_starts, centre, "right") - 1
            yield pa.record_batch(
                {
                    "signature": hashes[centre].view(np.int64),
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "centre": (centre - doc_starts[doc_idx]).astype(np.int32),
                    "shape": ((last - first) * rule.width + centre - first) * 3 + ties,
                }
            )


def unpack_shape(rule: PassageMatchRule) -> dict[str, Column]:
    """Decode a window's `first` and `last` passage and `ties`, packed into `shape` for shuffles."""
    first = F.expr(f"int(centre - shape div 3 % {rule.width})")
    last = first + F.expr(f"int(shape div {3 * rule.width})")
    return {"first": first, "last": last, "ties": F.col("shape") % 3}


def _passage_ranges(nodes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Return each window's centre, first and last passage, and tie category.

    Highly repetitive text produces one window per word. Consecutive `ALL_TIES` windows with the
    same hash are merged, since their centres cannot be used to align two texts anyway.
    """
    left, centre, right, next_tie = nodes
    first = np.maximum(left, centre - width + 1)
    last = np.minimum(centre, right - width)
    ties = np.select(
        (next_tie < first + width, next_tie < last + width),
        (ALL_TIES, SOME_TIES),
        NO_TIES,
    )
    is_continuation = (
        (ties == ALL_TIES)
        & (np.roll(ties, 1) == ALL_TIES)
        & (np.roll(next_tie, 1) == centre)
    )
    return (
        centre[~is_continuation],
        first[~is_continuation],
        last[~np.roll(is_continuation, -1)],
        ties[~is_continuation],
    )


def pages(batches: Batches, rule: PassageMatchRule) -> Batches:
    """Yield the 32-bit shingle tokens for each page listed in a document's `pages` column."""
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        tokens, counts = shingle_tokens(words, rule.shingle_words)
        doc_idx = arrays.parent_indices(chunk["pages"].value_lengths().to_numpy())
        page = chunk["pages"].flatten()
        starts = words.offsets[doc_idx] + page.to_numpy() * PAGE_SIZE
        ends = np.minimum(
            starts + PAGE_SIZE + rule.width - 1,
            words.offsets[doc_idx] + counts[doc_idx],
        )
        tokens_u32 = tokens.astype("<u4")
        page_bytes = pa.array(
            [tokens_u32[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "source_id": chunk["doc_id"].take(doc_idx),
                "page": page,
                "tokens": page_bytes,
            }
        )


def verify(batches: Batches, rule: PassageMatchRule) -> Batches:
    """Yield the runs of passages in each document that match the source pages in its `evidence`."""
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        tokens, counts = shingle_tokens(words, rule.shingle_words)
        runs_per_doc = [
            _find_similar_runs(
                tokens[start : start + count].astype("<u4"), evidence.values, rule
            )
            for start, count, evidence in zip(words.offsets, counts, chunk["evidence"])
        ]
        doc_ids = chunk["doc_id"].take(
            arrays.parent_indices([runs.shape[1] for runs in runs_per_doc])
        )
        fields = dict(zip(RUN_FIELDS, np.hstack([_EMPTY_RUNS, *runs_per_doc])))
        yield pa.record_batch({"doc_id": doc_ids, **fields})


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the [start, end) word spans from each text, including their trailing whitespace."""
    results = []
    for row_slice in chunk_slices(texts):
        words, flat_spans = Words(texts[row_slice]), spans[row_slice].flatten()
        doc_idx = arrays.parent_indices(
            spans[row_slice].value_lengths().fill_null(0).to_numpy()
        )
        word_starts, text_ends = (
            np.append(words.starts, len(words.data)),
            words.text_starts[1:] - 1,
        )
        start, end = (
            word_starts.take(
                words.offsets[doc_idx] + flat_spans.field(bound).to_numpy(), mode="clip"
            )
            for bound in ("start", "end")
        )
        start = np.minimum(start, text_ends[doc_idx])
        end = np.minimum(end, text_ends[doc_idx])
        keep_mask = arrays.count_covering_intervals(start, end, len(words.data)) == 0
        keep_mask[text_ends] = False
        offsets = arrays.sizes_to_offsets(
            arrays.sums(keep_mask.astype(np.int32), words.text_starts)
        )
        results.append(arrays.binary_array(offsets, words.data[keep_mask], pa.string()))
    return pa.concat_arrays(results)


def _find_similar_runs(
    tokens: np.ndarray, evidence: pa.StructArray, rule: PassageMatchRule
) -> np.ndarray:
    """Return one document's matching runs as an array with one row per field in `RUN_FIELDS`."""
    if len(tokens) < rule.width:
        return _EMPTY_RUNS
    sentinel = np.iinfo(np.int64).max
    is_similar = np.zeros(len(tokens), bool)
    min_source_ids = np.full(len(tokens), sentinel)
    is_shared = np.zeros(len(tokens), bool)
    for source_ids, origins, source_tokens, sizes in _iter_alignments(
        evidence, rule.width
    ):
        columns = np.arange(source_tokens.shape[1])
        positions = origins[:, None] + columns
        in_bounds = (
            (positions >= 0) & (positions < len(tokens)) & (columns < sizes[:, None])
        )
        doc_tokens = tokens.take(positions, mode="clip")
        is_equal = doc_tokens == source_tokens
        is_match = in_bounds[:, :PAGE_SIZE] & in_bounds[:, -PAGE_SIZE:]
        has_mismatch = (in_bounds & ~is_equal).any(axis=1)
        if has_mismatch.any():
            similarity = sliding_jaccard(
                doc_tokens[has_mismatch], source_tokens[has_mismatch], rule.width
            )
            is_match[has_mismatch] &= similarity >= rule.similarity
        row, column = np.nonzero(is_match)
        starts = row * len(columns) + column
        is_covered = (
            arrays.count_covering_intervals(
                starts, starts + rule.width, source_tokens.size
            )
            > 0
        )
        is_shared[positions[is_equal & is_covered.reshape(source_tokens.shape)]] = True
        is_similar[positions[row, column]] = True
        np.minimum.at(min_source_ids, positions[row, column], source_ids[row])

    similar_idx = np.flatnonzero(is_similar)
    shared_idx = np.flatnonzero(is_shared)
    run_starts, run_ends = arrays.runs(
        arrays.count_covering_intervals(
            similar_idx, similar_idx + rule.width, len(tokens)
        )
        > 0
    )
    first = np.searchsorted(shared_idx, run_starts)
    last = np.searchsorted(shared_idx, run_ends) - 1
    matched = np.flatnonzero(first <= last)
    start = shared_idx[first[matched]]
    end = shared_idx[last[matched]] + rule.shingle_words
    source_ids = np.minimum.reduceat(min_source_ids, run_starts)[matched]
    return np.array(
        (run_starts[matched], run_ends[matched] - rule.width, start, end, source_ids)
    )


def _iter_alignments(
    evidence: pa.StructArray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of distinct page alignments: source ids, offsets, tokens and token counts."""
    page_bytes = evidence.field("tokens").fill_null(b"").to_pylist()
    sizes = np.fromiter(map(len, page_bytes), np.int64) // 4
    page_idx = arrays.parent_indices(
        evidence.field("origins").value_lengths().to_numpy()
    )
    origins = evidence.field("origins").flatten().to_numpy()
    alignments = np.unique(
        (origins.astype(np.int64) << 32 | page_idx)[sizes[page_idx] > 0]
    )
    source_ids = evidence.field("source_id").to_numpy()
    page_length = PAGE_SIZE + width - 1
    for start in range(0, len(alignments), _BATCH_ROWS):
        origins, page_idx = np.divmod(alignments[start : start + _BATCH_ROWS], 1 << 32)
        padded = b"".join(page_bytes[i].ljust(4 * page_length) for i in page_idx)
        source_tokens = np.frombuffer(padded, "<u4").reshape(-1, page_length)
        yield source_ids[page_idx], origins, source_tokens, sizes[page_idx]
