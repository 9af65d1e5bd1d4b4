"""Compare each window's passages with those of all earlier windows that share its signature.

An excerpt holds the tokens of a window's passages, and excerpts are compared within a bucket. The
search is exact: a candidate is pruned only if it cannot extend the span to be removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays
from tillhouse.llm.compact_windows import shingle_tokens
from tillhouse.llm.passages import RUN_FIELDS, Batches, PassageMatchRule
from tillhouse.llm.texts import Words, chunks

EXCERPTS_SCHEMA = (
    "signature bigint, lanes int, is_open boolean, "
    f"known array<struct<{', '.join(f'{name}: bigint' for name in RUN_FIELDS)}>>, "
    "doc_id bigint, first int, tokens binary"
)

# Approximate number of excerpts per index. Small buckets are indexed together.
_INDEX_ROWS = 1024
# Candidates are compared in growing batches, since the first few usually resolve a passage.
_FIRST_SLAB, _LARGEST_SLAB = 4, 1024
# Limit the candidate passages compared at once, since in repetitive text all pairs may be similar.
_PASSAGES_PER_BATCH = 1024


def excerpts(batches: Batches, rule: PassageMatchRule) -> Batches:
    """Yield the 32-bit tokens of each `wanted` window, in excerpts of at most `width` passages."""
    for chunk in chunks(batches):
        words, windows = Words(chunk["text"]), chunk["wanted"].flatten()
        tokens, token_counts = shingle_tokens(words, rule.shingle_words)
        text_idx = arrays.parent_indices(chunk["wanted"].value_lengths().to_numpy())
        first, last = (windows.field(bound).to_numpy() for bound in ("first", "last"))
        end = np.minimum(last + rule.width, token_counts[text_idx])
        excerpt_counts = np.maximum(end - first, 0) // rule.width
        window_idx = arrays.parent_indices(excerpt_counts)
        text_idx = text_idx[window_idx]
        first = first[window_idx] + rule.width * arrays.concat_ranges(0, excerpt_counts)
        sizes = np.minimum(end[window_idx] - first, 2 * rule.width - 1)
        excerpt_tokens = tokens[
            arrays.concat_ranges(words.offsets[text_idx] + first, sizes)
        ].astype("<u4")
        passthrough_fields = ("signature", "lanes", "is_open", "known")
        yield pa.record_batch(
            {
                **{
                    name: windows.field(name).take(window_idx)
                    for name in passthrough_fields
                },
                "doc_id": chunk["doc_id"].take(text_idx),
                "first": first.astype(np.int32),
                "tokens": arrays.binary_array(
                    4 * arrays.sizes_to_offsets(sizes), excerpt_tokens
                ),
            }
        )


def compare(batches: Batches, rule: PassageMatchRule) -> Batches:
    """Yield the runs of similar passages in `is_open` excerpts that go beyond their `known` runs.

    The input must be sorted by `bucket` and `doc_id`.
    """
    for rows in map(_deduplicate_sources, _rebatch_by_bucket(batches)):
        runs = np.array(_ExcerptIndex(rows, rule).runs(), np.int64).reshape(
            -1, 1 + len(RUN_FIELDS)
        )
        yield pa.record_batch(dict(zip(("doc_id", *RUN_FIELDS), runs.T)))


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch the rows so that no bucket is split across batches."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), _INDEX_ROWS):
            rows = batch.slice(start, _INDEX_ROWS)
            buckets = rows["bucket"].to_numpy()
            if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
                yield pa.concat_batches([*buffered, rows[:last_bucket_start]])
                buffered = []
            buffered.append(rows[last_bucket_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _deduplicate_sources(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop a bucket's duplicate excerpts unless `is_open`; only the first is needed as a source."""
    buckets = rows["bucket"].to_numpy()
    content_ids = rows["tokens"].dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        np.searchsorted(buckets, buckets) << 32 | content_ids, return_index=True
    )
    keep_mask = np.array(rows["is_open"].to_numpy(zero_copy_only=False))
    keep_mask[first_indices] = True
    return rows.filter(keep_mask)


class _ExcerptIndex:
    """Inverted index from each token to the excerpts in the same bucket that contain it.

    Positions are offsets into the concatenated excerpts, and a passage is identified by its start
    position. The posting list of the token at `pos` starts at index `_token[pos]` of `_holders`,
    and its first `_earlier[pos]` entries belong to earlier documents.
    """

    def __init__(self, rows: pa.RecordBatch, rule: PassageMatchRule):
        byte_offsets, data = arrays.get_binary_buffers(rows["tokens"])
        tokens = data[byte_offsets[0] : byte_offsets[-1]].view("<u4")
        buckets = rows["bucket"].to_numpy()
        self._rule = rule
        self._ids = rows["doc_id"].to_numpy()
        self._lengths = np.diff(byte_offsets) // 4
        self._offsets, self._row = arrays.sizes_to_offsets(
            self._lengths
        ), arrays.parent_indices(self._lengths)
        self._origins = self._offsets[:-1] - rows["first"].to_numpy()
        self._open = np.flatnonzero(rows["is_open"].to_numpy(zero_copy_only=False))

        indices = np.arange(len(tokens))
        sorted_keys = np.sort(tokens.astype(np.int64) << 32 | indices)
        positions = sorted_keys & 0xFFFFFFFF
        self._holders = self._row[positions]
        is_new_token = _run_start_mask(sorted_keys >> 32) | _run_start_mask(
            buckets[self._holders]
        )
        posting_starts = np.maximum.accumulate(indices * is_new_token)
        doc_starts = np.maximum.accumulate(
            indices * (is_new_token | _run_start_mask(self._ids[self._holders]))
        )
        self._token, self._earlier, self._since = np.empty((3, len(tokens)), np.int32)
        self._token[positions], self._earlier[positions] = (
            posting_starts,
            doc_starts - posting_starts,
        )
        self._content = sliding_window_view(self._token, rule.width)
        self._digests = _hash_passages(tokens, rule.width)
        # A token counts only in passages that contain it and start after its previous occurrence.
        after_previous = np.where(is_new_token, 0, np.roll(positions, 1) + 1)
        self._since[positions] = np.maximum(positions - rule.width + 1, after_previous)
        self._sizes = arrays.count_covering_intervals(
            self._since, indices + 1, len(tokens)
        )

        passages = self._passages(np.arange(len(rows)))
        passage_offsets = np.searchsorted(passages, self._offsets[:-1])
        self._least_size = np.minimum.reduceat(self._sizes[passages], passage_offsets)
        self._by_size = np.lexsort((self._least_size, buckets))
        self._bucket_start = np.searchsorted(buckets, buckets)
        self._bucket_end = np.searchsorted(buckets, buckets, "right")
        # Tokens of the current query excerpt get column indices from 1; all others map to 0.
        self._column = np.zeros(len(tokens), np.int32)

        # For each passage within a run, the positions [low, high) of that run's trimmed span.
        self._low = np.full(len(tokens), len(tokens))
        self._high = np.zeros(len(tokens), np.int64)
        self._note_known(rows["known"])

    def runs(self) -> list[tuple[int, ...]]:
        """Return the document id and run of each `is_open` excerpt that has a match.

        An excerpt has at most one run, because all its passages overlap.
        """
        starts = self._passages(self._open)
        min_sizes = self._least_size[self._by_size[self._bucket_start]][
            self._row[starts]
        ]
        starts = self._promising(starts, np.flatnonzero(self._earlier), min_sizes)
        starts_by_row = np.split(starts, np.flatnonzero(np.diff(self._row[starts])) + 1)
        return [
            run
            for row_starts in starts_by_row
            if len(row_starts) and (run := self._search(row_starts))
        ]

    def _note_known(self, known_runs: pa.ListArray) -> None:
        row = arrays.parent_indices(known_runs.value_lengths().to_numpy())
        runs = known_runs.flatten()
        first, last, start, end = (
            runs.field(name).to_numpy() + self._origins[row] for name in RUN_FIELDS[:4]
        )
        first = np.maximum(first, self._offsets[row])
        last = np.minimum(last, self._offsets[row + 1] - self._rule.width)
        counts = np.maximum(last - first + 1, 0)
        run_passages = arrays.concat_ranges(first, counts)
        self._low[run_passages] = np.repeat(start, counts)
        self._high[run_passages] = np.repeat(end - self._rule.shingle_words + 1, counts)

    def _passages(self, rows: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(
            self._offsets[rows], self._lengths[rows] - self._rule.width + 1
        )

    def _promising(
        self, starts: np.ndarray, positions: np.ndarray, min_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the passages that could match and extend a run if only `positions` are shared."""
        first, end, low, high = (
            np.searchsorted(positions, bound)
            for bound in (
                starts,
                starts + self._rule.width,
                self._low[starts],
                self._high[starts],
            )
        )
        common = (
            np.searchsorted(np.sort(self._since[positions]), starts, "right") - first
        )
        may_match = self._is_similar(
            common, self._sizes[starts], np.maximum(common, min_sizes)
        )
        return starts[may_match & (first < end) & ((first < low) | (end > high))]

    def _is_similar(
        self, common: np.ndarray, query_sizes: np.ndarray, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            common / (query_sizes + candidate_sizes - common) >= self._rule.similarity
        )

    def _search(self, starts: np.ndarray) -> tuple[int, ...] | None:
        """Compare passages of one excerpt with earlier candidates until none can extend the run."""
        row = self._row[starts[0]]
        positions = np.arange(self._offsets[row], self._offsets[row + 1])
        self._column[self._token[positions]] = np.arange(1, len(positions) + 1)
        matched_starts = []
        matched_positions = []
        source_ids = []
        for candidates, remaining_positions, min_size in self._slabs(row, positions):
            if len(candidates := self._likely(starts, positions, candidates)):
                if matches := list(self._matches(starts, candidates)):
                    first, last, low, high, doc_ids = zip(*matches)
                    matched_starts += min(first), max(last)
                    matched_positions += min(low), max(high)
                    source_ids.append(min(doc_ids))
                    run_passages = slice(min(matched_starts), max(matched_starts) + 1)
                    self._low[run_passages] = np.minimum(
                        self._low[run_passages], min(matched_positions)
                    )
                    self._high[run_passages] = np.maximum(
                        self._high[run_passages], max(matched_positions) + 1
                    )
            if not len(
                starts := self._promising(starts, remaining_positions, min_size)
            ):
                break
        self._column[self._token[positions]] = 0
        if not matched_positions:
            return None
        bounds = (
            min(matched_starts),
            max(matched_starts),
            min(matched_positions),
            max(matched_positions) + self._rule.shingle_words,
        )
        return (
            self._ids[row],
            *(bound - self._origins[row] for bound in bounds),
            min(source_ids),
        )

    def _slabs(
        self, row: int, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate excerpts from earlier documents.

        Each batch comes with the positions that the remaining candidates may share and a lower
        bound on their passage size. Candidates that contain the excerpt's rarest tokens come first,
        along with those that have the fewest distinct tokens in a passage. This prunes most
        passages long before the frequent tokens are reached.
        """
        tokens, first_indices, inverse = np.unique(
            self._token[positions], return_index=True, return_inverse=True
        )
        counts = self._earlier[positions[first_indices]]
        order = np.argsort(counts, kind="stable")
        posting_offsets = arrays.sizes_to_offsets(counts[order])
        posting_ends = posting_offsets[1:][np.argsort(order)][inverse]
        by_size = self._by_size[self._bucket_start[row] : self._bucket_end[row]]
        is_visited = np.zeros(len(self._ids), bool)
        cursor = 0
        batch_size = _FIRST_SLAB
        while cursor < posting_offsets[-1]:
            indices = np.arange(cursor, min(cursor + batch_size, posting_offsets[-1]))
            token_ranks = np.searchsorted(posting_offsets, indices, "right") - 1
            postings = self._holders[
                tokens[order[token_ranks]] + indices - posting_offsets[token_ranks]
            ]
            candidates = np.append(postings, by_size[cursor : cursor + batch_size])
            candidates = np.unique(
                candidates[
                    ~is_visited[candidates] & (self._ids[candidates] < self._ids[row])
                ]
            )
            is_visited[candidates] = True
            cursor = cursor + batch_size
            batch_size = min(8 * batch_size, _LARGEST_SLAB)
            min_size = self._least_size[by_size.take(cursor, mode="clip")]
            yield candidates, positions[
                (posting_ends > cursor) & (cursor < len(by_size))
            ], min_size

    def _likely(
        self, starts: np.ndarray, positions: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return candidates sharing enough of a passage's tokens, with one outside its known span."""
        lengths = self._lengths[candidates]
        candidate_columns = self._column[
            self._token[arrays.concat_ranges(self._offsets[candidates], lengths)]
        ]
        membership = np.zeros((len(candidates), len(positions) + 1), np.float32)
        membership[arrays.parent_indices(lengths), candidate_columns] = 1
        membership = membership[:, self._column[self._token[positions]]].T
        starts = starts[:, None]
        in_passage = (positions >= starts) & (positions < starts + self._rule.width)
        outside_span = in_passage & (
            (positions < self._low[starts]) | (positions >= self._high[starts])
        )
        common = (in_passage & (self._since[positions] <= starts)) @ membership
        min_sizes = np.maximum(common, self._least_size[candidates])
        may_match = self._is_similar(common, self._sizes[starts], min_sizes)
        return candidates[(may_match & (outside_span @ membership > 0)).any(axis=0)]

    def _matches(
        self, starts: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Find similar, aligned passage pairs and yield a summary for each batch that has any.

        A summary holds the query's first and last matching passage, its first and last matching
        token position, and the smallest source document id. Of identical candidate passages only
        the first is compared, since it has the smallest id.
        """
        passages = self._passages(candidates)
        passages = passages[np.unique(self._digests[passages], return_index=True)[1]]
        membership = self._members(starts)
        sizes = self._sizes[starts, None]
        for offset in range(0, len(passages), _PASSAGES_PER_BATCH):
            batch = passages[offset : offset + _PASSAGES_PER_BATCH]
            common = membership @ self._members(batch).T
            query_idx, source_idx = np.nonzero(
                self._is_similar(common, sizes, self._sizes[batch])
            )
            query_starts = starts[query_idx]
            source_starts = batch[source_idx]
            is_equal = self._content[query_starts] == self._content[source_starts]
            if len(aligned := np.flatnonzero(is_equal.any(axis=1))):
                query_starts = query_starts[aligned]
                source_starts = source_starts[aligned]
                is_equal = is_equal[aligned]
                low = query_starts + is_equal.argmax(axis=1)
                high = (
                    query_starts
                    + self._rule.width
                    - 1
                    - is_equal[:, ::-1].argmax(axis=1)
                )
                yield query_starts[0], query_starts[
                    -1
                ], low.min(), high.max(), self._ids[self._row[source_starts.min()]]

    def _members(self, starts: np.ndarray) -> np.ndarray:
        """Return a 0/1 matrix with a row per passage, marking the query tokens it contains."""
        membership = np.zeros((len(starts), 2 * self._rule.width), np.float32)
        membership[
            np.arange(len(starts))[:, None], self._column[self._content[starts]]
        ] = 1
        return membership[:, 1:]


def _hash_passages(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` tokens by prefix doubling."""
    hashes, prefix_len = tokens.astype(np.uint64), 1
    while prefix_len < width:
        step = min(prefix_len, width - prefix_len)
        hashes = arrays.splitmix64(hashes[:-step], prefix_len) + hashes[step:]
        prefix_len = prefix_len + step
    return hashes


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
