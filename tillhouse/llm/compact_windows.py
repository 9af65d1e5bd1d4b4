"""Compact windows: three indices that represent all subsequences of a text sharing one min-hash.

In the Cartesian tree of a text's token hashes, a node's subtree is the widest range in which its
token has the smallest hash. That hash is the min-hash of every subsequence in the range that
contains the token. Only about 2n / width of the n nodes have a sufficiently wide subtree (Peng et
al., "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation").
"""

import numpy as np

from tillhouse.llm import arrays
from tillhouse.llm.texts import Words


def shingle_tokens(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and the shingle count of each text.

    The last `shingle_words - 1` words of a text do not start a shingle, so ignore their hashes.
    """
    hashes = np.pad(words.hashes(), (0, shingle_words - 1))
    tokens = np.zeros(len(words), np.uint64)
    for offset, weight in enumerate(arrays.splitmix64(np.arange(shingle_words)) | 1):
        tokens += hashes[offset : offset + len(tokens)] * weight
    return arrays.splitmix64(tokens), np.maximum(words.counts - shingle_words + 1, 0)


def compact_windows(
    hashes: np.ndarray, low: np.ndarray, high: np.ndarray, width: int
) -> np.ndarray:
    """Return rows `left`, `centre` and `right` for nodes whose subtree spans at least `width`.

    Each subtree covers [left, right). A fourth row holds the position of the next occurrence of
    the centre's hash in the subtree, or `right` if there is none.

    One tree is built per range [low, high), all level by level. Ties go to the leftmost hash. Equal
    hashes are split off in the same pass, so repeated tokens do not add depth.
    """
    windows = [np.empty((4, 0), np.int64)]
    while (is_wide := high - low >= width).any():
        low, high = low[is_wide], high[is_wide]
        starts = arrays.sizes_to_offsets(high - low)[:-1]
        values = hashes[arrays.concat_ranges(low, high - low)]
        min_positions = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, starts), high - low)
        )
        tree = np.searchsorted(starts, min_positions, "right") - 1
        centre = low[tree] + min_positions - starts[tree]
        is_first = np.diff(tree, prepend=-1) > 0
        left = np.where(is_first, low[tree], np.roll(centre, 1) + 1)
        right = high[tree]
        is_last = np.roll(is_first, -1)
        next_occurrence = np.where(is_last, right, np.roll(centre, -1))
        windows.append(
            np.array((left, centre, right, next_occurrence))[:, right - left >= width]
        )
        low = np.append(left, centre[is_last] + 1)
        high = np.append(centre, high)
    return np.hstack(windows)


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the Jaccard similarity of each aligned window in two matrices of 32-bit tokens."""
    union_size = _count_distinct_per_window(np.stack((left, right), axis=2), width)
    left_size, right_size = (
        _count_distinct_per_window(side[:, :, None], width) for side in (left, right)
    )
    return (left_size + right_size - union_size) / union_size


def _count_distinct_per_window(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in each sliding window.

    A token is counted in the windows that contain it and start after its previous occurrence.
    """
    num_rows, length, _ = tokens.shape
    sort_keys = tokens.astype(np.int64) << 32 | np.arange(length)[:, None]
    sorted_keys = np.sort(sort_keys.reshape(num_rows, -1), axis=1)
    values = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    starts = np.maximum(positions - width + 1, 0)
    is_repeat = values[:, 1:] == values[:, :-1]
    np.maximum(starts[:, 1:], (positions[:, :-1] + 1) * is_repeat, out=starts[:, 1:])
    row_offsets = np.arange(num_rows)[:, None] * length
    counts = arrays.count_covering_intervals(
        (row_offsets + starts).ravel(),
        (row_offsets + positions + 1).ravel(),
        num_rows * length,
    )
    return counts.reshape(num_rows, length)[:, : length - width + 1]
