"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from tillhouse.llm import arrays


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the item labels that maximise each sequence's total score minus `penalty` per label switch.

    `scores` has one row per label and one column per item; `offsets` gives the sequence boundaries.
    A score of -inf excludes a label, but every item needs at least one finite score. Ties prefer
    keeping the current label, then the lower label.
    """
    relative_scores = _forward(scores, offsets, penalty)
    indices = np.arange(scores.shape[1], dtype=np.int32)
    # An optimal path switches to a label just after it last trailed the best score by more than `penalty`.
    segment_starts = np.maximum.accumulate(
        np.where(relative_scores < -penalty, indices + 1, 0), axis=1
    )

    labels = np.zeros(len(indices), np.int64)
    sequence_starts, ends = offsets[:-1], offsets[1:]
    while (is_active := ends > sequence_starts).any():
        sequence_starts = sequence_starts[is_active]
        ends = ends[is_active]
        best_labels = relative_scores[:, ends - 1].argmax(axis=0)
        starts = np.maximum(segment_starts[best_labels, ends - 1], sequence_starts)
        labels[arrays.concat_ranges(starts, ends - starts)] = np.repeat(
            best_labels, ends - starts
        )
        ends = starts
    return labels


def _forward(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Compute the best path score ending at each item and label, relative to that item's best score.

    Items are packed in time-major order, longest sequence first, so that each step advances all
    active sequences at once.
    """
    lengths = np.diff(offsets)
    steps = arrays.concat_ranges(0, lengths)
    active_counts = np.bincount(steps)
    step_starts = arrays.sizes_to_offsets(active_counts)
    packed_indices = step_starts[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    lattice = np.empty_like(scores)
    lattice[:, packed_indices] = scores

    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, count in zip(step_starts.tolist(), active_counts.tolist()):
        current = lattice[:, start : start + count]
        current += np.maximum(previous[:, :count], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return lattice.take(packed_indices, axis=1)
