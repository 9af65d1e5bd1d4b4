"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm import arrays

BITS = 64
_ALL_LANES = np.uint64(2**BITS - 1)
_LANES_BELOW = np.array([(1 << lanes) - 1 for lanes in range(BITS + 1)], np.uint64)
# Number of fingerprint-to-block comparisons held in memory at once.
_BATCH_SIZE = 1 << 14
# Number of bit planes processed between checks for blocks that can be pruned.
_STRIDE = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find index pairs (i, j), with j in [starts[i], ends[i]), within Hamming distance `radius`.

    Pairs are yielded in batches of bounded size.
    """
    planes = _to_bit_planes(fingerprints)
    probes = np.flatnonzero(ends > starts)
    block_counts = (ends[probes] - 1) // BITS - starts[probes] // BITS + 1
    split_points = np.flatnonzero(np.diff(np.cumsum(block_counts) // _BATCH_SIZE)) + 1
    for batch, sizes in zip(
        np.split(probes, split_points), np.split(block_counts, split_points)
    ):
        probe, block = np.repeat(batch, sizes), arrays.concat_ranges(
            starts[batch] // BITS, sizes
        )
        low, high = (
            np.clip(bounds[probe] - block * BITS, 0, BITS) for bounds in (starts, ends)
        )
        lanes = _LANES_BELOW[high] & ~_LANES_BELOW[low]
        matches, lanes = _filter_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        row, lane = np.nonzero(_bits(lanes))
        yield probe[matches[row]], block[matches[row]] * BITS + lane


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    `planes[b, k]` holds bit `b` of the 64 fingerprints in block `k`, one per lane.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    transposed = np.ascontiguousarray(_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with at least one lane within the radius.

    Each lane counts differing bits in a bit-sliced counter, initialized to overflow once the count
    exceeds the radius. A carry-save adder accumulates two planes at a time.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = (1 << num_digits) - 1 - radius
    counter = [
        np.full_like(lanes, _ALL_LANES * (bias >> digit & 1))
        for digit in range(num_digits)
    ]
    indices = np.arange(len(lanes))
    for start_bit in range(0, BITS, _STRIDE):
        for bit in range(start_bit, start_bit + _STRIDE, 2):
            diff_a, diff_b = (
                planes[b, blocks] ^ (probes >> b & 1) * _ALL_LANES
                for b in (bit, bit + 1)
            )
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | counter[0] & partial_sum
            counter[0] ^= partial_sum
            for digit in range(1, num_digits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        indices, probes, blocks, lanes, *counter = (
            values[active] for values in (indices, probes, blocks, lanes, *counter)
        )
    return indices, lanes
