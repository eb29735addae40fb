"""Bit-sliced Hamming distance comparison of one fingerprint against 64 others at a time.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, packed 64 per word. Each
group of 64 is a *block*, and each position within it is a *lane*. A block's distances are accumulated in bit-sliced
counters, with one word per counter bit.
"""

import numpy as np

from tracklace.arrays import positions_within_groups, slice_by_size

BITS = LANES = 64
LANE_PREFIX_MASKS = np.array(
    [2**lane - 1 for lane in range(LANES + 1)], dtype=np.uint64
)

BLOCKS_PER_BATCH = 16_384
PLANES_BETWEEN_CHECKS = 8


def cluster_by_hamming_distance(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Cluster fingerprints by comparing each with those after it, up to its exclusive end index in ``stops``.

    Pairs within Hamming distance ``radius`` are connected. Returns the smallest index in each fingerprint's connected
    component, so the output has one edge per fingerprint even when all pairs match.
    """
    planes = _to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    roots = indices.copy()
    first_blocks = (indices + 1) // LANES
    n_blocks = np.where(stops > indices + 1, (stops - 1) // LANES - first_blocks + 1, 0)
    for batch in slice_by_size(n_blocks, BLOCKS_PER_BATCH):
        query_indices = np.repeat(indices[batch], n_blocks[batch])
        blocks = first_blocks[query_indices] + positions_within_groups(n_blocks[batch])
        stop_mask, skip_mask = (
            LANE_PREFIX_MASKS.take(end - blocks * LANES, mode="clip")
            for end in (stops[query_indices], query_indices + 1)
        )
        matches, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[query_indices], blocks, stop_mask & ~skip_mask, radius
        )
        hits, lane_indices = np.nonzero(_unpack_bits(lane_masks))
        roots = _union_components(
            roots,
            query_indices[matches[hits]],
            blocks[matches[hits]] * LANES + lane_indices,
        )
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block, and return the matching query indices and lane masks.

    The counters are initialised to overflow exactly when a distance exceeds ``radius``. An overflow deactivates the
    lane, and blocks with no active lanes are pruned early.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(queries), LANE_PREFIX_MASKS[LANES * (bias >> i & 1)])
        for i in range(counter_width)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -((queries >> np.uint64(b)) & np.uint64(1))
            for b in (bit, bit + 1)
        )
        # A carry-save adder sums two difference planes at once, leaving a single carry to propagate.
        partial_sum = diff_a ^ diff_b
        counter_bits[0], carry = counter_bits[0] ^ partial_sum, (diff_a & diff_b) | (
            counter_bits[0] & partial_sum
        )
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks, *counter_bits = (
                array[active]
                for array in (indices, queries, blocks, lane_masks, *counter_bits)
            )
    return indices, lane_masks


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of each ``(src, dst)`` pair. ``roots`` is fully path-compressed on input and output."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
