"""Varint encoding for lists of non-negative integers: seven payload bits and one continuation bit per byte."""

import numpy as np
import pyarrow as pa

from tracklace.llm.arrays import get_bytes_and_offsets

PAYLOAD_BITS = 7
CONTINUATION_BIT = 1 << PAYLOAD_BITS


def encode(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ``numbers`` as varints, returning one binary value per slice between consecutive ``offsets``."""
    n_bytes = np.ones(len(numbers), np.int64)
    for n_bits in range(
        PAYLOAD_BITS, int(numbers.max(initial=0)).bit_length(), PAYLOAD_BITS
    ):
        n_bytes += numbers >= 1 << n_bits
    byte_offsets = np.append(0, np.cumsum(n_bytes))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(numbers):
        continued = np.flatnonzero(numbers >= CONTINUATION_BIT)
        data[positions] = numbers & (CONTINUATION_BIT - 1)
        data[positions[continued]] |= CONTINUATION_BIT
        numbers = numbers[continued] >> PAYLOAD_BITS
        positions = positions[continued] + 1
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode(values: pa.Array) -> np.ndarray:
    """Decode the varints in ``values`` into one flat array."""
    data, _ = get_bytes_and_offsets(values)
    positions = np.append(0, np.flatnonzero(data < CONTINUATION_BIT) + 1)[:-1]
    numbers = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    shift = 0
    while len(positions):
        numbers[pending] |= (data[positions] & (CONTINUATION_BIT - 1)).astype(
            np.int64
        ) << shift
        continued = np.flatnonzero(data[positions] >= CONTINUATION_BIT)
        positions = positions[continued] + 1
        pending = pending[continued]
        shift = shift + PAYLOAD_BITS
    return numbers
