"""Vectorised 64-bit fingerprints of words and word sequences, deterministic across machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit integers, so every output bit depends on every input bit."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(fingerprints: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """Hash each fingerprint together with the 64-bit value that follows it."""
    return mix(fingerprints * GOLDEN_GAMMA + np.asarray(following).view(np.uint64))


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def word_fingerprints(
    texts: pa.Array, lower_ascii: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word fingerprints and each text's offset into them."""
    data, text_offsets = ragged.flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    if lower_ascii:
        data = data + (data - ord("A") < 26).view(np.uint8) * 32
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = eight_byte_view(data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return combine(
            remaining_bytes.view(np.uint64),
            blocks[positions] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip"),
        )

    fingerprints = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) // 8
    rows, block_indices = ragged.expand(tail_block_counts)
    word_indices = long_words[rows]
    byte_offsets = 8 * block_indices + 8
    tail_hashes = hash_blocks(
        starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
    )
    fingerprints[long_words] += ragged.row_sums(
        tail_hashes, ragged.lengths_to_offsets(tail_block_counts)
    )
    return fingerprints, np.searchsorted(starts, text_offsets)


def sliding_reduce(values: np.ndarray, window_size: int, reducer=combine) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values with ``reducer``, in a logarithmic number of passes.

    The merged sub-windows may overlap, which is safe for fingerprints and minima.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values


class SubstringHasher:
    """Polynomial rolling hash that uses prefix sums to fingerprint any byte range in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        inverse = np.uint64(pow(int(_SECOND_MULTIPLIER), -1, 1 << 64))
        self._inverse_powers = np.cumprod(np.broadcast_to(inverse, len(data) + 1))
        self._sums = np.cumprod(np.broadcast_to(_SECOND_MULTIPLIER, len(data) + 1))
        self._sums[1:] *= mix(np.arange(256)).take(data)
        np.cumsum(self._sums, out=self._sums)

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each byte range. The hashes must be mixed before use."""
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
