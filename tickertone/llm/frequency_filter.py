"""A log-frequency Bloom filter (Talbot and Osborne, *Smoothed Bloom Filter Language Models*, 2007).

Counts are quantized on a log scale and the codes are unary-encoded: the filter stores ``(key, 1)``, ``(key, 2)``
and so on up to the code. A lookup probes until the first miss, so it never underestimates the code.
"""

from __future__ import annotations

import numpy as np

from tickertone.llm import hashing, ragged

# Each entry sets two random three-bit masks in a single 64-bit word, so a probe needs only one memory access.
_BITS_PER_ENTRY = 16
_THREE_BIT_MASKS = np.bitwise_or.reduce(
    1 << (hashing.mix(np.arange(3 << 12)) & 63).reshape(3, -1)
)
# Per-probe false positive rate for this layout.
FALSE_POSITIVE_RATE = 0.0042

_SHORT_CODE = 2
_KEYS_PER_SLICE = 1 << 14


class LogScale:
    """Log-scale count quantizer. Code 0 means zero, small counts are exact, and later levels grow by a factor of ``base``."""

    def __init__(self, base: float) -> None:
        self.levels = np.unique(
            np.append(0, np.rint(base ** np.arange(np.log(2.0**50) / np.log(base))))
        )
        self._borders = np.sqrt(self.levels[:-1] * self.levels[1:])

    def codes(self, counts: np.ndarray) -> np.ndarray:
        """Return the code of the nearest quantization level for each count."""
        return np.searchsorted(self._borders, counts)


def _probe_indices_and_masks(
    keys: np.ndarray, codes: np.ndarray | int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and bit mask for each (key, code) pair."""
    hashes = (keys + np.asarray(codes).view(np.uint64)) * hashing.GOLDEN_GAMMA
    hashes ^= hashes >> 32
    hashes *= hashing.GOLDEN_GAMMA
    masks = _THREE_BIT_MASKS.take(
        hashes.view(np.int64) >> 24 & 4095
    ) | _THREE_BIT_MASKS.take(hashes.view(np.int64) >> 12 & 4095)
    return ((hashes >> 36) * num_words >> 28).view(np.int64), masks


def _split_into_slices(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, len(values) // _KEYS_PER_SLICE + 1)


def build_filter(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Build a filter that stores a code for each hashed key, using two bytes per unary entry."""
    bloom = np.zeros(int(codes.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    nonzero_indices = np.flatnonzero(codes)
    for chunk in _split_into_slices(nonzero_indices):
        rows, entry_codes = ragged.expand_ranges(1, codes.take(chunk))
        word_indices, masks = _probe_indices_and_masks(
            keys.take(chunk).take(rows), entry_codes, len(bloom)
        )
        bloom[word_indices] |= masks
        # With duplicate indices, fancy assignment keeps only the last write, so reapply the lost updates.
        lost_updates = np.flatnonzero(masks & ~bloom.take(word_indices))
        np.bitwise_or.at(bloom, word_indices[lost_updates], masks[lost_updates])
    return bloom


def _might_contain(
    bloom: np.ndarray, keys: np.ndarray, codes: np.ndarray | int
) -> np.ndarray:
    word_indices, masks = _probe_indices_and_masks(keys, codes, len(bloom))
    return bloom.take(word_indices) & masks == masks


def _read_long_codes(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Read the codes of keys that matched up to ``_SHORT_CODE``, probing more codes per pass as fewer keys remain."""
    codes = np.full(len(keys), _SHORT_CODE)
    active = np.arange(len(keys))
    code = _SHORT_CODE
    while len(active):
        probe_codes = (
            code + 1 + np.arange(min(code, _KEYS_PER_SLICE // len(active) + 1))
        )
        consecutive_hits = np.logical_and.accumulate(
            _might_contain(bloom, keys[active], probe_codes[:, None])
        )
        codes[active] += consecutive_hits.sum(axis=0)
        active = active[consecutive_hits[-1]]
        code = code + len(probe_codes)
    return codes


def read_codes(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's code, which is its number of consecutive probe hits.

    Keys with long codes are frequent and recur in the input, so they are deduplicated before further probing.
    """
    codes = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    for code in range(1, _SHORT_CODE + 1):
        hits = np.flatnonzero(
            np.concatenate(
                [
                    _might_contain(bloom, chunk, code)
                    for chunk in _split_into_slices(keys)
                ]
            )
        )
        keys, active = keys.take(hits), active.take(hits)
        codes[active] = code
    unique_keys, inverse = ragged.unique_with_inverse(keys)
    codes[active] = _read_long_codes(bloom, unique_keys).take(inverse)
    return codes
