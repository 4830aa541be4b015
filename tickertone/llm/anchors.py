"""Minimizer sampling of suffixes for a sparse suffix array, guaranteed to cover every long repeat.

Each window of the minimum repeat length selects an *anchor*: the minimizer among its leading positions.
Equal windows select the same anchor, and neighbouring windows share it. The bytes starting at an anchor, its
*phrase*, determine which later anchor is its successor. The phrases in that chain that are contained in all of
the anchor's windows form its *core*. Equal windows therefore have equal cores, built from equal phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickertone.llm import batches, hashing, ragged

# A core has at most ``2 ** DOUBLINGS`` phrases, regardless of the text.
DOUBLINGS = 3

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SamplingParams:
    """Sampling parameters derived from the target repeat ``lengths``."""

    lengths: tuple[int, ...]

    @property
    def choices(self) -> int:
        """Number of leading positions in a window that are candidates for its anchor."""
        return min(self.lengths) // 4

    @property
    def stride(self) -> int:
        """Offset from an anchor to the start of the window that selects its successor."""
        return -(-self.choices // 4)

    @property
    def phrase_bytes(self) -> int:
        """Number of bytes needed to determine the successor, as positions are compared by their first eight bytes."""
        return self.stride + self.choices + 7

    @property
    def core_bytes(self) -> int:
        """Number of bytes that every window is guaranteed to contain, starting at its anchor."""
        return min(self.lengths) - self.choices + 1


def _minimizers(blocks: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each minimizer position (lowest eight-byte hash, leftmost on ties) and the first window to select it."""
    anchors = [np.empty(0, np.int64)]
    windows = [np.empty(0, np.int64)]
    for start in range(0, len(blocks) - window_size + 1, batches.SLICE_BYTES // 4):
        keys = (
            blocks[start : start + batches.SLICE_BYTES // 4 + window_size - 1]
            * hashing.GOLDEN_GAMMA
        )
        keys &= ~_LOW_32_BITS_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        min_keys = hashing.sliding_reduce(keys, window_size, np.minimum)
        run_starts = ragged.run_offsets(min_keys)[:-1]
        anchors.append(
            (min_keys[run_starts] & _LOW_32_BITS_MASK).view(np.int64) + start
        )
        windows.append(run_starts + start)
    anchors = np.concatenate(anchors)
    windows = np.concatenate(windows)
    unique_indices = ragged.run_offsets(anchors)[:-1]
    return anchors[unique_indices], windows[unique_indices]


class Anchors:
    """The anchors of a batch of texts, as offsets into the batch's byte buffer ``data``.

    The anchor at ``position`` in text ``row`` has the fingerprint ``phrase``. It covers the minimum-length
    windows starting from ``first`` to ``last``. This range may be empty near the end of the text.

    A tandem repeat of a short string has an anchor in every period. Windows in the interior of such a run
    duplicate those of its first period, so their anchors are dropped. The entire run counts as a repeat
    and is listed in ``periodic_runs`` by row, start and end.
    """

    def __init__(self, texts: pa.Array, sampling: SamplingParams) -> None:
        self._sampling = sampling
        self.data, self.offsets = ragged.flatten_bytes(texts)
        blocks = hashing.eight_byte_view(self.data)
        self._minimizers, self._first_windows = position, first = _minimizers(
            blocks, sampling.choices
        )
        last = np.minimum(np.append(first, len(self.data))[1:] - 1, position)
        row = np.searchsorted(self.offsets, position, "right") - 1
        in_bounds = (last >= self.offsets[row]) & (
            position + sampling.phrase_bytes <= self.offsets[row + 1]
        )
        position = position[in_bounds]
        row = row[in_bounds]
        first = first[in_bounds]
        last = last[in_bounds]
        phrase_hash = np.zeros(len(row), np.uint64)
        for offset in (
            *range(0, sampling.phrase_bytes - 8, 8),
            sampling.phrase_bytes - 8,
        ):
            phrase_hash = hashing.combine(phrase_hash, blocks[position + offset])

        runs = ragged.run_offsets(phrase_hash, row)
        margin = 2 * max(sampling.lengths)
        mask = np.ones(len(row), bool)
        is_long = position[runs[1:] - 1] - position[runs[:-1]] > 2 * margin
        run_starts = runs[:-1][is_long]
        run_ends = runs[1:][is_long] - 1
        for start, stop in np.searchsorted(
            position, [position[run_starts] + margin, position[run_ends] - margin]
        ).T:
            mask[start:stop] = False
        self.periodic_runs = (
            row[run_starts],
            position[run_starts],
            position[run_ends] + sampling.phrase_bytes,
        )
        self.position = position[mask]
        self.row = row[mask]
        self.phrase = phrase_hash[mask]
        self.first = np.maximum(first[mask], self.offsets[self.row])
        self.last = np.minimum(
            last[mask], self.offsets[self.row + 1] - min(sampling.lengths)
        )

    def cores(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one column of core phrase offsets per selected anchor, padded by repeating the last offset."""
        sampling = self._sampling
        chain = [self.position[indices]]
        end = np.minimum(
            chain[0] + sampling.core_bytes, self.offsets[self.row[indices] + 1]
        )
        active = np.arange(len(end))
        for _ in range(2**DOUBLINGS - 1):
            window = chain[-1][active] + sampling.stride
            successor = self._minimizers[
                np.searchsorted(self._first_windows, window, "right") - 1
            ]
            in_bounds = successor + sampling.phrase_bytes <= end[active]
            active = active[in_bounds]
            chain.append(chain[-1].copy())
            chain[-1][active] = successor[in_bounds]
        return np.stack(chain)
