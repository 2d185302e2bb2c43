"""Content-defined anchors (minimizers): identical windows get the same anchor at any position."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from forecourt.llm.arrays import splitmix64, run_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = splitmix64(np.arange(1, 257, dtype=np.uint64))
_SLICE_SIZE = 2**16


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share the same anchor position."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``length`` 64-bit codes."""
    powers, inverse_powers = _base_powers(1 << len(codes).bit_length())
    prefix_sums = np.cumulative_sum(codes * powers[: len(codes)], include_initial=True)
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * inverse_powers[: len(window_sums)]


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, length: int
) -> AnchorRuns:
    """Anchor each window of each row at the minimum hash of its ``length``-byte substrings.

    Starts and stops are window indices relative to their row. Long rows are processed in slices.
    """
    runs = [np.empty((3, 0), np.int64)]
    for slice_start in range(0, len(data) - window + 1, _SLICE_SIZE):
        hashes = rolling_hashes(
            _BYTE_CODES[data[slice_start : slice_start + _SLICE_SIZE + window - 1]],
            length,
        )
        position_mask = np.uint64(2 ** (_SLICE_SIZE + window).bit_length() - 1)
        tagged_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = sliding_min(tagged_hashes, window - length + 1)
        starts = run_offsets(minima)[:-1]
        positions = (minima[starts] & position_mask).astype(np.int64)
        runs.append(
            np.stack(
                [
                    starts + slice_start,
                    positions + slice_start,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    runs = np.hstack(runs)
    starts, positions, anchors = runs[:, run_offsets(runs[1])[:-1]]

    # A window within a row has its anchor in that row. Drop windows that cross a row boundary.
    rows = np.searchsorted(offsets, positions, side="right") - 1
    stops = np.minimum(np.append(starts, len(data))[1:], offsets[rows + 1] - window + 1)
    starts = np.maximum(starts, offsets[rows])
    non_empty = starts < stops
    row_starts = offsets[rows[non_empty]]
    return AnchorRuns(
        rows[non_empty],
        starts[non_empty] - row_starts,
        stops[non_empty] - row_starts,
        anchors[non_empty],
    )


@cache
def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(n, base, np.uint64)) for base in bases)
