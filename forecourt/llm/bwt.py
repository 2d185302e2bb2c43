"""Burrows-Wheeler transforms (BWT) of string shards, merged by interleave refinement.

The merge follows Holt and McMillan (2014). After iteration ``h``, the suffixes of all shards are
grouped into blocks that share their first ``h`` symbols. The iteration in which a block boundary
appears gives the longest common prefix (LCP) across it (Egidi and Manzini, 2017). Only blocks that
have just gained a boundary can produce another (Beller et al., 2013), so each iteration processes
only those. Suffixes from different shards are never compared or sorted together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import (
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    sorted_unique,
)

# Symbol encoding: 0 is end-of-shard padding, 1 is the string terminator, and byte b is b + 2.
_TERMINATOR, _FIRST_BYTE, _N_SYMBOLS = 1, 2, 258
_SYMBOL_BITS = 9
_ROW_BITS = 32


@dataclass(frozen=True)
class Shard:
    """The BWT of a collection of strings, with one row per suffix in sorted order."""

    positions: np.ndarray
    """Byte offset at which each row's suffix starts."""
    before: np.ndarray
    """The BWT itself: the symbol preceding each row's suffix."""
    occurrences: np.ndarray
    """Sorted (preceding symbol, row) pairs, each packed into one integer."""

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Shard":
        symbols = np.insert(
            data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _TERMINATOR
        )
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        rows = np.argsort(bwt, kind="stable")
        is_byte = symbols != _TERMINATOR
        positions = (np.cumsum(is_byte, dtype=np.int32) - is_byte)[suffix_array]
        return cls(positions, bwt, bwt[rows].astype(np.int64) << _ROW_BITS | rows)

    def step_back(self, symbols: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
        """Apply the LF mapping: return the rank of each row's suffix with its symbol prepended."""
        return np.searchsorted(self.occurrences, symbols << _ROW_BITS | rows)


@dataclass(frozen=True)
class MergedShards:
    """The merged row order of several shards, sorted up to a given prefix depth."""

    interleave: np.ndarray
    """Source shard of each merged row. Row order within each shard is preserved."""
    common_prefix: np.ndarray
    """LCP length in bytes at each row boundary, including both ends, capped at the depth."""


@dataclass(frozen=True)
class ShardRepeats:
    """Occurrences of repeated substrings in one shard of a merge."""

    positions: np.ndarray
    """Byte offset of each occurrence within the shard."""
    blocks: np.ndarray
    """Block id of each occurrence. Ids are equal if and only if the substrings are equal."""


def merge(shards: Sequence[Shard], depth: int) -> MergedShards:
    """Interleave the shards by the first ``depth`` symbols of their suffixes."""
    n_rows = sum(len(shard.before) for shard in shards)
    lcp = np.full(n_rows + 1, depth, np.min_scalar_type(depth))
    lcp[0] = 0
    shard_offsets = np.zeros((len(shards), n_rows + 1), np.int32)

    # Each column of ``low`` and ``high`` is one block, holding its row interval in every shard.
    low, high = _initial_blocks(shards)
    for prefix_length in range(depth):
        boundaries = high.sum(axis=0)
        new_blocks = np.flatnonzero(lcp[boundaries] == depth)
        if not len(new_blocks):
            break
        low = low.take(new_blocks, axis=1)
        high = high.take(new_blocks, axis=1)
        boundaries = boundaries[new_blocks]
        lcp[boundaries] = prefix_length
        shard_offsets[:, boundaries] = high
        low, high = _refine_blocks(shards, low, high)

    block_sizes = np.diff(shard_offsets[:, lcp < depth]).T
    shard_ids = np.tile(np.arange(len(shards), dtype=np.int16), len(block_sizes))
    return MergedShards(np.repeat(shard_ids, block_sizes.ravel()), lcp)


def find_repeats(shards: Sequence[Shard], length: int) -> list[ShardRepeats]:
    """Return each shard's ``length``-byte substrings that occur more than once across all shards."""
    merged = merge(shards, length)
    is_match = merged.common_prefix == length
    is_repeated = is_match[:-1] | is_match[1:]
    block_ids = np.cumsum(~is_match[:-1], dtype=np.int32)
    shard_masks = (merged.interleave == shard_id for shard_id in range(len(shards)))
    return [
        ShardRepeats(shard.positions[is_repeated[mask]], block_ids[mask & is_repeated])
        for shard, mask in zip(shards, shard_masks, strict=True)
    ]


def _initial_blocks(shards: Sequence[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """Create one block per first byte, and one per terminator since matches cannot span them."""
    symbols = np.arange(_FIRST_BYTE, _N_SYMBOLS + 1)
    byte_boundaries = np.stack([shard.step_back(symbols, 0) for shard in shards])
    n_strings = byte_boundaries[:, :1]
    string_offsets = np.cumsum(n_strings, axis=0) - n_strings
    boundaries = np.hstack(
        [
            np.clip(np.arange(n_strings.sum()) - string_offsets, 0, n_strings),
            byte_boundaries,
        ]
    )
    return boundaries[:, :-1], boundaries[:, 1:]


def _refine_blocks(
    shards: Sequence[Shard], low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Left-extend each block by every distinct byte that precedes one of its rows."""
    pairs = [
        shard.before[concat_ranges(starts, sizes)].astype(np.int64) << _ROW_BITS
        | lengths_to_row_indices(sizes)
        for shard, starts, sizes in zip(shards, low, high - low, strict=True)
    ]
    pairs = sorted_unique(np.concatenate(pairs))
    pairs = pairs[np.searchsorted(pairs, _FIRST_BYTE << _ROW_BITS) :]
    symbols = pairs >> _ROW_BITS
    block_ids = pairs & (2**_ROW_BITS - 1)

    def apply_lf_mapping(rows: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                shard.step_back(symbols, rows[i][block_ids])
                for i, shard in enumerate(shards)
            ]
        )

    return apply_lf_mapping(low), apply_lf_mapping(high)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build one shard's suffix array by prefix doubling, re-sorting only tied suffixes."""
    n = len(symbols)
    depth = 63 // _SYMBOL_BITS
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + n]

    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int32)
    slots = tied_suffixes = np.arange(n)
    while len(tied_suffixes):
        sort_order = np.argsort(keys)
        suffix_array[slots] = tied_suffixes = tied_suffixes[sort_order]
        run_bounds = run_offsets(keys[sort_order])
        run_lengths = np.diff(run_bounds)
        rank[tied_suffixes] = new_ranks = np.repeat(
            slots[run_bounds[:-1]] + 1, run_lengths
        )
        still_tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        slots = slots[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = new_ranks[still_tied] << _ROW_BITS | rank[tied_suffixes + depth]
        depth *= 2
    return suffix_array
