"""Tokenize batches of texts into hashed words and word shingles."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from forecourt.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
)

# Word hashes are already well mixed, so any large odd number works as the polynomial hash base.
_SHINGLE_HASH_BASE = 0x9E3779B97F4A7C15


def byte_class_mask(pattern: bytes) -> np.ndarray:
    """Return a 256-element boolean mask of the byte values that match a regular expression."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


IS_NON_WHITESPACE_BYTE = byte_class_mask(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """A tokenized batch. ``starts`` and ``stops`` are byte offsets into the concatenated texts."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray = IS_NON_WHITESPACE_BYTE,
) -> Words:
    """Split texts into maximal runs of ``word_mask`` bytes, ASCII-lowercased and hashed to 64 bits."""
    text = data.tobytes()
    is_word_byte = np.frombuffer(text.translate(word_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = _hash_ranges(text.lower(), starts, stops)
    return Words(starts, stops, hashes, np.searchsorted(starts, offsets))


def _hash_ranges(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte blocks, salting each with its distance from the end."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))

    def hash_blocks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = (ends - positions).view(np.uint64)
        return splitmix64(
            (uint64_view[positions] << 8 * (8 - np.minimum(remaining, 8)))
            + splitmix64(remaining)
        )

    hashes = hash_blocks(starts, stops)
    long_ranges = np.flatnonzero(stops - starts > 8)
    n_tail_blocks = (stops[long_ranges] - starts[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[range_ids] + 8 * concat_ranges(np.ones_like(long_ranges), n_tail_blocks),
        stops[range_ids],
    )
    hashes[long_ranges] = splitmix64(
        hashes[long_ranges] + row_sums(tail_hashes, lengths_to_offsets(n_tail_blocks))
    )
    return hashes


def shingles(
    words: Words, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of each word range, in order, and the per-range offsets.

    A range with fewer than ``width`` words produces one shingle; an empty range produces none.
    """
    n_words = stops - starts
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingle_starts = concat_ranges(starts, counts)
    range_lengths = np.repeat(n_words, counts)
    padded = np.pad(words.hashes, (0, width))
    values = np.zeros(len(shingle_starts), np.uint64)
    for shift in range(width):
        values *= _SHINGLE_HASH_BASE
        values += padded[shift:][shingle_starts] * (shift < range_lengths)
    return splitmix64(values), lengths_to_offsets(counts)


def shingle_sets(
    words: Words, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingles``, but sorted and deduplicated per range, as signed integers for Spark."""
    values, offsets = shingles(words, starts, stops, width)
    values = values.view(np.int64)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    distinct_indices = run_offsets(values, lengths_to_row_indices(np.diff(offsets)))[
        :-1
    ]
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
