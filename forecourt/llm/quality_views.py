"""Feature extraction for the two disjoint co-training views: text content and page metadata."""

from itertools import pairwise

import numpy as np
import zstandard

from forecourt.llm.arrays import lengths_to_row_indices
from forecourt.llm.shingles import byte_class_mask

_TRIGRAM_BITS = 9
N_CATEGORY_BUCKETS = 64

_BYTE_CLASSES = np.column_stack(
    [
        byte_class_mask(pattern)
        for pattern in (
            rb"\n",
            rb"\s",
            rb"[A-Z]",
            rb"[0-9]",
            rb"[.,;:]",
            rb"[^\w\s.,;:\x80-\xFF]",
            rb"[\x80-\xFF]",
        )
    ]
).astype(np.float64)

# The number of features in each view.
VIEW_WIDTHS = {
    "content": 2**_TRIGRAM_BITS + 2,
    "metadata": _BYTE_CLASSES.shape[1] + 3 + N_CATEGORY_BUCKETS,
}


def extract_content_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square roots of hashed byte-trigram frequencies and two repetition features."""
    lengths = np.diff(offsets)
    rows = lengths_to_row_indices(lengths)
    data_u32 = data.astype(np.uint32)
    buckets = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * 0x9E3779B1 >> (32 - _TRIGRAM_BITS)
    in_same_doc = rows[:-2] == rows[2:]
    counts = _count_matrix(
        rows[2:][in_same_doc], buckets[in_same_doc], len(lengths), 2**_TRIGRAM_BITS
    )
    frequencies = counts / np.maximum(lengths - 2, 1)[:, None]
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [
            len(compressor.compress(data[start:stop]))
            for start, stop in pairwise(offsets)
        ]
    )
    repetition = [
        np.log((lengths + 1) / compressed_sizes).clip(0),
        np.square(frequencies).sum(axis=1) ** 0.5,
    ]
    return np.column_stack([np.sqrt(frequencies), *repetition]).astype(np.float16)


def extract_metadata_features(
    data: np.ndarray, offsets: np.ndarray, categories: np.ndarray
) -> np.ndarray:
    """Return size, layout and category features; ``categories`` has a row of buckets per page."""
    lengths = np.diff(offsets)
    n_docs = len(lengths)
    class_counts = (
        _count_matrix(lengths_to_row_indices(lengths), data, n_docs, 256)
        @ _BYTE_CLASSES
    )
    log_sizes = np.log1p(
        [
            lengths,
            lengths / (class_counts[:, 0] + 1),
            lengths / (class_counts[:, 1] + 1),
        ]
    ).T
    rows = np.repeat(np.arange(n_docs), categories.shape[1])
    category_counts = _count_matrix(
        rows, categories.ravel(), n_docs, N_CATEGORY_BUCKETS
    )
    # Scale the feature groups to similar variance so that one regularization penalty suits all.
    sqrt_frequencies = np.sqrt(class_counts / np.maximum(lengths, 1)[:, None])
    return np.hstack(
        [4 * sqrt_frequencies, log_sizes / 4, category_counts / 16]
    ).astype(np.float16)


def _count_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    counts = np.bincount(rows * n_columns + columns, minlength=n_rows * n_columns)
    return counts.reshape(n_rows, n_columns)
