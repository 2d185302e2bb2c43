r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

This is a vectorized equivalent of the standard GPT-2 pattern, using arrays of character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
from tokenizers import Regex, normalizers

from forecourt.llm.arrays import concat_ranges, run_offsets

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer that treats each special token in ``specials`` as a separate word."""

    specials: tuple[bytes, ...]
    classes: np.ndarray
    class_lengths: np.ndarray

    @classmethod
    def with_specials(cls, special_tokens: tuple[bytes, ...]) -> "Splitter":
        return cls(special_tokens, *_character_classes())

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word byte offsets for valid UTF-8 texts. Every byte is in exactly one word."""
        code_points = _code_points(data.tobytes().decode())
        n = len(code_points)
        char_classes = np.repeat(self.classes, self.class_lengths)[code_points]
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        special_spans = np.searchsorted(
            char_offsets, self._special_spans(data.tobytes(), offsets)
        )
        is_boundary = np.zeros(n + 3, bool)
        is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[
            special_spans
        ] = True

        is_word_start = is_boundary[: n + 1].copy()
        is_word_start[1:n] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word; a space becomes the word's prefix.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_boundary[1:n]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:n])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True

        is_word_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return char_offsets[is_word_start]

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if any(token in data for token in self.specials):
            longest_first = sorted(self.specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            spans = [
                m.span()
                for start, stop in pairwise(offsets)
                for m in pattern.finditer(data, start, stop)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of every code point, run-length encoded.

    Regex engines follow different Unicode versions, so this uses the engine from the tokenizers
    library, whose token ids we need to match.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[_code_points(matching_chars)] = char_class
    runs = run_offsets(classes)
    return classes[runs[:-1]], np.diff(runs)
