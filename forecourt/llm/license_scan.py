"""Finding licence notices by matching statistics against a suffix automaton of their words.

A text streams through the automaton of all templates at once, which gives the longest match that
ends at each word. Long matches that follow one another in both text and template are chained, so
that a notice is recognised although names were filled in or words changed. A chain that covers
enough of its template is reported as a span. Base phrases are reported wherever they stand whole.

Words are runs of anything but ASCII blanks, controls and punctuation, with A to Z in lower case,
compared by their 64-bit hashes. The scan is one pass without a shuffle.

Odd input: every row gets one result, whatever its id. A null text has no words and no labels. Of
equally good chains the earlier counts. Other columns are not read. Long texts are scanned whole.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.errors import InputError
from forecourt.llm.arrays import from_binary
from forecourt.llm.documents import texts_of
from forecourt.llm.license_templates import BASE_PHRASES, TEMPLATES
from forecourt.llm.shingles import Words, byte_class, split_words
from forecourt.llm.suffix_automaton import SuffixAutomaton
from forecourt.llm.workers import map_chunks

IN_WORD = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# Templates with fewer words name a licence or its version, and every word matters.
_MIN_TOLERANT_WORDS = 12

_FOUND = "array<struct<label: string, start: long, stop: long, coverage: double>>"
_FOUND_TYPE = pa.list_(
    pa.struct(
        {"label": "string", "start": "int64", "stop": "int64", "coverage": "float64"}
    )
)


class Found(NamedTuple):
    """The words ``start .. stop`` of a text, and the share of the template's words among them."""

    label: str
    start: int
    stop: int
    coverage: float


class _Chain(NamedTuple):
    covered: int
    start: int
    stop: int
    template_stop: int


class LicenseScanner:
    """Chains matches of ``min_match`` words or more across gaps of up to ``max_gap`` words."""

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.75,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in (*phrases, *templates)]
        self._n_phrases = len(phrases)
        words = _words_of(
            pa.array([wording for _, wording in (*phrases, *templates)], pa.string())
        )
        self._sizes = np.diff(words.offsets).tolist()
        if min(self._sizes, default=0) < 1 or min_match < 2:
            raise InputError(
                "every phrase and template needs a word, and a match needs two"
            )

        self._vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        sequences = [tokens[a:b].tolist() for a, b in pairwise(words.offsets)]
        self._automaton = SuffixAutomaton(sequences)
        self._lone_words = [s[0] for s in sequences if len(s) == 1]
        self._pairs = [
            a * len(self._vocabulary) + b for s in sequences for a, b in pairwise(s)
        ]
        # For each state, the exact wordings with which its longest part ends.
        self._completed = [
            [
                no
                for no, _, matched in self._automaton.places(state, length, 1)
                if matched == self._sizes[no] and not self._is_tolerant(no)
            ]
            for state, length in enumerate(self._automaton.lengths)
        ]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``n_words``, and the ``phrases`` and ``notices`` found in order."""
        schema = f"doc_id long, n_words long, phrases {_FOUND}, notices {_FOUND}"
        return map_chunks(texts_of(docs), self._scan, schema)

    def _scan(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        words = _words_of(texts["text"])
        phrases, notices = ([[] for _ in range(len(texts))] for _ in range(2))
        matches: dict[tuple[int, int], dict[tuple[int, int], int]] = defaultdict(dict)
        for row, first, tokens in self._streams(words):
            statistics = self._automaton.matching_statistics(tokens)
            for stop, (state, length) in enumerate(statistics, first + 1):
                for no in self._completed[state]:
                    if self._sizes[no] <= length:
                        found = Found(
                            self._labels[no], stop - self._sizes[no], stop, 1.0
                        )
                        (phrases if no < self._n_phrases else notices)[row].append(
                            found
                        )
                if length >= self._min_match:
                    for no, end, n in self._automaton.places(
                        state, length, self._min_match
                    ):
                        matches[row, no][stop - n, end - n] = n
        for (row, no), longest in matches.items():
            if self._is_tolerant(no):
                notices[row] += self._chain(no, longest)

        def in_order(found: list[list[Found]]) -> pa.Array:
            return pa.array(
                [sorted(row, key=lambda f: (f.start, f)) for row in found], _FOUND_TYPE
            )

        return pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_words": np.diff(words.offsets),
                "phrases": in_order(phrases),
                "notices": in_order(notices),
            }
        )

    def _streams(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """The row, first word and tokens of each stretch that can match.

        Between two words that no template has side by side the automaton would start afresh, so
        the stretches end there, and lone words are streamed only if they are a template.
        """
        tokens = np.searchsorted(self._vocabulary[:-1], words.hashes)
        known = self._vocabulary[tokens] == words.hashes
        pairs = tokens[:-1] * len(self._vocabulary) + tokens[1:]
        joined = np.zeros(len(tokens) + 1, bool)
        joined[1:-1] = known[:-1] & known[1:] & np.isin(pairs, self._pairs)
        joined[words.offsets] = False
        edges = np.flatnonzero(~joined)
        worthwhile = (np.diff(edges) > 1) | (known & np.isin(tokens, self._lone_words))[
            edges[:-1]
        ]
        starts = edges[:-1][worthwhile]
        stops = edges[1:][worthwhile]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        firsts = starts - words.offsets[rows]
        for row, first, start, stop in np.column_stack(
            [rows, firsts, starts, stops]
        ).tolist():
            yield row, first, tokens[start:stop].tolist()

    def _chain(self, no: int, matches: dict[tuple[int, int], int]) -> list[Found]:
        """One template's best chains that do not overlap. Matches map two starts to a length."""
        reachable: list[_Chain] = []
        sufficient: list[_Chain] = []
        for (start, template_start), length in sorted(matches.items()):
            stop = start + length
            template_stop = template_start + length
            best = _Chain(length, start, stop, template_stop)
            reachable = [
                chain for chain in reachable if start - chain.stop <= self._max_gap
            ]
            for chain in reachable:
                gain = min(
                    length, stop - chain.stop, template_stop - chain.template_stop
                )
                near = template_start - chain.template_stop <= self._max_gap
                if near and gain > 0 and chain.covered + gain > best.covered:
                    best = _Chain(
                        chain.covered + gain, chain.start, stop, template_stop
                    )
            reachable.append(best)
            if best.covered < self._min_coverage * self._sizes[no]:
                continue
            if not sufficient or sufficient[-1].stop <= best.start:
                sufficient.append(best)
            elif best.covered > sufficient[-1].covered:
                sufficient[-1] = best
        label, size = self._labels[no], self._sizes[no]
        return [
            Found(label, chain.start, chain.stop, chain.covered / size)
            for chain in sufficient
        ]

    def _is_tolerant(self, no: int) -> bool:
        return no >= self._n_phrases and self._sizes[no] >= _MIN_TOLERANT_WORDS


def _words_of(texts: pa.Array) -> Words:
    return split_words(*from_binary(texts), IN_WORD)
