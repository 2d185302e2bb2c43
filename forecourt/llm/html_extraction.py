"""Extract the main text of web pages using a minimum cut over each page's text blocks.

A logistic classifier gives each block a cost for each label, content and boilerplate; these are
the capacities of its edges to the source and sink. Each block is also connected to the next block
and to its next DOM sibling, with higher weights for blocks closer in the tree. The minimum cut is
the lowest-cost labelling of the whole page, so a short line within an article is kept and a long
line within a menu is dropped.

Edge cases: every input row produces one output row, regardless of its id and URL. Null or blank
HTML yields an empty text, and malformed or truncated markup is parsed on a best-effort basis. Ties
go to the labelling with less content. Other columns are not read. Long pages are not truncated.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import from_list_array
from forecourt.llm.bounded import sample_by_hash
from forecourt.llm.documents import text_or_empty
from forecourt.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    ContentSignal,
    extract_text_blocks,
)
from forecourt.llm.logistic import Logistic
from forecourt.llm.min_cut import find_source_side
from forecourt.llm.workers import map_chunks

# Block shape features and their prior (untrained) weights, as log-odds of being content.
PRIOR_WEIGHTS = {
    "log_words": 0.6,
    "linked_share": -4.0,
    "ends_sentence": 0.6,
    "is_paragraph": 0.8,
    "is_heading": 1.0,
    "container_share": 3.0,
    "is_legal_notice": -1.5,
    "intercept": -3.4,
}
PRIOR_MODEL = Logistic(np.array(list(PRIOR_WEIGHTS.values())))

# Scores are log-odds. The shape score is capped so that it never outweighs explicit markup.
_MAX_SHAPE_EVIDENCE = 3.0
_INSIDE = 6.0
_OUTSIDE = -6.0
_DOUBTED = -12.0
_LINK_LIST = -4.0
_NEIGHBOUR_BOND, _SIBLING_BOND = 1.0, 0.5
_CAPACITY_SCALE = 100

_RIDGE_PENALTY = 50.0
_SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？][\"'”’»)\]]*$")
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|privacy policy|uses? cookies|terms of (use|service)"
)


@dataclass(frozen=True)
class HtmlExtractor:
    """Main text extractor. ``classifier`` scores shape features in ``PRIOR_WEIGHTS`` order."""

    classifier: Logistic = PRIOR_MODEL

    @classmethod
    def fit(
        cls, pages: DataFrame, max_pages: int = 1000, blocks_per_page: int = 50
    ) -> "HtmlExtractor":
        """Train the classifier on a bounded sample of blocks, using their markup as weak labels."""

        def build_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for html in batch["html"].to_pylist():
                blocks = extract_text_blocks(html)
                labelled = [
                    (x, score > 0)
                    for x, score in zip(
                        _extract_shape_features(blocks), _score_markup(blocks)
                    )
                    if score
                ]
                rows += labelled[:: len(labelled) // blocks_per_page + 1]
            features = pa.array([x for x, _ in rows], pa.list_(pa.float64()))
            labels = pa.array([label for _, label in rows], pa.bool_())
            return pa.record_batch({"shape": features, "label": labels})

        sample = sample_by_hash(pages.select("page_id", "html"), "page_id", max_pages)
        sample = sample.select(text_or_empty("html").alias("html"))
        examples = map_chunks(
            sample, build_examples, "shape array<double>, label boolean", "html"
        ).toArrow()
        features, _ = from_list_array(examples["shape"].combine_chunks())
        features = features.reshape(-1, len(PRIOR_WEIGHTS) - 1)
        return cls(
            Logistic.fit(
                features, examples["label"].to_numpy(), _RIDGE_PENALTY, PRIOR_MODEL
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, main ``text``, ``n_blocks`` and ``n_kept_blocks`` per row."""
        passthrough_ddl = pages.select("page_id", "url").schema.toNullable().toDDL()
        pages = pages.select("page_id", "url", text_or_empty("html").alias("html"))
        schema = f"{passthrough_ddl}, text string, n_blocks long, n_kept_blocks long"
        return map_chunks(pages, self._extract, schema, by="html")

    def label(self, blocks: Sequence[Block]) -> list[bool]:
        """Classify each block of a page as content (True) or boilerplate (False)."""
        if not blocks:
            return []
        shape_scores = self.classifier.log_odds(
            np.array(_extract_shape_features(blocks))
        )
        # The log-odds equal the cost of the boilerplate label minus the cost of the content label.
        log_odds = shape_scores.clip(
            -_MAX_SHAPE_EVIDENCE, _MAX_SHAPE_EVIDENCE
        ) + _score_markup(blocks)
        terminal_capacities = (log_odds * _CAPACITY_SCALE).astype(int).tolist()
        edges = [
            (a, b, int(cost * _CAPACITY_SCALE))
            for a, b, cost in _pairwise_costs(blocks)
        ]
        return find_source_side(terminal_capacities, edges)

    def _extract(self, pages: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for html in pages["html"].to_pylist():
            blocks = extract_text_blocks(html)
            content = [block.text for block in compress(blocks, self.label(blocks))]
            rows.append((" ".join(content), len(blocks), len(content)))
        columns = dict(
            zip(("text", "n_blocks", "n_kept_blocks"), map(list, zip(*rows)))
        )
        return pa.record_batch(
            {"page_id": pages["page_id"], "url": pages["url"], **columns}
        )


def _extract_shape_features(blocks: Sequence[Block]) -> list[list[float]]:
    non_link_chars: Counter[int] = Counter()
    for block in blocks:
        if not block.doubted:
            non_link_chars[block.container] += len(block.text) * (
                1 - block.linked_share
            )
    max_chars = max([1, *non_link_chars.values()])
    return [
        [
            math.log(block.text.count(" ") + 1),
            float(block.linked_share),
            float(bool(_SENTENCE_END_PATTERN.search(block.text[-8:]))),
            float(block.tag == "p"),
            float(block.tag in HEADING_TAGS),
            non_link_chars[block.container] / max_chars,
            float(bool(_LEGAL_NOTICE_PATTERN.search(block.text.lower()))),
        ]
        for block in blocks
    ]


def _score_markup(blocks: Sequence[Block]) -> list[float]:
    """Score blocks by their markup. If a page marks its content, all other blocks are penalized."""
    strongest_signal = max(
        (b.standing for b in blocks if not b.doubted), default=ContentSignal.UNMARKED
    )

    def score_block(block: Block) -> float:
        if block.doubted:
            return _DOUBTED
        if strongest_signal == ContentSignal.UNMARKED:
            return 0.0
        if block.standing < strongest_signal:
            return _OUTSIDE
        return _INSIDE + _LINK_LIST * block.linked_share * (
            block.tag not in HEADING_TAGS
        )

    return list(map(score_block, blocks))


def _pairwise_costs(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield adjacent and sibling block index pairs with the cost of labelling them differently."""
    last_child: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, _NEIGHBOUR_BOND / max(block.distance - 1, 1) ** 2
        if not block.doubted:
            if block.container in last_child:
                yield last_child[block.container], i, _SIBLING_BOND
            last_child[block.container] = i
