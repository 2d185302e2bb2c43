"""Detect benchmark passages in training documents using spaced seeds, in pure Spark SQL.

A document overlaps a benchmark item where ``window`` consecutive words match in all but at most
``max_substitutions`` positions. A mask such as ``1110100111`` hashes the words at its ones and
ignores the rest. The masks are chosen so that, for any placement of the substitutions, at least
one fits in the window while avoiding them. Joining the two sides on seed hashes therefore has no
false negatives, and comparing the words around each hit removes all false positives.

Many items may share a seed, for example from a common question stem. Hits on such a hot seed are
not compared with every item. Instead, the surrounding windows are hashed under every mask that
ignores exactly the allowed number of words and joined again, so only true overlaps match.

Words are lowercased runs of letters and digits, compared by their 64-bit hashes. A fixed-size
Bloom filter drops almost all document seeds before the shuffle. Nothing else is broadcast, so the
benchmark can be of any size.

Edge cases: a null text has no words. An item shorter than the window must match exactly and in
full; an item shorter than the shortest mask is insufficient evidence and is ignored. Duplicate
items count once, and items with a null id are matched but not listed. Documents with a null
``doc_id`` are dropped, and the rest are deduplicated by id (see ``deduplicate_by_doc_id``). Other
columns are not read. Long texts are not truncated.
"""

import json
import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.errors import InputError
from forecourt.llm.documents import (
    deduplicate_by_doc_id,
    select_deduplicated_texts,
    bind_once,
    text_or_empty,
    select_texts,
    without_few,
)
from forecourt.llm.spans import (
    collect_spans,
    merge_spans,
    spans_or_empty,
    total_span_length,
)
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import lookup, bloom_semi_join
from forecourt.runtime import snapshot

WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class Decontamination:
    """Contamination criteria, with seed masks validated to detect every qualifying overlap.

    A hit is compared directly with at most ``max_comparisons`` benchmark occurrences; seeds with
    more occurrences are verified by hashing. This limit affects performance only.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    max_comparisons: int = 32

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise InputError(
                "a mask consists of ones and zeros and has a one at both ends"
            )
        if not 0 <= self.max_substitutions < self.window:
            raise InputError("max_substitutions must be from 0 to less than the window")
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(self._fits(mask, substitutions) for mask in self.masks):
                raise InputError(
                    f"no mask finds a window with substitutions at {substitutions}"
                )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return maximal matching word spans (``start``, ``stop``) per ``doc_id`` and ``item_id``."""
        return self._overlaps(select_deduplicated_texts(docs), benchmark)

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's ``contaminated`` flag, matching item ids and word spans."""
        texts = select_deduplicated_texts(docs)
        overlaps = self._overlaps(texts, benchmark)
        item_ids = sort_array(collect_set("item_id"))
        spans = merge_spans(overlaps, ["doc_id"]).groupBy("doc_id")
        matches = overlaps.groupBy("doc_id").agg(item_ids.alias("item_ids"))
        matches = matches.join(spans.agg(collect_spans().alias("spans")), "doc_id")
        return texts.join(matches, "doc_id", "left").select(
            "doc_id",
            isnotnull("spans").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            spans_or_empty("spans").alias("spans"),
            total_span_length(spans_or_empty("spans")).alias("n_covered_words"),
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that do not overlap any benchmark item."""
        docs = deduplicate_by_doc_id(docs)
        # Use a constant item id so that text shared by many items is searched for only once.
        items = benchmark.select(lit(0).alias("item_id"), "text")
        return without_few(docs, self._overlaps(select_texts(docs), items))

    def _overlaps(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
        with Workspace(texts.sparkSession, "decontamination") as work:
            item_seeds = work.table(
                self._seeds(items, "item_id").select(
                    "item_id",
                    "seed",
                    self._surroundings().alias("item_words"),
                    least(size("words"), lit(self.window)).alias("length"),
                )
            )
            hot_seeds = work.table(
                item_seeds.groupBy("seed")
                .count()
                .filter(col("count") > self.max_comparisons)
            )
            doc_seeds = work.table(
                bloom_semi_join(
                    self._seeds(texts, "doc_id"), item_seeds, col("seed")
                ).select(
                    "doc_id", "seed", "at", self._surroundings().alias("doc_words")
                )
            )
            if hot_seeds.isEmpty():
                windows = self._compared(doc_seeds, item_seeds)
            else:
                with_counts = work.table(
                    lookup(item_seeds, hot_seeds, ["seed"], spread_by="item_words")
                )
                hot_doc_seeds = lookup(
                    doc_seeds, hot_seeds, ["seed"], spread_by="doc_id", how="inner"
                )
                windows = self._compared(
                    doc_seeds, with_counts.filter(isnull("count"))
                ).union(
                    self._hashed(
                        hot_doc_seeds, with_counts.filter(isnotnull("count")), work
                    )
                )
            return snapshot(merge_spans(windows.distinct(), ["doc_id", "item_id"]))

    def _compared(self, doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
        """Find matching windows by comparing each hit with every benchmark occurrence of its seed."""
        hits = lookup(doc_seeds, item_seeds, ["seed"], spread_by="doc_id", how="inner")
        return hits.select("doc_id", "item_id", inline(self._verified_windows()))

    def _hashed(
        self, doc_seeds: DataFrame, item_seeds: DataFrame, work: Workspace
    ) -> DataFrame:
        """Find matching windows by hashing, at a cost per hit independent of seed frequency."""
        item_keys = self._masked_windows(item_seeds, "item_words", "item_id", "length")
        item_keys = work.table(
            item_keys.filter("n_words = length").select("item_id", "key").distinct()
        )
        start = (col("at") + col("shift") - self._lead).alias("start")
        doc_keys = self._masked_windows(doc_seeds, "doc_words", "doc_id", start)
        doc_keys = work.table(bloom_semi_join(doc_keys, item_keys, col("key")))
        matches = lookup(doc_keys, item_keys, ["key"], spread_by="doc_id", how="inner")
        return matches.selectExpr(
            "doc_id", "item_id", "start", "start + n_words AS stop"
        )

    def _masked_windows(
        self, seeds: DataFrame, words_col: str, *keep_cols: Column | str
    ) -> DataFrame:
        """Generate a join ``key`` for each mask over each window of ``n_words`` around a seed."""
        position_sets = combinations(
            range(self.window), self.window - self.max_substitutions
        )
        masks = [
            {"n_words": self.window, "ones": positions} for positions in position_sets
        ]
        masks += [
            {"n_words": n, "ones": [*range(n)]}
            for n in range(self._shortest, self.window)
        ]
        mask_array = from_json(
            lit(json.dumps(masks)), "array<struct<n_words int, ones array<int>>>"
        )
        key = xxhash64(
            "n_words", "ones", transform("ones", lambda pos: get("words", pos))
        )
        windows = (
            seeds.withColumn("shift", explode(sequence(lit(0), lit(self._lead))))
            .select(
                *keep_cols,
                F.slice(words_col, col("shift") + 1, self.window).alias("words"),
            )
            .filter(isnotnull(get("words", 0)))
            .distinct()
        )
        masked = windows.select("*", inline(mask_array)).filter(
            size("words") >= col("n_words")
        )
        return masked.withColumn("key", key).drop("words", "ones")

    def _seeds(self, texts: DataFrame, id_col: str) -> DataFrame:
        """Return one seed row per word position ``at`` and mask, with the text's hashed ``words``."""
        words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
        word_hashes = transform(words, lambda word: xxhash64(word))
        seeds = [
            xxhash64(
                lit(mask_id),
                *(get("words", col("at") + i) for i in _set_bit_positions(mask)),
            )
            for mask_id, mask in enumerate(self.masks)
        ]
        last_start = size("words") - self._shortest
        return (
            texts.select(id_col, word_hashes.alias("words"))
            .withColumn(
                "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
            )
            .withColumn("seed", explode(array(*seeds)))
        )

    def _surroundings(self) -> Column:
        """Return the words of all windows that can contain the seed, left-padded with nulls."""
        start = col("at") - self._lead
        padding = array_repeat(lit(None).cast("long"), -start)
        start = greatest(start, lit(0))
        return concat(
            padding, F.slice("words", start + 1, col("at") + self.window - start)
        )

    def _verified_windows(self) -> Column:
        """Return the windows around a hit that fit in both texts and meet the substitution limit."""
        length = col("length")
        min_matches = when(
            length == self.window, length - self.max_substitutions
        ).otherwise(length)

        def find_matching_starts(match_flags: Column) -> Column:
            def is_match(start: Column) -> Column:
                window_flags = F.slice(match_flags, start + 1, length)
                n_matches = aggregate(
                    window_flags, lit(0), lambda acc, flag: acc + flag.cast("int")
                )
                return (start + length <= size(match_flags)) & (
                    n_matches >= min_matches
                )

            return F.filter(sequence(lit(0), lit(self._lead)), is_match)

        def to_span(start: Column) -> Column:
            start = start + col("at") - self._lead
            return struct(start.alias("start"), (start + length).alias("stop"))

        match_flags = zip_with(
            "doc_words", "item_words", lambda doc_word, item_word: doc_word == item_word
        )
        return transform(bind_once(match_flags, find_matching_starts), to_span)

    def _fits(self, mask: str, substitutions: tuple[int, ...]) -> bool:
        shifts = range(self.window - len(mask) + 1)
        return any(
            all(shift + i not in substitutions for i in _set_bit_positions(mask))
            for shift in shifts
        )

    @property
    def _shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def _lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self._shortest


def _set_bit_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]
