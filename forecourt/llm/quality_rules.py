"""Quality filtering in pure Spark SQL: count heuristics and a hashed n-gram log-likelihood ratio.

As in Data Selection via Importance Resampling (Xie et al., 2023), unigrams and bigrams are hashed
into buckets and two multinomials are estimated: one from trusted documents and one from the whole
raw corpus. A document's score is the mean log ratio of the two over its n-grams. There is no
resampling: a document is kept if it passes the heuristics and its score reaches a threshold.

The total weight of a text's duplicates is capped in both multinomials. Otherwise a clean text that
was crawled very often would dominate the raw counts, and all its copies would be filtered out.

Edge cases: every row gets one result, regardless of its id, and identical texts get identical
results. Null text has no words and fails. A score equal to the threshold is kept. Without trusted
documents, all scores are 0. Other columns are not read. Long texts are not truncated.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.errors import InputError
from forecourt.llm.bounded import sample_by_hash
from forecourt.llm.documents import (
    bind_once,
    text_or_empty,
    select_texts,
    row_as_struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"

# Runs of ASCII punctuation are separate tokens and case is preserved: both help detect junk text.
TOKEN_PATTERN = (
    r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"
)

_REPEAT_WINDOW = 5

# Additive smoothing for a bucket's target count and the count expected from the raw corpus. Sparse
# buckets then have little effect, and a document is not penalized for its own rare n-grams.
_PSEUDO_COUNT = 8


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds and model size for the quality filter.

    Text similar to the trusted documents scores about 0 in a clean corpus and higher in a noisy
    one, so ``min_score``, in nats per n-gram, is set slightly below 0. The target distribution is
    estimated from at most ``max_trusted`` documents, sampled by id hash; the raw distribution uses
    the whole corpus. The total weight of a text's duplicates is capped at the row count divided by
    ``copies_one_in``, or at one row if that is larger.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.3
    n_buckets: int = 2**14
    max_trusted: int = 100_000
    copies_one_in: int = 100_000

    def __post_init__(self) -> None:
        if min(self.n_buckets, self.max_trusted, self.copies_one_in) < 1:
            raise InputError(
                "n_buckets, max_trusted and copies_one_in must be positive"
            )

    def fit(self, docs: DataFrame, trusted: DataFrame) -> "QualityFilter":
        """Estimate both multinomials together. ``trusted`` lists the ``doc_id`` of good rows."""
        trusted_ids = trusted.select("doc_id").dropna().distinct()
        target = sample_by_hash(trusted_ids, "doc_id", self.max_trusted).withColumn(
            "trusted", lit(True)
        )
        buckets = ngram_buckets(col("text"), self.n_buckets)
        trusted_weight = when(col("trusted"), col("weight")).otherwise(0.0)
        counts = (
            self._weighted(select_texts(docs))
            .join(broadcast(target), "doc_id", "left")
            .select(
                "weight", trusted_weight.alias("trusted"), explode(buckets).alias("no")
            )
            .groupBy("no")
            .agg(F.sum("weight").alias("raw"), F.sum("trusted").alias("target"))
            .collect()
        )
        n_raw = sum(row.raw for row in counts)
        n_target = sum(row.target for row in counts)
        log_ratios = [0.0] * self.n_buckets
        for row in counts:
            ratio = (row.target + _PSEUDO_COUNT) / (
                row.raw * n_target / n_raw + _PSEUDO_COUNT
            )
            log_ratios[row.no] = round(math.log(ratio), 6)
        return QualityFilter(self, tuple(log_ratios))

    def _weighted(self, texts: DataFrame) -> DataFrame:
        """Add a ``weight`` that downweights frequent duplicates. Only digests are shuffled.

        Fewer than ``copies_one_in`` texts can exceed the cap, which bounds the broadcast size.
        """
        max_weight = max(texts.count() / self.copies_one_in, 1.0)
        texts = texts.withColumn("digest", xxhash64("text"))
        frequent_digests = (
            texts.groupBy("digest").count().filter(col("count") > max_weight)
        )
        weight = coalesce(max_weight / col("count"), lit(1.0))
        return texts.join(broadcast(frequent_digests), "digest", "left").withColumn(
            "weight", weight
        )


@dataclass(frozen=True)
class QualityFilter:
    """Fitted quality rules, applied in a single scan with no shuffle."""

    rules: QualityRules
    log_ratios: tuple[float, ...]

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the five counts, ``base_failed``, ``kept`` and ``score`` per row."""
        return self._verdicts(
            docs.select("doc_id", text_or_empty().alias("text")), "doc_id"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return only the rows that pass the filter."""
        df = docs.select(
            row_as_struct(docs).alias("row"), text_or_empty().alias("text")
        )
        return self._verdicts(df, "row").filter("kept").select("row.*")

    def _verdicts(self, df: DataFrame, key: str) -> DataFrame:
        text = col("text")

        def compute_metrics(words: Column) -> Column:
            counts = {
                "n_words": size(words),
                "word_chars": F.length(array_join(words, "")),
                "n_symbols": F.length(text)
                - F.length(regexp_replace(text, SYMBOL_PATTERN, "")),
                "n_dup_lines": _count_duplicate_lines(text),
                "n_repeat_words": _count_repeated_words(words),
            }
            counts = [count.cast("long").alias(name) for name, count in counts.items()]
            return struct(*counts, self._score(text).alias("score"))

        # Use a generator: unlike a projection, it is not inlined into downstream filters.
        words = array(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        metrics = df.select(key, inline(transform(words, compute_metrics)))
        n_words = col("n_words")
        fails_rules = (n_words < self.rules.min_words) | (
            100 * col("n_repeat_words") > self.rules.max_repeat_percent * n_words
        )
        is_kept = ~fails_rules & (col("score") >= self.rules.min_score)
        return metrics.select(
            *metrics.columns[:-1],
            fails_rules.alias("base_failed"),
            is_kept.alias("kept"),
            "score",
        )

    def _score(self, text: Column) -> Column:
        # Parsed once by the optimizer; a literal list would cost a JVM call for each entry.
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def mean_log_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + get(log_ratios, bucket)
            )
            return total / greatest(size(buckets), lit(1))

        return bind_once(ngram_buckets(text, self.rules.n_buckets), mean_log_ratio)


def ngram_buckets(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram in a text."""

    def hash_ngram(*tokens: Column) -> Column:
        return pmod(F.hash(*tokens), n_buckets)

    def hash_all_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return concat(
            transform(tokens, lambda token: hash_ngram(token)),
            transform(next_tokens, lambda token, i: hash_ngram(get(tokens, i), token)),
        )

    return bind_once(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), hash_all_ngrams)


def _count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated five-word windows, including the first occurrence."""
    first_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    window_hashes = transform(
        first_words,
        lambda _, start: xxhash64(
            *(get(words, start + i) for i in range(_REPEAT_WINDOW))
        ),
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_repeats(hashes: Column) -> Column:
        indexed_windows = transform(
            hashes, lambda h, i: struct(h.alias("window"), i.alias("at"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        starts = bind_once(sort_array(indexed_windows), find_repeated_starts)
        return when(all_distinct, 0).otherwise(bind_once(starts, count_covered_words))

    return bind_once(window_hashes, count_repeats)
