"""Exact, size-aware Jaccard self-join of documents on word shingles.

Based on Deng, Tao and Li (2018). With all shingles sorted by ascending frequency, two similar sets
share ``c`` shingles within their short prefixes. Small sets use the ``c``-subsets of their prefix
as join keys. Large sets have too many subsets, so their candidates come from an inverted index of
single prefix shingles. The size boundary between the two is chosen to minimise cost. All
candidates are verified exactly (see ``cells``), so the result does not depend on that choice.

Shingles are compared by their 64-bit hashes. Texts are never shuffled, and identical sets are
deduplicated before the join.

Edge cases: a null or blank text has no shingles and matches nothing. A text with fewer words than
the shingle width yields one shingle. The threshold is inclusive. Rows without a ``doc_id`` are
dropped, and rows with the same ``doc_id`` are deduplicated (see ``deduplicate_by_doc_id``). Other
columns are not read. Long texts are not truncated.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log2,
    transform,
    when,
    xxhash64,
)

from forecourt.errors import InputError
from forecourt.llm import cells
from forecourt.llm.arrays import (
    from_binary_array,
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    to_list_array,
)
from forecourt.llm.bounded import collect_first_rows
from forecourt.llm.documents import (
    deduplicate_by_doc_id,
    select_deduplicated_texts,
    bind_once,
    select_texts,
    without,
)
from forecourt.llm.shingles import shingle_sets, split_words
from forecourt.llm.workers import iter_chunks, map_batches, map_chunks, map_groups
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import lookup
from forecourt.runtime import snapshot

_POSTINGS_PER_BUCKET = 2**20

# Postings are sampled to detect hot shingles that would skew a bucket. The list is sent to every
# task, so its size is capped. It only affects load balancing, never the result.
_SAMPLE_ONE_IN = 1024
_MIN_SAMPLE_COUNT = 3
_MAX_HOT_SHINGLES = 2**20

# Each join key shuffles one row. Its cost is expressed in posting list entries scanned in memory.
_KEY_COST = 1000
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles reach the Jaccard ``threshold``.

    Words are split on whitespace, with A-Z lowercased. ``subset_size`` is ``c`` in the module
    docstring, and ``boundary`` overrides the minimum size of a large set. Shingles are counted in
    ``passes`` passes, each of which scans the texts but needs only a fraction of the shuffle space.
    These three settings and ``block_sets`` only affect performance.
    """

    threshold: Fraction = Fraction(4, 5)
    width: int = 5
    subset_size: int = 2
    boundary: int | None = None
    passes: int = 2
    block_sets: int = cells.SETS_PER_BLOCK

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise InputError("threshold must be a Fraction above 0 and at most 1")
        if min(self.width, self.subset_size, self.passes, self.block_sets) < 1:
            raise InputError(
                "width, subset_size, passes and block_sets must be positive"
            )

    def find(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the document's connected component. Counting links
        is quadratic in the size of a group of distinct near-duplicates. With ``count_links=False``,
        ``n_links`` is omitted and the same components are computed in linear time.
        """
        return self._components(select_deduplicated_texts(docs), count_links)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping the document with the smallest id in each component."""
        docs = deduplicate_by_doc_id(docs)
        components = self._components(select_texts(docs), count_links=False)
        return without(docs, components.filter("doc_id != component_id"))

    def _components(self, texts: DataFrame, count_links: bool) -> DataFrame:
        with Workspace(texts.sparkSession, "jaccard-join") as workspace:
            schema = "doc_id long, n_shingles long, digest binary, drawn array<long>"
            summaries = workspace.table(map_chunks(texts, self._summaries, schema))
            distinct_sets = workspace.table(
                summaries.filter("n_shingles > 0")
                .groupBy("digest", col("n_shingles").alias("size"))
                .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
            )
            sets = self._linkable_sets(texts, summaries, distinct_sets, workspace)
            boundary = (
                self._cheapest_boundary(sets)
                if self.boundary is None
                else self.boundary
            )
            join_keys = sets.select(
                "set_id", explode(self._keys(boundary)).alias("key")
            )
            cell_members = workspace.table(
                sets.join(cells.assign_candidate_cells(join_keys, workspace), "set_id")
            )

            link_fn = cells.count_links if count_links else cells.find_roots
            linked_sets = link_fn(
                cell_members, self.threshold, self.block_sets, workspace
            )
            linked_sets = workspace.table(
                distinct_sets.join(linked_sets, "set_id", "left")
            )
            columns = [coalesce("root", "set_id", "doc_id").alias("component_id")]
            if count_links:
                columns.append(
                    expr("nvl(copies - 1, 0) + nvl(n_links, 0)").alias("n_links")
                )
            linked_docs = lookup(summaries, linked_sets, ["digest"], spread_by="doc_id")
            return snapshot(linked_docs.select("doc_id", "n_shingles", *columns))

    def _linkable_sets(
        self,
        texts: DataFrame,
        summaries: DataFrame,
        distinct_sets: DataFrame,
        workspace: Workspace,
    ) -> DataFrame:
        """Return the distinct sets that have enough shared shingles to reach the threshold.

        Each set's shingles are sorted by ascending frequency. Shingles unique to one document
        would sort first and cannot match, so they are dropped and only count towards the set size.
        """
        n_postings = summaries.agg(F.sum("n_shingles")).first()[0] or 0
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(n_partitions, math.ceil(n_postings / _POSTINGS_PER_BUCKET))
        hot = _HotShingles.among(summaries)
        postings_schema = "bucket long, doc_ids array<long>, shingles array<long>"

        def run_counting_pass(turn: int) -> DataFrame:
            buckets_per_pass = max(n_partitions, math.ceil(n_buckets / self.passes))
            build_postings = partial(
                self._postings, hot=hot, n_buckets=buckets_per_pass, turn=turn
            )
            find_shared = partial(_find_shared_postings, hot=hot, n_buckets=n_buckets)
            postings = map_batches(texts, build_postings, postings_schema)
            return map_groups(
                postings,
                ["bucket"],
                find_shared,
                f"{postings_schema}, frequencies array<long>",
            )

        prefix_frequencies = self._prefix(col("frequencies"), 1)
        scan_cost = aggregate(
            prefix_frequencies, lit(0.0), lambda acc, freq: acc + _KEY_COST + freq
        )
        with Workspace(texts.sparkSession, "postings") as scratch:
            shared_postings = [
                scratch.table(run_counting_pass(turn)) for turn in range(self.passes)
            ]
            schema = "set_id long, shingles array<long>, frequencies array<long>"
            ordered_sets = map_groups(
                reduce(DataFrame.union, shared_postings),
                ["bucket"],
                _build_ordered_sets,
                schema,
            )
            return workspace.table(
                scratch.table(ordered_sets)
                .join(distinct_sets, "set_id")
                .filter(F.size("shingles") >= self._least_overlap())
                .select(
                    "set_id", "size", "copies", "shingles", scan_cost.alias("scan_cost")
                )
            )

    def _cheapest_boundary(self, sets: DataFrame) -> int:
        """Return the boundary that minimises small-set subset cost plus large-set scan cost."""
        prefix_length = F.size(self._prefix(col("shingles"), self.subset_size)).cast(
            "double"
        )
        n_subsets = math.prod(
            (prefix_length - i) / (i + 1) for i in range(self.subset_size)
        )
        size_classes = (
            sets.groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
            .agg(
                F.max("size").alias("largest"),
                F.sum(n_subsets * _KEY_COST - col("scan_cost")).alias("extra_cost"),
            )
            .collect()
        )
        return find_optimal_size_boundary(
            {row.largest: row.extra_cost for row in size_classes}
        )

    def _keys(self, boundary: int) -> Column:
        """Build each set's join keys: hashed prefix subsets, single prefix shingles, or both.

        Small sets emit subsets. Single shingles are emitted by large sets, by sets that can match
        on fewer than ``subset_size`` shingles, and by any set that could match either kind.
        """
        size, shingles = col("size"), col("shingles")
        needs_shingle_keys = (size >= math.ceil(self.threshold * boundary)) | (
            size <= math.floor((self.subset_size - 1) / self.threshold**2)
        )
        subset_keys = bind_once(
            self._prefix(shingles, self.subset_size),
            partial(_hash_subsets, size=self.subset_size),
        )
        return concat(
            when(size < boundary, subset_keys).otherwise(array()),
            when(needs_shingle_keys, self._prefix(shingles, 1)).otherwise(array()),
        )

    def _least_overlap(self) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _prefix(self, ordered_set: Column, n_common: int) -> Column:
        """Return the prefix containing the first ``n_common`` shingles shared with any match."""
        return F.slice(
            ordered_set,
            1,
            (F.size(ordered_set) - self._least_overlap() + n_common).cast("int"),
        )

    def _sets(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document id and shingle of every posting, plus per-document offsets."""
        words = split_words(*from_binary_array(texts["text"]))
        shingles, offsets = shingle_sets(
            words, words.offsets[:-1], words.offsets[1:], self.width
        )
        return (
            np.repeat(texts["doc_id"].to_numpy(), np.diff(offsets)),
            shingles,
            offsets,
        )

    def _summaries(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, shingles, offsets = self._sets(texts)
        is_sampled = (
            splitmix64((shingles + doc_ids).view(np.uint64)) % _SAMPLE_ONE_IN == 0
        )
        return pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "drawn": to_list_array(
                    shingles[is_sampled],
                    lengths_to_offsets(row_sums(is_sampled, offsets)),
                ),
            }
        )

    def _postings(
        self, texts: pa.RecordBatch, hot: "_HotShingles", n_buckets: int, turn: int
    ) -> pa.RecordBatch:
        """Build the postings for pass ``turn``, bucketed by shingle (by document if it is hot)."""

        def build_keyed_postings(
            chunk: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            doc_ids, shingles, _ = self._sets(chunk)
            pass_indices = np.flatnonzero(shingles % self.passes == turn)
            doc_ids = doc_ids[pass_indices]
            shingles = shingles[pass_indices]
            return (
                np.where(hot.frequencies(shingles) > 0, doc_ids, shingles),
                doc_ids,
                shingles,
            )

        bucket_keys, doc_ids, shingles = map(
            np.concatenate,
            zip(*map(build_keyed_postings, iter_chunks(texts)), strict=True),
        )
        return _pack_postings(
            bucket_keys, n_buckets, doc_ids=doc_ids, shingles=shingles
        )


@dataclass(frozen=True)
class _HotShingles:
    """The most frequent shingles, sorted by hash, with their estimated frequencies."""

    shingles: np.ndarray
    estimates: np.ndarray

    @classmethod
    def among(cls, summaries: DataFrame) -> "_HotShingles":
        sample_counts = (
            summaries.select(explode("drawn").alias("shingle"))
            .groupBy("shingle")
            .count()
            .filter(col("count") >= _MIN_SAMPLE_COUNT)
        )
        top_rows = sorted(
            collect_first_rows(
                sample_counts, _MAX_HOT_SHINGLES, desc("count"), "shingle"
            )
        )
        shingles, counts = np.array(top_rows, np.int64).reshape(-1, 2).T.copy()
        return cls(shingles, counts * _SAMPLE_ONE_IN)

    def frequencies(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each shingle, or 0 if it is not hot."""
        if not len(self.shingles):
            return np.zeros_like(shingles)
        indices = np.searchsorted(self.shingles[:-1], shingles)
        return np.where(self.shingles[indices] == shingles, self.estimates[indices], 0)


def find_optimal_size_boundary(extra_costs: dict[int, float]) -> int:
    """Return the minimum size of a large set, given each size's extra cost if treated as small."""
    sizes = sorted(extra_costs)
    cumulative_costs = accumulate((extra_costs[size] for size in sizes), initial=0.0)
    return min(zip(cumulative_costs, [0, *sizes], strict=True))[1] + 1


def _pack_postings(
    bucket_keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition postings by ``bucket_keys`` into one row of list columns per bucket."""
    buckets = (splitmix64(bucket_keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )


def _unpack_postings(packed: pa.RecordBatch) -> list[np.ndarray]:
    return [
        from_list_array(column)[0] for column in packed.drop_columns("bucket").columns
    ]


def _find_shared_postings(
    postings: pa.RecordBatch, hot: _HotShingles, n_buckets: int
) -> pa.RecordBatch:
    """Keep postings of shingles in multiple documents, add frequencies and rebucket by document."""
    doc_ids, shingles = _unpack_postings(postings)
    order = np.argsort(shingles)
    offsets = run_offsets(shingles[order])
    counts = np.diff(offsets)
    estimates = hot.frequencies(shingles[order[offsets[:-1]]])
    frequencies = np.empty_like(shingles)
    frequencies[order] = np.repeat(np.where(estimates > 0, estimates, counts), counts)
    doc_ids, shingles, frequencies = (
        column[frequencies > 1] for column in (doc_ids, shingles, frequencies)
    )
    return _pack_postings(
        doc_ids, n_buckets, doc_ids=doc_ids, shingles=shingles, frequencies=frequencies
    )


def _build_ordered_sets(shared: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids, shingles, frequencies = _unpack_postings(shared)
    order = np.lexsort((shingles, frequencies, doc_ids))
    offsets = run_offsets(doc_ids[order])
    return pa.record_batch(
        {
            "set_id": doc_ids[order[offsets[:-1]]],
            "shingles": to_list_array(shingles[order], offsets),
            "frequencies": to_list_array(frequencies[order], offsets),
        }
    )


def _hash_subsets(items: Column, size: int, chosen: tuple[Column, ...] = ()) -> Column:
    """Hash every subset of ``size`` items, preserving item order within each subset."""
    if size == 1:
        return transform(items, lambda item: xxhash64(*chosen, item))

    def hash_subsets_starting_with(item: Column, index: Column) -> Column:
        return _hash_subsets(
            F.slice(items, index + 2, F.size(items)), size - 1, (*chosen, item)
        )

    return flatten(transform(items, hash_subsets_starting_with))
