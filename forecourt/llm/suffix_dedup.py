"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A BWT of the whole corpus would not fit in one task, so windows are first partitioned such that
identical windows always land in the same bucket:

1. Each window's anchor is its minimizer: the smallest hash among its substrings of half its length.
   A window whose anchor occurs only once cannot be a duplicate and is filtered out.
2. The remaining windows are bucketed by their anchor's home segment, one of the text segments that
   contain it. Adjacent windows usually share a bucket and are shuffled as one contiguous byte
   range, called a stretch. Identical stretches are collapsed into one row with a count.
3. Each bucket's stretches are split into shards, a BWT is built per shard, and the BWTs are merged.
   The common prefixes found during the merge identify the duplicate windows.

A bucket too large for one task, such as one with many near-duplicates, is split into sub-buckets.
Each resolves its own duplicates and forwards one occurrence of every window, so shared text is
forwarded once per sub-bucket rather than once per copy. The forwarded windows are repartitioned by
progressively longer anchors, up to the full window.

Edge cases: null text is treated as empty, and text shorter than the window is left unchanged. Rows
without a ``doc_id`` are dropped, and rows that share one are deduplicated (see
``deduplicate_by_doc_id``). Other columns are not read. Texts can be as long as Spark allows because
merges process them in segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from forecourt.errors import InputError
from forecourt.llm import bwt
from forecourt.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from forecourt.llm.documents import (
    deduplicate_by_doc_id,
    select_deduplicated_texts,
    bind_once,
    select_texts,
    row_as_struct,
    join_findings,
)
from forecourt.llm.minimizers import find_anchor_runs
from forecourt.llm.spans import (
    SPANS_TYPE,
    collect_spans,
    remove_byte_spans,
    remove_text_spans,
    merge_spans,
    spans_or_empty,
)
from forecourt.llm.workers import map_chunks, map_groups
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import lookup
from forecourt.runtime import snapshot

_SEGMENT_BYTES = 2**14
_MERGE_BYTES = 2**18
_DIGEST_BYTES = 16

_RUNS = f"digest binary, runs {SPANS_TYPE}"
_RUNS_AND_FIRSTS = f"{_RUNS}, firsts array<struct<origin: bigint, data: binary>>"


@dataclass(frozen=True)
class SuffixDedup:
    """Find and remove the bytes covered by any ``window``-byte substring that occurs more than once.

    All occurrences count, including overlapping ones within a document. Matches never cross
    document boundaries. ``bucket_bytes`` bounds per-task memory and ``n_shards`` sets the merge
    fan-in. Neither affects the result.
    """

    window: int = 200
    bucket_bytes: int = 2**20
    n_shards: int = 2

    def __post_init__(self) -> None:
        if min(self.window, self.bucket_bytes, self.n_shards) < 1:
            raise InputError("window, bucket_bytes and n_shards must be positive")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``text``, maximal duplicate byte ``spans`` and ``kept`` bytes."""
        texts = select_deduplicated_texts(docs)
        return (
            join_findings(texts, self._spans(texts), "left")
            .withColumn("spans", spans_or_empty("spans"))
            .withColumn("kept", remove_byte_spans(col("text"), col("spans")))
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans and drop any document that becomes blank as a result."""
        docs = deduplicate_by_doc_id(docs)
        rows = docs.select("doc_id", row_as_struct(docs).alias("row"))
        is_unchanged = isnull("spans")
        text = col("row.text")
        deduped_text = when(is_unchanged, text).otherwise(
            remove_text_spans(text, col("spans"))
        )
        return (
            join_findings(rows, self._spans(select_texts(docs)), "left")
            .withColumn("row", col("row").withField("text", deduped_text))
            .filter(is_unchanged | text.rlike(r"\S"))
            .select("row.*")
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        pieces = texts.select(
            col("doc_id").alias("piece"),
            col("text").cast("binary").alias("data"),
            lit(1).cast("long").alias("copies"),
        )
        margins = {self.window // divisor for divisor in (2, 4, 16, 64)} | {0}
        anchor_lengths = sorted(self.window - margin for margin in margins)
        with Workspace(texts.sparkSession, "suffix-dedup") as workspace:
            byte_spans = self._repeated_windows(
                pieces, anchor_lengths, workspace, by_home=True
            ).select(
                col("piece").alias("doc_id"),
                "start",
                (col("stop") + self.window - 1).alias("stop"),
            )
            spans = merge_spans(byte_spans, ["doc_id"]).groupBy("doc_id")
            return snapshot(spans.agg(collect_spans().alias("spans")))

    def _repeated_windows(
        self,
        pieces: DataFrame,
        anchor_lengths: Sequence[int],
        workspace: Workspace,
        by_home: bool,
    ) -> DataFrame:
        """Return each ``piece``'s ``[start, stop)`` runs of windows duplicated anywhere in ``pieces``."""
        anchor_length, *longer_lengths = anchor_lengths
        bucketed = self._stretches(pieces, anchor_length, workspace, by_home)
        stretches = workspace.table(
            bucketed.groupBy("bucket", "digest").agg(
                F.first("data").alias("data"), F.sum("copies").alias("copies")
            )
        )
        skewed_buckets = workspace.table(
            stretches.groupBy("bucket")
            .agg(F.sum(F.length("data")).alias("load"))
            .filter(col("load") > self.bucket_bytes)
        )
        if not longer_lengths or skewed_buckets.isEmpty():
            runs = self._merge_buckets(stretches)
        else:
            with_load = lookup(
                stretches, skewed_buckets, ["bucket"], spread_by="digest"
            )
            skewed_stretches = with_load.filter(isnotnull("load"))
            if by_home:
                skewed_runs = self._merge_in_parts(
                    skewed_stretches, longer_lengths, workspace
                )
            else:
                skewed_pieces = workspace.table(
                    skewed_stretches.select(
                        col("digest").alias("piece"), "data", "copies"
                    )
                )
                skewed_runs = self._repeated_windows(
                    skewed_pieces, longer_lengths, workspace, by_home=False
                )
            runs = (
                merge_spans(skewed_runs, ["piece"])
                .groupBy(col("piece").alias("digest"))
                .agg(collect_spans().alias("runs"))
                .unionByName(self._merge_buckets(with_load.filter(isnull("load"))))
            )
        occurrences = bucketed.select("piece", col("start").alias("origin"), "digest")
        runs = workspace.table(runs.filter(size("runs") > 0))
        return (
            lookup(occurrences, runs, ["digest"], spread_by="piece", how="inner")
            .select("piece", "origin", inline("runs"))
            .selectExpr("piece", "origin + start AS start", "origin + stop AS stop")
        )

    def _merge_in_parts(
        self, stretches: DataFrame, anchor_lengths: Sequence[int], workspace: Workspace
    ) -> DataFrame:
        """Return runs of duplicate windows in skewed buckets, with the stretch digest as ``piece``.

        A window that is unique within its sub-bucket is also a first occurrence there, so it is
        still compared with the first occurrences from every other sub-bucket.
        """
        # Target half-full sub-buckets on average, since hash partitioning fills them unevenly.
        n_sub_buckets = ceil(2 * col("load") / self.bucket_bytes)
        sub_bucket = xxhash64("bucket", pmod(xxhash64("digest"), n_sub_buckets))
        salted = stretches.select(
            sub_bucket.alias("bucket"), "digest", "data", "copies"
        )
        merged = workspace.table(
            map_groups(salted, ["bucket"], self._runs_and_firsts, _RUNS_AND_FIRSTS)
        )
        first_occurrences = merged.select("digest", inline("firsts")).select(
            struct("digest", "origin").alias("piece"),
            "data",
            lit(1).cast("long").alias("copies"),
        )
        return (
            self._repeated_windows(
                first_occurrences, anchor_lengths, workspace, by_home=False
            )
            .selectExpr("piece.digest", "piece.origin + start", "piece.origin + stop")
            .union(merged.select("digest", inline("runs")))
            .toDF("piece", "start", "stop")
        )

    def _stretches(
        self, pieces: DataFrame, anchor_length: int, workspace: Workspace, by_home: bool
    ) -> DataFrame:
        """Group candidate duplicate windows into bucketed stretches, each window in exactly one."""
        piece_type = pieces.schema["piece"].dataType.simpleString()
        runs = workspace.table(
            map_chunks(
                pieces,
                partial(_build_anchor_rows, window=self.window, length=anchor_length),
                f"piece {piece_type}, start long, n_windows long, anchor long, weight long",
                by="data",
            )
        ).withColumn("segment", expr(f"start div {_SEGMENT_BYTES}"))
        bucket_key = xxhash64("piece", "segment") if by_home else col("anchor")
        repeated_anchors = workspace.table(
            runs.groupBy("anchor")
            .agg(F.min(bucket_key).alias("bucket"), F.sum("weight").alias("weight"))
            .filter("weight > 1")
            .drop("weight")
        )
        bucketed_runs = lookup(
            runs, repeated_anchors, ["anchor"], spread_by="piece", how="inner"
        )
        bucketed_runs = bucketed_runs.withColumn(
            "stop", col("start") + col("n_windows")
        )
        stretch_spans = workspace.table(
            merge_spans(
                bucketed_runs.repartition("piece"), ["piece", "segment", "bucket"]
            )
            .groupBy("piece")
            .agg(collect_list(struct("bucket", "start", "stop")).alias("cuts"))
        )

        def extract_stretch(piece_data: Column, span: Column) -> Column:
            length = (span.stop - span.start + self.window - 1).cast("int")
            data = substring(piece_data, (span.start + 1).cast("int"), length).alias(
                "data"
            )
            return struct(span.bucket.alias("bucket"), span.start.alias("start"), data)

        stretches = bind_once(
            col("data"),
            lambda piece_data: transform("cuts", partial(extract_stretch, piece_data)),
        )
        digest = substring(unhex(sha2("data", 256)), 1, _DIGEST_BYTES)
        return workspace.table(
            join_findings(pieces, stretch_spans, "inner", key="piece")
            .select("piece", "copies", inline(stretches))
            .withColumn("digest", digest)
        )

    def _merge_buckets(self, stretches: DataFrame) -> DataFrame:
        stretches = stretches.select("bucket", "digest", "data", "copies")
        return map_groups(stretches, ["bucket"], self._runs, _RUNS)

    def _runs(self, stretches: pa.RecordBatch) -> pa.RecordBatch:
        """Return the runs of duplicate windows in each stretch."""
        _, offsets = from_binary_array(stretches["data"])
        is_duplicate, _ = self._mark_repeats(stretches)
        runs = _find_marked_spans(is_duplicate, offsets)
        return pa.record_batch({"digest": stretches["digest"], "runs": runs})

    def _runs_and_firsts(self, stretches: pa.RecordBatch) -> pa.RecordBatch:
        """Like ``_runs``, but also return the bytes of each run of first-occurrence windows."""
        data, offsets = from_binary_array(stretches["data"])
        is_duplicate, seen_before = self._mark_repeats(stretches)
        is_window_start = np.zeros(len(data), bool)
        is_window_start[
            concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        ] = True
        starts, stops, row_starts = _find_marked_runs(
            is_window_start & ~seen_before, offsets
        )
        lengths = stops - starts + self.window - 1
        content = to_binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).cast(pa.binary())
        first_occurrences = pa.StructArray.from_arrays(
            [starts - row_starts, content], ["origin", "data"]
        )
        return pa.record_batch(
            {
                "digest": stretches["digest"],
                "runs": _find_marked_spans(is_duplicate, offsets),
                "firsts": to_list_array(
                    first_occurrences, np.searchsorted(starts, offsets)
                ),
            }
        )

    def _mark_repeats(self, stretches: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return per-byte masks: whether the window there is duplicated, and if it occurs earlier.

        Small buckets are batched into a single merge.
        """
        data, offsets = from_binary_array(stretches["data"])
        lengths = np.diff(offsets)
        is_duplicate, seen_before = np.zeros((2, len(data)), bool)
        bucket_offsets = run_offsets(stretches["bucket"].to_numpy())
        merge_offsets = bucket_offsets[
            run_offsets(offsets[bucket_offsets[:-1]] // _MERGE_BYTES)
        ]
        for start, stop in pairwise(merge_offsets):
            # Round-robin sharding separates similar stretches, so the merge finds their long matches.
            shard_rows = [
                slice(start + i, stop, self.n_shards) for i in range(self.n_shards)
            ]
            byte_indices = [
                concat_ranges(offsets[rows], lengths[rows]) for rows in shard_rows
            ]
            shards = [
                bwt.Shard.of(data[indices], lengths_to_offsets(lengths[rows]))
                for indices, rows in zip(byte_indices, shard_rows, strict=True)
            ]
            shard_repeats = bwt.find_repeats(shards, self.window)
            starts = np.concatenate(
                [
                    indices[repeats.positions]
                    for indices, repeats in zip(
                        byte_indices, shard_repeats, strict=True
                    )
                ]
            )
            blocks = np.concatenate([repeats.blocks for repeats in shard_repeats])
            min_starts = np.full(blocks.max(initial=0) + 1, len(data))
            np.minimum.at(min_starts, blocks, starts)
            is_duplicate[starts] = True
            seen_before[starts] = starts > min_starts[blocks]
        duplicate_rows = np.flatnonzero(stretches["copies"].to_numpy() > 1)
        is_duplicate[
            concat_ranges(
                offsets[duplicate_rows], lengths[duplicate_rows] - self.window + 1
            )
        ] = True
        return is_duplicate, seen_before


def _find_marked_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, stop and row start of each run of marked bytes, split at row boundaries."""
    boundaries = np.union1d(run_offsets(mask), offsets)
    starts = boundaries[:-1][mask[boundaries[:-1]]]
    stops = boundaries[1:][mask[boundaries[:-1]]]
    return starts, stops, offsets[np.searchsorted(offsets, starts, side="right") - 1]


def _find_marked_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each row's runs of marked bytes as spans relative to the start of the row."""
    starts, stops, row_starts = _find_marked_runs(mask, offsets)
    runs = pa.StructArray.from_arrays(
        [starts - row_starts, stops - row_starts], ["start", "stop"]
    )
    return to_list_array(runs, np.searchsorted(starts, offsets))


def _build_anchor_rows(
    pieces: pa.RecordBatch, window: int, length: int
) -> pa.RecordBatch:
    """Return one row per run of windows that share an anchor, weighted by its occurrence count."""
    runs = find_anchor_runs(*from_binary_array(pieces["data"]), window, length)
    boundaries = run_offsets(runs.rows, runs.anchors, runs.starts // _SEGMENT_BYTES)
    first, last = boundaries[:-1], boundaries[1:] - 1
    return pa.record_batch(
        {
            "piece": pieces["piece"].take(runs.rows[first]),
            "start": runs.starts[first],
            "n_windows": runs.stops[last] - runs.starts[first],
            "anchor": runs.anchors[first],
            "weight": np.diff(boundaries)
            * pieces["copies"].to_numpy()[runs.rows[first]],
        }
    )
