"""Paragraph- and passage-level near-duplicate removal across documents, using MinHash LSH.

1. Split texts into units. Every paragraph (line) of at least ``min_words`` words is a unit. A
   passage copied into the middle of a paragraph would barely affect its similarity, so shared
   passages become separate units: a window of ``min_words`` is an anchor (``mark``) if its minimum
   shingle hash is its first or last, and overlapping anchors that occur in the same documents
   delimit a passage. Any passage of ``2 * min_words - width - 1`` words (50 by default) contains
   an anchor.
2. Compute MinHash bands per unit, tuned so that a pair at the threshold collides with the target
   recall.
3. Verify candidate pairs by the exact Jaccard similarity of their shingles (see ``cells``).
4. Keep each connected component in its first document and remove it from all others. A removed
   passage is extended beyond its anchors for as long as the words still match.

Edge cases: null text is treated as empty. Spans shorter than ``min_words`` and repeats within a
single document are never removed. Among identical documents, the lowest id keeps its text. Rows
with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` count once (see
``deduplicate_by_doc_id``). Other columns are not read. Long texts and paragraphs are not truncated.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from forecourt.errors import InputError
from forecourt.llm import cells
from forecourt.llm.arrays import (
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from forecourt.llm.documents import select_deduplicated_texts, join_findings
from forecourt.llm.minimizers import rolling_hashes, sliding_min
from forecourt.llm.shingles import Words, shingle_sets, shingles, split_words
from forecourt.llm.spans import (
    SPANS_TYPE,
    collect_spans,
    remove_text_spans,
    merge_spans,
)
from forecourt.llm.workers import map_chunks
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import lookup
from forecourt.runtime import snapshot


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: ``n_bands`` keys per set, each a hash of ``n_rows`` MinHash values."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_bands: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        best = None
        for n_rows in count(1):
            n_bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**n_rows)))
            if n_bands > max_bands:
                break
            best = cls(n_bands, n_rows)
        if best is None:
            raise InputError(f"{max_bands} bands cannot reach a recall of {recall}")
        return best

    def keys(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each non-empty set of shingle hashes."""
        n_hashes = self.n_bands * self.n_rows
        multipliers = splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
        keys = np.zeros((len(offsets) - 1, self.n_bands), np.uint64)
        for i, multiplier in enumerate(multipliers):
            band = i // self.n_rows
            keys[:, band] = splitmix64(
                keys[:, band] + np.minimum.reduceat(values * multiplier, offsets[:-1])
            )
        return keys.view(np.int64)


@dataclass(frozen=True)
class ParagraphDedup:
    """Deduplicate units whose ``width``-word shingles reach the Jaccard ``threshold``."""

    threshold: Fraction = Fraction(4, 5)
    width: int = 5
    min_words: int = 28
    recall: float = 0.99
    max_bands: int = 10

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold < 1:
            raise InputError("threshold must be a Fraction between 0 and 1")
        if not 0 < self.recall < 1 or not 0 < self.width < self.min_words:
            raise InputError(
                "recall must lie between 0 and 1, and width between 0 and min_words"
            )

    @property
    def banding(self) -> Banding:
        return Banding.tuned(float(self.threshold), self.recall, self.max_bands)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shared``, the removed byte ``spans`` and the remaining ``text`` per document.

        ``n_shared`` counts the units shared with other documents, including retained ones.
        """
        texts = select_deduplicated_texts(docs)
        with Workspace(docs.sparkSession, "paragraph-dedup") as workspace:
            removals = snapshot(
                self._removals(texts, self._units(texts, workspace), workspace)
            )
        schema = f"doc_id long, n_shared long, spans {SPANS_TYPE}, text string"
        result = map_chunks(
            join_findings(texts, removals, "left"), self._byte_spans, schema
        )
        return result.withColumn("text", remove_text_spans(col("text"), col("spans")))

    def _units(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return paragraphs and shared passages as word ranges, with their LSH band keys."""
        schema = "doc_id long, start long, stop long, mark long"
        anchors = workspace.table(map_chunks(texts, self._marks, schema))
        shared_hashes = workspace.table(
            anchors.groupBy("mark")
            .agg(
                (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
                F.sum(F.hash("doc_id")).alias("holders"),
            )
            .filter("recurs")
            .drop("recurs")
        )
        shared_anchors = lookup(
            anchors, shared_hashes, ["mark"], spread_by="doc_id", how="inner"
        )
        passages = workspace.table(
            merge_spans(shared_anchors.repartition("doc_id"), ["doc_id", "holders"])
            .groupBy("doc_id")
            .agg(collect_spans().alias("passages"))
        )
        schema = "doc_id long, start long, stop long, context binary, digest binary, bands array<long>"
        return workspace.table(
            map_chunks(join_findings(texts, passages, "left"), self._sign, schema)
        )

    def _removals(
        self, texts: DataFrame, units: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the shared-unit count and the units to remove, per document with shared units."""
        distinct_units = workspace.table(
            units.groupBy("digest")
            .agg(
                F.min(struct("doc_id", "start", "stop", "context", "bands")).alias(
                    "first"
                )
            )
            .select("digest", "first.*", monotonically_increasing_id().alias("set_id"))
        )
        # Name cells by content hash so that the result does not depend on partitioning.
        band_keys = distinct_units.select(
            "set_id", xxhash64("digest").alias("name"), explode("bands").alias("key")
        )
        candidates = workspace.table(
            cells.assign_candidate_cells(band_keys, workspace, name="name")
        )
        candidates_by_doc = (
            distinct_units.join(candidates, "set_id", "left_semi")
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "stop", "set_id")).alias("units"))
        )
        schema = "set_id long, size long, shingles array<long>"
        members = map_chunks(
            join_findings(texts, candidates_by_doc, "inner"), self._sets, schema
        )
        members = workspace.table(
            members.join(candidates, "set_id").withColumn("copies", lit(1))
        )
        roots = cells.find_roots(
            members, self.threshold, cells.SETS_PER_BLOCK, workspace
        )

        clusters = distinct_units.join(roots, "set_id", "left").select(
            "digest", "context", coalesce("root", "set_id").alias("cluster")
        )
        occurrences = units.select("doc_id", "start", "stop", "digest")
        occurrences = lookup(
            occurrences, clusters, ["digest"], spread_by="doc_id", how="inner"
        )
        occurrences = workspace.table(occurrences.drop("digest"))
        canonical_docs = workspace.table(
            occurrences.groupBy("cluster")
            .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
            .filter("keeper != last")
        )
        unit_to_remove = when(
            col("doc_id") != col("keeper"), struct("start", "stop", "context")
        )
        return (
            lookup(
                occurrences,
                canonical_docs,
                ["cluster"],
                spread_by="doc_id",
                how="inner",
            )
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("n_shared"),
                collect_list(unit_to_remove).alias("units"),
            )
        )

    def _marks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the anchor windows of each text.

        ``stop`` is the start of the last shingle, so spans that touch share a shingle.
        """
        words = split_words(*from_binary_array(batch["text"]))
        last_shingle_offset = self.min_words - self.width
        n_windows = np.maximum(np.diff(words.offsets) - self.min_words + 1, 0)
        rows = lengths_to_row_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        hashes = rolling_hashes(words.hashes, self.width)
        endpoint_min = np.minimum(hashes[starts], hashes[starts + last_shingle_offset])
        is_anchor = endpoint_min == sliding_min(hashes, last_shingle_offset + 1)[starts]
        rows, starts = rows[is_anchor], starts[is_anchor]
        anchor_hashes = rolling_hashes(words.hashes, self.min_words)[starts].view(
            np.int64
        )
        starts -= words.offsets[rows]

        # A run of one repeated word has the same anchor at every position; collapse it to one row.
        runs = run_offsets(rows, anchor_hashes, starts - np.arange(len(starts)))
        first, last = runs[:-1], runs[1:] - 1
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[first]),
                "start": starts[first],
                "stop": starts[last] + last_shingle_offset,
                "mark": anchor_hashes[first],
            }
        )

    def _sign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = from_binary_array(batch["text"])
        words = split_words(data, offsets)
        rows, starts, stops = _spans_to_word_ranges(words, batch["passages"])
        stops += self.width
        context = self._context(words, rows, starts, stops).view(np.uint8)

        line_starts = np.flatnonzero(_is_line_start(data, words))
        is_long = np.diff(line_starts) >= self.min_words
        starts = np.append(starts, line_starts[:-1][is_long])
        stops = np.append(stops, line_starts[1:][is_long])
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        hashes, hash_offsets = shingles(words, starts, stops, self.width)
        digests = np.column_stack(
            [row_sums(hashes, hash_offsets), row_sums(splitmix64(hashes), hash_offsets)]
        )
        bands = self.banding.keys(hashes, hash_offsets)
        unit_offsets = np.arange(len(starts) + 1)
        context_offsets = np.minimum(unit_offsets, len(context)) * math.prod(
            context.shape[1:]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts - words.offsets[rows],
                "stop": stops - words.offsets[rows],
                "context": to_binary_array(context.ravel(), context_offsets).cast(
                    pa.binary()
                ),
                "digest": to_binary_array(digests.ravel(), unit_offsets * 16).cast(
                    pa.binary()
                ),
                "bands": to_list_array(bands.ravel(), unit_offsets * bands.shape[1]),
            }
        )

    def _sets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(*from_binary_array(batch["text"]))
        _, starts, stops = _spans_to_word_ranges(words, batch["units"])
        values, offsets = shingle_sets(words, starts, stops, self.width)
        set_ids = batch["units"].flatten().field("set_id")
        return pa.record_batch(
            {
                "set_id": set_ids,
                "size": np.diff(offsets),
                "shingles": to_list_array(values, offsets),
            }
        )

    def _context(
        self, words: Words, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return 32-bit hashes of the words before and after each range, nearest first.

        Positions outside the text are 0.
        """
        distances = np.arange(self.min_words - self.width)
        positions = np.stack(
            [starts[:, None] - 1 - distances, stops[:, None] + distances], axis=1
        )
        doc_start = words.offsets[rows, None, None]
        doc_stop = words.offsets[rows + 1, None, None]
        hashes = (
            words.hashes[np.clip(positions, doc_start, doc_stop - 1)].astype(np.uint32)
            | 1
        )
        return hashes * ((positions >= doc_start) & (positions < doc_stop))

    def _byte_spans(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = from_binary_array(batch["text"])
        words = split_words(data, offsets)
        rows, starts, stops = _spans_to_word_ranges(words, batch["units"])
        reference_context, context_offsets = from_binary_array(
            batch["units"].flatten().field("context")
        )
        passages = np.flatnonzero(np.diff(context_offsets))
        context = self._context(
            words, rows[passages], starts[passages], stops[passages]
        )
        matches = (
            context == reference_context.view(np.uint32).reshape(context.shape)
        ) & (context != 0)
        n_before, n_after = matches.cumprod(axis=2).sum(axis=2).T
        starts[passages] -= n_before
        stops[passages] += n_after

        is_removed = np.zeros(len(words.hashes), bool)
        is_removed[concat_ranges(starts, stops - starts)] = True
        word_rows = lengths_to_row_indices(np.diff(words.offsets))
        runs = run_offsets(is_removed, word_rows)
        starts = runs[:-1][is_removed[runs[:-1]]]
        stops = runs[1:][is_removed[runs[:-1]]]
        rows = word_rows[starts]

        # Remove a run's trailing whitespace, or its leading whitespace if a line break must stay.
        is_line_start = _is_line_start(data, words)
        ends_line = is_line_start[stops] & ~is_line_start[starts]
        next_word_start = np.minimum(
            np.append(words.starts, len(data))[stops], offsets[rows + 1]
        )
        byte_starts = (
            np.where(ends_line, words.stops[starts - 1], words.starts[starts])
            - offsets[rows]
        )
        byte_stops = (
            np.where(ends_line, words.stops[stops - 1], next_word_start) - offsets[rows]
        )
        spans = pa.StructArray.from_arrays([byte_starts, byte_stops], ["start", "stop"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shared": batch["n_shared"].fill_null(0),
                "spans": to_list_array(
                    spans, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
                ),
                "text": batch["text"],
            }
        )


def _spans_to_word_ranges(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and stop as batch-level word indices."""
    rows = lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    flat = spans.flatten()
    doc_starts = words.offsets[rows]
    return (
        rows,
        doc_starts + flat.field("start").to_numpy(),
        doc_starts + flat.field("stop").to_numpy(),
    )


def _is_line_start(data: np.ndarray, words: Words) -> np.ndarray:
    """Return a mask of the words that start a line, with a trailing True sentinel."""
    mask = np.zeros(len(words.starts) + 1, bool)
    mask[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    mask[words.offsets] = True
    return mask
