"""Merge half-open spans and remove them from text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from forecourt.llm.documents import bind_once

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_MAX_CONTINUATION_BYTES = 3


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans within each key."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(isnull("_reach") | (col("start") > col("_reach")), col("start"))
    return (
        spans.withColumn("_reach", prev_max_stop)
        .select(*keys, F.max(group_start).over(window).alias("start"), "stop")
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )


def collect_spans() -> Column:
    """Return an aggregate expression that collects a group's spans into a sorted array."""
    return sort_array(collect_list(struct("start", "stop"))).cast(SPANS_TYPE)


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with the sorted, disjoint byte ``spans`` removed."""

    def slice_bytes(data: Column, start: Column, stop: Column) -> Column:
        return substring(data, start + 1, stop - start)

    return _concat_outside_spans(text, spans, slice_bytes).cast("binary")


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Like ``remove_byte_spans``, but also drop partial characters to keep the text valid UTF-8."""

    def slice_whole_chars(data: Column, start: Column, stop: Column) -> Column:
        aligned_start = _nearest_char_boundary(data, start, 1)
        aligned_stop = _nearest_char_boundary(data, stop, -1)
        return substring(data, aligned_start + 1, aligned_stop - aligned_start)

    return _concat_outside_spans(text, spans, slice_whole_chars)


def _concat_outside_spans(
    text: Column, spans: Column, slice_fn: Callable[..., Column]
) -> Column:
    def concat_slices(data: Column) -> Column:
        starts = array_prepend(spans["stop"].cast("array<int>"), 0)
        stops = array_append(spans["start"].cast("array<int>"), length(data))
        slices = zip_with(
            starts,
            stops,
            lambda start, stop: slice_fn(data, start, stop).cast("string"),
        )
        return array_join(slices, "")

    return bind_once(text.cast("binary"), concat_slices)


def _nearest_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in ``direction`` that is not a UTF-8 continuation byte."""
    boundary = position + direction * _MAX_CONTINUATION_BYTES
    for distance in reversed(range(_MAX_CONTINUATION_BYTES)):
        candidate = position + direction * distance
        is_continuation = substring(data, candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary
