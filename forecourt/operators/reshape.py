"""Reshape between wide format (one column per axis) and long format (one row per axis)."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from forecourt.axes import Axis


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that emits one row per record of columns or literals."""
    return inline(array(*(_record_to_struct(record) for record in records)))


def aggregate_as_rows(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Aggregate ``df`` in one pass and return one row per record, even if ``df`` is empty."""
    return df.agg(array(*map(_record_to_struct, records)).alias("records")).select(
        inline("records")
    )


def explode_by_axis(
    df: DataFrame,
    axes: Iterable[Axis],
    columns_fn: Callable[[Axis], Mapping[str, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row into one row per axis, with ``keep``, ``axis`` and ``columns_fn(axis)``."""
    return df.select(
        *keep, explode_records({"axis": axis.name, **columns_fn(axis)} for axis in axes)
    )


def value_for_row_axis(
    axes: Iterable[Axis], value_fn: Callable[[Axis], Column]
) -> Column:
    """Select ``value_fn(axis)`` for the axis named in each row's ``axis`` column."""
    return coalesce(*(when(col("axis") == axis.name, value_fn(axis)) for axis in axes))


def _record_to_struct(record: Mapping[str, object]) -> Column:
    return struct(*(lit(value).alias(name) for name, value in record.items()))
