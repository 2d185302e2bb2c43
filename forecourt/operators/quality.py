"""Validate, profile and clean the usage table before modelling."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from forecourt.functions.numeric import finite_or_null, nan_to_null, safe_divide, total
from forecourt.operators.joins import lookup
from forecourt.operators.reshape import explode_records
from forecourt.runtime import create_small_df, snapshot
from forecourt.schemas import PAIR, USAGE, USAGE_MEASURES

_DOUBLE_COLUMNS = tuple(name for name, dtype in USAGE.items() if dtype == "double")
_ADDITIVE_COLUMNS = (
    "app_cnt",
    "app_amt",
    "oil_amt",
    "commute",
    "all_day",
    "weekday",
    "weekend",
)


def with_validation_errors(usage: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated rules that is empty for valid rows."""
    # Duplicate keys are usually rare. Snapshot them so the broadcast decision uses their real size.
    duplicate_keys = snapshot(
        usage.dropna(subset=list(PAIR))
        .groupBy(*PAIR)
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    day_total = col("weekday").cast("decimal(20)") + col("weekend")
    non_negative_columns = [name for name in USAGE_MEASURES if name != "oil_prc_diff"]
    rules = {
        "missing_key": reduce(or_, (isnull(name) for name in PAIR)),
        "missing_measure": reduce(
            or_, (finite_or_null(name).isNull() for name in USAGE_MEASURES)
        ),
        "negative_measure": reduce(
            or_, (col(name) < 0 for name in non_negative_columns)
        ),
        "zero_divisor": (col("all_day") == 0) | (day_total == 0),
        "day_mismatch": day_total != col("app_cnt"),
        "repeated_pair": col("is_repeated"),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    flagged = lookup(usage, duplicate_keys, PAIR, spread_by="app_amt")
    return flagged.select(*usage.columns, reasons.alias("reasons"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the missing count, exact distinct count and finite value range of each column.

    Supports string, bigint and double columns. All statistics are derived from per-column value
    counts, which are computed in a single scan.
    """
    supported_types = ("string", "bigint", "double")

    def build_cell(column_no: int, name: str, dtype: str) -> dict[str, object]:
        value = nan_to_null(name) if dtype == "double" else col(name)
        typed_values = {
            f"as_{t}": value if t == dtype else lit(None).cast(t)
            for t in supported_types
        }
        return {"column_no": column_no, **typed_values}

    cells = df.select(
        explode_records(build_cell(i, *column) for i, column in enumerate(df.dtypes))
    )
    value_counts = cells.groupBy(*cells.columns).agg(count("*").alias("n"))
    zero_counts = create_small_df(
        df.sparkSession,
        [(i, 0) for i in range(len(df.columns))],
        "column_no int, n bigint",
    )
    n = col("n")
    has_value = reduce(or_, (isnotnull(f"as_{dtype}") for dtype in supported_types))
    finite_value = finite_or_null(coalesce("as_bigint", "as_double"))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(df.columns)[col("column_no")].alias("column_name"))
        .agg(
            F.sum(n).alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            total(when(~has_value, n)).alias("n_missing"),
            count_if(has_value).alias("n_distinct"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            safe_divide(
                F.sum(finite_value * n), F.sum(when(finite_value.isNotNull(), n))
            ).alias("mean_value"),
        )
    )


def consolidate_cards(usage: DataFrame) -> DataFrame:
    """Drop exact duplicates, then sum each member's cards into one row per station and member."""
    return (
        usage.dropna(subset=list(PAIR))
        .withColumns({name: nan_to_null(name) for name in _DOUBLE_COLUMNS})
        .distinct()
        .groupBy(*PAIR)
        .agg(
            count("*").alias("n_rows"),
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        )
        .withColumns(usage_means())
    )


def usage_means() -> dict[str, Column]:
    """Return expressions that derive a usage row's averages from its totals."""
    return {
        "avg_app_amt": safe_divide("app_amt", "app_cnt"),
        "avg_oil_amt": safe_divide("oil_amt", "app_cnt"),
        "avg_oil_prc": safe_divide("app_amt", "oil_amt"),
    }
