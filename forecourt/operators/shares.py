"""Aggregate customer type counts and shares per station.

Input rows have ``reg_no``, ``member_no`` and ``is_<axis>`` labels, either predicted by a forest
or assigned manually. Labels other than 0 or 1 are excluded from both classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
)

from forecourt.axes import AXES, CLASSES, Axis
from forecourt.functions.labels import positive_class_share, valid_label_or_null
from forecourt.functions.numeric import safe_divide, total
from forecourt.operators.joins import lookup
from forecourt.operators.medians import share_median
from forecourt.operators.reshape import explode_records, explode_by_axis
from forecourt.operators.stations import get_station_districts
from forecourt.runtime import materialize
from forecourt.schemas import PAIR


def class_counts(labelled: DataFrame, axes: Sequence[Axis] = AXES) -> DataFrame:
    """Return one row per station with each axis's ``count_columns``; missing classes count as 0.

    Counting distinct members needs an extra shuffle on (station, member), which avoids skew even
    for the largest chain. Counts for the other axes are pre-aggregated in the same shuffle.
    """
    count_specs = [(axis, c, axis.count_columns[c]) for axis in axes for c in CLASSES]
    row_counts = [
        count_if(col(a.label_column) == c).alias(name) for a, c, name in count_specs
    ]
    station_rows = labelled.filter(col("reg_no").isNotNull())
    if not any(axis.counts_members for axis in axes):
        return station_rows.groupBy("reg_no").agg(*row_counts)

    def aggregate_pair_counts(axis: Axis, name: str) -> Column:
        if axis.counts_members:
            return count_if((col(name) > 0) & col("member_no").isNotNull())
        return F.sum(name)

    pair_counts = station_rows.groupBy(*PAIR).agg(*row_counts)
    return pair_counts.groupBy("reg_no").agg(
        *(aggregate_pair_counts(a, name).alias(name) for a, _, name in count_specs)
    )


def counts_by_class(labelled: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Unpivot ``class_counts`` to one row per station, axis and non-empty class (``result``)."""
    exploded_counts = explode_records(
        {"axis": axis.name, "result": c, "n": col(axis.count_columns[c])}
        for axis in axes
        for c in CLASSES
    )
    return (
        class_counts(labelled, axes)
        .select("reg_no", exploded_counts)
        .filter(col("n") > 0)
    )


def compute_station_shares(
    labelled: DataFrame, axes: Sequence[Axis] = AXES
) -> DataFrame:
    """Return ``class_counts`` with each axis's share after its two counts (null if both are 0)."""
    columns = ["reg_no"]
    for axis in axes:
        columns += [
            *axis.count_columns,
            positive_class_share(*axis.count_columns).alias(axis.share_column),
        ]
    return class_counts(labelled, axes).select(*columns)


def compute_label_means(labelled: DataFrame) -> DataFrame:
    """Compute ``<axis>_labels`` and ``<axis>_share`` per station, counting rows on every axis."""
    agg_exprs = []
    for axis in AXES:
        label = valid_label_or_null(axis.label_column)
        agg_exprs.append(count(label).alias(f"{axis.name}_labels"))
        agg_exprs.append(avg(label).alias(f"{axis.name}_share"))
    return labelled.filter(col("reg_no").isNotNull()).groupBy("reg_no").agg(*agg_exprs)


def unpivot_label_means(means: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot ``compute_label_means`` to ``n_labels`` and ``share`` per station and labelled axis."""

    def get_axis_metrics(axis: Axis) -> dict[str, Column]:
        return {
            "n_labels": col(f"{axis.name}_labels"),
            "share": col(f"{axis.name}_share"),
        }

    return explode_by_axis(means, AXES, get_axis_metrics, keep).filter(
        col("n_labels") > 0
    )


def compute_district_benchmarks(labelled: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's shares with the exact district and overall medians."""
    means = materialize(
        compute_label_means(labelled).join(
            get_station_districts(stations), "reg_no", "left"
        )
    )
    shares = unpivot_label_means(means, ["reg_no", "gungu_cd"])
    district_medians = share_median(
        shares, ["gungu_cd", "axis"], "share"
    ).withColumnsRenamed({"n_values": "n_peers", "median": "district_median"})
    overall_medians = share_median(shares, ["axis"], "share").select(
        "axis", col("median").alias("overall_median")
    )
    enriched_shares = lookup(
        shares, materialize(district_medians), ["gungu_cd", "axis"], spread_by="reg_no"
    )
    return enriched_shares.join(broadcast(overall_medians), "axis").select(
        "reg_no",
        "axis",
        "gungu_cd",
        "n_labels",
        "share",
        "n_peers",
        "district_median",
        "overall_median",
    )


def top_stations_by_district(
    labelled: DataFrame, stations: DataFrame, top_n: int = 3, min_labels: int = 10
) -> DataFrame:
    """Return the top stations by share per district and axis, requiring at least ``min_labels``.

    Spark applies the rank limit in each task before the shuffle, so large districts cause no skew.
    """
    means = compute_label_means(labelled).join(
        get_station_districts(stations), "reg_no"
    )
    rank_window = Window.partitionBy("gungu_cd", "axis").orderBy(
        desc("share"), desc("n_labels"), "reg_no"
    )
    return (
        unpivot_label_means(means, ["reg_no", "gungu_cd"])
        .filter(col("n_labels") >= min_labels)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("gungu_cd", "axis", "rank_no", "reg_no", "n_labels", "share")
    )


def summarize_type_combinations(scored: DataFrame) -> DataFrame:
    """Aggregate members, visits and sales by station and ``type_code`` (the four labels as digits)."""
    type_code = concat(*(col(axis.label_column).cast("string") for axis in AXES))
    # Filtering on a generator's output blocks predicate pushdown, which would repeat the scoring.
    with_type_code = scored.filter(col("reg_no").isNotNull()).select(
        *PAIR, "app_cnt", "app_amt", explode_records([{"type_code": type_code}])
    )
    station_amount = F.sum("app_amt").over(Window.partitionBy("reg_no"))
    return (
        with_type_code.filter(col("type_code").isNotNull())
        .groupBy("reg_no", "type_code")
        .agg(
            count_distinct("member_no").alias("n_members"),
            F.sum("app_cnt").alias("app_cnt"),
            total("app_amt").alias("app_amt"),
        )
        .withColumn("amt_share", safe_divide("app_amt", station_amount))
    )
