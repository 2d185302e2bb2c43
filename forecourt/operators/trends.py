"""Compute sales and customer type trends from individual card payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nvl,
    struct,
    when,
)

from forecourt.axes import Axis
from forecourt.errors import InputError
from forecourt.functions.codes import district_code
from forecourt.functions.dates import is_in_month_range, month_number, format_year_month
from forecourt.functions.numeric import total
from forecourt.months import Month
from forecourt.operators.forest import Forest
from forecourt.operators.joins import as_of_join
from forecourt.operators.reshape import explode_records, explode_by_axis
from forecourt.operators.scoring import score
from forecourt.operators.stations import get_station_districts
from forecourt.operators.visits import (
    compute_monthly_counters,
    usage_from_counters,
    visits,
)
from forecourt.runtime import run_in_parallel, materialize
from forecourt.schemas import PAIR

UNKNOWN_DISTRICT = "unknown"
NO_CLASS = "none"


def compute_monthly_sales(
    approvals: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute each station's sales per month and over the usage window ending in that month.

    Months stay pivoted into columns until the last step. This avoids duplicating each visit across
    its six windows, and a window's distinct member count is simply the number of station-member
    pairs with a visit in that window's columns.
    """
    months = Month.parse(first_month).through(Month.parse(last_month))
    if not months:
        raise InputError(f"{first_month} lies after {last_month}")
    monthly_aggs = {}
    for month in months[0].window[0].through(months[-1]):
        in_month = col("month_no") == month.number
        monthly_aggs[f"cnt_{month}"] = count_if(in_month)
        monthly_aggs[f"amt_{month}"] = total(when(in_month, col("app_amt")))

    def sum_over_window(metric: str, month: Month) -> Column:
        return expr(
            " + ".join(f"{metric}_{window_month}" for window_month in month.window)
        )

    per_station = (
        visits(approvals)
        .withColumn("month_no", month_number("approved_at"))
        .groupBy(*PAIR)
        .agg(*(agg_expr.alias(name) for name, agg_expr in monthly_aggs.items()))
        .groupBy("reg_no")
        .agg(
            *(F.sum(name).alias(name) for name in monthly_aggs),
            *(
                count_if(sum_over_window("cnt", m) > 0).alias(f"members_{m}")
                for m in months
            ),
        )
    )
    return per_station.select(
        explode_records(
            {
                "md_yearmonth": str(month),
                "reg_no": col("reg_no"),
                "month_cnt": col(f"cnt_{month}"),
                "month_amt": col(f"amt_{month}"),
                "app_cnt": sum_over_window("cnt", month),
                "app_amt": sum_over_window("amt", month),
                "n_members": col(f"members_{month}"),
            }
            for month in months
        )
    )


def district_sales_as_of(
    approvals: DataFrame, stations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute monthly sales per district, using each station's district as of the visit time.

    Visits before a station's first change use its district from the station master. Visits while
    it is closed are attributed to ``UNKNOWN_DISTRICT``.
    """
    district = when(~col("is_closed"), district_code("h_code"))
    district_changes = changes.select(
        "reg_no",
        "change_id",
        col("changed_at").alias("approved_at"),
        coalesce(district, lit(UNKNOWN_DISTRICT)).alias("moved_to"),
    ).distinct()
    sales = visits(approvals).select("reg_no", "approved_at", "app_amt")
    per_station = (
        as_of_join(
            sales,
            district_changes,
            "reg_no",
            "approved_at",
            "change_id",
            "moved_to",
            like=approvals,
        )
        .groupBy("reg_no", format_year_month("approved_at").alias("ym"), "moved_to")
        .agg(count("*").alias("app_cnt"), F.sum("app_amt").alias("app_amt"))
    )
    effective_district = coalesce("moved_to", "gungu_cd", lit(UNKNOWN_DISTRICT))
    return (
        per_station.join(get_station_districts(stations), "reg_no", "left")
        .groupBy("ym", effective_district.alias("gungu_cd"))
        .agg(
            F.sum("app_cnt").alias("app_cnt"),
            F.sum("app_amt").alias("app_amt"),
            count_distinct("reg_no").alias("n_stations"),
        )
    )


def compute_counters_for_windows(
    approvals: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Materialize ``compute_monthly_counters`` once for all usage windows ending in ``months``."""
    parsed_months = [Month.parse(month) for month in months]
    in_range = is_in_month_range(
        "approved_at", min(parsed_months).window[0], max(parsed_months)
    )
    return materialize(compute_monthly_counters(approvals.filter(in_range)))


def compute_type_migration(
    approvals: DataFrame,
    stations: DataFrame,
    forests: Sequence[Forest],
    old_month: str,
    new_month: str,
) -> DataFrame:
    """Count station-member pairs and members per axis and class transition between two runs.

    A pair that is missing or cannot be classified in a run gets the class ``none`` for that run.
    """
    monthly_counters = compute_counters_for_windows(approvals, [old_month, new_month])
    axes = [forest.axis for forest in forests]

    def score_run(run: tuple[str, str]) -> DataFrame:
        side, month = run
        scored = score(usage_from_counters(monthly_counters, stations, month), forests)
        return scored.select(
            *PAIR, struct(*(axis.label_column for axis in axes)).alias(side)
        )

    def build_transition_columns(axis: Axis) -> dict[str, Column]:
        labels = {
            side: col(side)[axis.label_column].cast("string") for side in ("old", "new")
        }
        return {
            f"{side}_class": nvl(label, lit(NO_CLASS)) for side, label in labels.items()
        }

    old_labels, new_labels = run_in_parallel(
        monthly_counters.sparkSession,
        score_run,
        [("old", old_month), ("new", new_month)],
    )
    return (
        explode_by_axis(
            old_labels.join(new_labels, list(PAIR), "full"),
            axes,
            build_transition_columns,
            keep=["member_no"],
        )
        .filter((col("old_class") != NO_CLASS) | (col("new_class") != NO_CLASS))
        .groupBy("axis", "old_class", "new_class")
        .agg(
            count("*").alias("n_pairs"), count_distinct("member_no").alias("n_members")
        )
    )
