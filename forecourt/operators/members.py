"""Member-level aggregates across stations and consistency checks on loyalty metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from forecourt.axes import REGULAR
from forecourt.functions.numeric import safe_divide, total
from forecourt.operators.features import build_axis_features, has_all_features
from forecourt.schemas import PAIR


def count_visits_per_pair(usage: DataFrame) -> DataFrame:
    """Return the total ``visits`` for each station-member pair."""
    return usage.groupBy(*PAIR).agg(total("app_cnt").alias("visits"))


def find_primary_stations(usage: DataFrame) -> DataFrame:
    """Return each member's total visits, station count and most visited station.

    Ties go to the smallest station code.
    """
    sort_key = when(
        col("reg_no").isNotNull(),
        struct((-col("visits")).alias("rank"), "reg_no", "visits"),
    )
    primary_station = F.min(sort_key)
    return (
        count_visits_per_pair(usage.filter(col("member_no").isNotNull()))
        .groupBy("member_no")
        .agg(
            F.sum("visits").alias("total_app_cnt"),
            count("reg_no").alias("n_stations"),
            primary_station["reg_no"].alias("main_reg_no"),
            primary_station["visits"].alias("main_app_cnt"),
        )
    )


def find_counter_mismatches(usage: DataFrame) -> DataFrame:
    """Find members whose reported ``use_reg_cnt`` or ``max_reg_use_cnt`` disagrees with their rows.

    Rows that report the same values are pre-aggregated, so even a member with very many rows
    contributes only a few to the join.
    """
    valid_usage = usage.dropna(subset=list(PAIR))
    actual = (
        count_visits_per_pair(valid_usage)
        .groupBy("member_no")
        .agg(count("*").alias("n_stations"), F.max("visits").alias("top_visits"))
    )
    reported = valid_usage.groupBy(
        "member_no", "use_reg_cnt", "max_reg_use_cnt"
    ).count()

    def count_mismatches(reported_column: str, actual_column: str) -> Column:
        return total(
            when(~col(reported_column).eqNullSafe(col(actual_column)), col("count"))
        )

    return (
        reported.join(actual, "member_no")
        .groupBy("member_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.max("n_stations").alias("n_stations"),
            F.max("top_visits").alias("top_visits"),
            count_mismatches("use_reg_cnt", "n_stations").alias("bad_station_counts"),
            count_mismatches("max_reg_use_cnt", "top_visits").alias("bad_top_counts"),
        )
        .filter("bad_station_counts > 0 OR bad_top_counts > 0")
    )


def compare_loyalty_forms(usage: DataFrame) -> DataFrame:
    """Compare the pair-level and member-level loyalty ratios by number of stations used."""
    pair_ratio = safe_divide("max_reg_use_cnt", "app_cnt")
    member_ratio = col("max_reg_use_rto")
    return (
        build_axis_features(usage, [REGULAR])
        .filter(has_all_features(REGULAR))
        .groupBy("use_reg_cnt")
        .agg(
            count("*").alias("n_rows"),
            count_if(pair_ratio != member_ratio).alias("n_different"),
            avg(pair_ratio).alias("mean_pair_rto"),
            F.max(pair_ratio).alias("max_pair_rto"),
            avg(member_ratio).alias("mean_member_rto"),
            F.max(member_ratio).alias("max_member_rto"),
        )
    )
