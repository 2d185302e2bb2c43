"""Backtest customer classes against customer behaviour after classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from forecourt.axes import AXES
from forecourt.functions.numeric import safe_divide, total
from forecourt.months import Month
from forecourt.operators.joins import lookup
from forecourt.operators.reshape import explode_by_axis
from forecourt.operators.visits import (
    COUNTER_COLUMNS,
    ML_PER_LITRE,
    counters,
    in_usage_window,
    visits,
)
from forecourt.runtime import run_in_parallel, snapshot
from forecourt.schemas import PAIR


def backtest_classes(scored: DataFrame, approvals: DataFrame, month: str) -> DataFrame:
    """Aggregate pair counts and visit metrics by axis and class for the six months ending ``month``.

    Each member-station pair is assigned the highest class among its ``scored`` rows. Only members
    present in ``approvals`` are included. ``station_rto`` is the share of their visits made to the
    pair's station.
    """
    class_aggs = [F.max(axis.label_column).alias(axis.label_column) for axis in AXES]
    pairs = scored.dropna(subset=list(PAIR)).groupBy(*PAIR).agg(*class_aggs)
    pair_visits = (
        visits(approvals.filter(in_usage_window(Month.parse(month))))
        .groupBy(*PAIR)
        .agg(*counters())
    )
    pairs, pair_visits = run_in_parallel(
        scored.sparkSession, snapshot, [pairs, pair_visits]
    )
    member_totals = (
        pair_visits.select("member_no", "app_cnt")
        .union(approvals.select("member_no", lit(0)))
        .groupBy("member_no")
        .agg(F.sum("app_cnt").alias("total_app_cnt"))
    )
    cohort = lookup(
        pairs, member_totals, ["member_no"], spread_by="reg_no", how="inner"
    )
    by_axis = explode_by_axis(
        cohort.join(pair_visits, list(PAIR), "left"),
        AXES,
        lambda axis: {"class_no": col(axis.label_column)},
        keep=[*COUNTER_COLUMNS, "total_app_cnt"],
    )
    n_visits = total("app_cnt")
    return (
        by_axis.filter(isnotnull("class_no"))
        .groupBy("axis", "class_no")
        .agg(
            count("*").alias("n_pairs"),
            count("app_cnt").alias("n_returned"),
            n_visits.alias("app_cnt"),
            safe_divide(n_visits, total("total_app_cnt")).alias("station_rto"),
            safe_divide(total("commute"), n_visits).alias("commute_rto"),
            safe_divide(total("oil_ml") / ML_PER_LITRE, n_visits).alias("avg_oil_amt"),
            safe_divide(total("weekend"), n_visits).alias("holy_rto"),
        )
    )
