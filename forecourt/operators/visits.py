"""Derive visits from individual card payments and aggregate them into the usage table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from forecourt.functions.dates import (
    is_commute_hour,
    is_in_month_range,
    format_year_month,
    is_weekend,
)
from forecourt.functions.numeric import safe_divide
from forecourt.months import Month
from forecourt.operators.joins import lookup
from forecourt.operators.quality import usage_means
from forecourt.operators.stations import get_station_districts
from forecourt.runtime import materialize
from forecourt.schemas import PAIR, USAGE

ML_PER_LITRE = 1000
LATE_AFTER_HOURS = 72

# Metrics per station and member that are additive across months.
COUNTER_COLUMNS = ("app_cnt", "app_amt", "oil_ml", "commute", "weekday", "weekend")


def rejection_reason() -> Column:
    """Return why a payment is not a valid visit, or null. Card checks and refunds are rejected."""
    is_sale = (col("app_amt") > 0) & (col("oil_ml") > 0)
    return (
        when(col("reg_no").isNull() | col("member_no").isNull(), "missing_key")
        .when(col("approved_at").isNull(), "missing_time")
        .when(~is_sale.eqNullSafe(True), "bad_amount")
    )


def is_late() -> Column:
    """Return whether the issuer received the payment over ``LATE_AFTER_HOURS`` after approval."""
    return expr(f"received_at > approved_at + INTERVAL {LATE_AFTER_HOURS} HOURS")


def visits(approvals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate payments with no ``rejection_reason``. The filter is inlined to allow pushdown."""
    valid_approvals = approvals.filter(
        "reg_no IS NOT NULL AND member_no IS NOT NULL AND approved_at IS NOT NULL"
        " AND app_amt > 0 AND oil_ml > 0"
    )
    return valid_approvals.select(
        "approval_id", *PAIR, "approved_at", "app_amt", "oil_ml", *keep
    ).distinct()


def in_usage_window(month: Month) -> Column:
    """Return whether a payment falls in the usage window ending in ``month``."""
    return is_in_month_range("approved_at", month.window[0], month)


def counters() -> list[Column]:
    """Return the aggregate expressions that compute ``COUNTER_COLUMNS`` from visits."""
    return [
        count("*").alias("app_cnt"),
        F.sum("app_amt").alias("app_amt"),
        F.sum("oil_ml").alias("oil_ml"),
        count_if(is_commute_hour("approved_at")).alias("commute"),
        count_if(~is_weekend("approved_at")).alias("weekday"),
        count_if(is_weekend("approved_at")).alias("weekend"),
    ]


def compute_monthly_counters(approvals: DataFrame) -> DataFrame:
    """Aggregate ``COUNTER_COLUMNS`` by month (``ym``), station and member."""
    return (
        visits(approvals)
        .groupBy(format_year_month("approved_at").alias("ym"), *PAIR)
        .agg(*counters())
    )


def price_per_litre(amount: Column, millilitres: Column) -> Column:
    return safe_divide(amount, millilitres / ML_PER_LITRE)


def usage_from_approvals(
    approvals: DataFrame, stations: DataFrame | None, month: str
) -> DataFrame:
    """Build the usage table for the six months ending in ``month``.

    The result includes ``total_app_cnt`` so that scoring avoids a second shuffle by member. District
    prices are null for stations without a district, and for all stations if ``stations`` is None.
    """
    window_visits = visits(approvals.filter(in_usage_window(Month.parse(month))))
    return _build_usage(window_visits.groupBy(*PAIR).agg(*counters()), stations)


def usage_from_counters(
    monthly_counters: DataFrame, stations: DataFrame, month: str
) -> DataFrame:
    """Build the usage table from monthly counters, so several windows share one scan of payments."""
    window_counters = monthly_counters.filter(
        col("ym").isin(*map(str, Month.parse(month).window))
    )
    return _build_usage(
        window_counters.groupBy(*PAIR).agg(
            *(F.sum(c).alias(c) for c in COUNTER_COLUMNS)
        ),
        stations,
    )


def _build_usage(pair_counters: DataFrame, stations: DataFrame | None) -> DataFrame:
    pairs = materialize(pair_counters)
    member_stats = pairs.groupBy("member_no").agg(
        count("*").alias("use_reg_cnt"),
        F.max("app_cnt").alias("max_reg_use_cnt"),
        F.sum("app_cnt").alias("total_app_cnt"),
    )
    if stations is None:
        with_prices = pairs.withColumn("gungu_avg_prc", lit(None).cast("double"))
    else:
        with_prices = lookup(
            pairs,
            _compute_district_prices(pairs, stations),
            ["reg_no"],
            spread_by="member_no",
        )
    return (
        lookup(with_prices, member_stats, ["member_no"], spread_by="reg_no", like=pairs)
        .withColumns(
            {"oil_amt": col("oil_ml") / ML_PER_LITRE, "all_day": col("app_cnt")}
        )
        .withColumns(usage_means())
        .withColumn("oil_prc_diff", col("avg_oil_prc") - col("gungu_avg_prc"))
        .select(*USAGE, "total_app_cnt")
    )


def _compute_district_prices(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's ``gungu_avg_prc``. Integer sums make it independent of row order."""
    districts = get_station_districts(stations)
    prices = (
        pairs.groupBy("reg_no")
        .agg(F.sum("app_amt").alias("app_amt"), F.sum("oil_ml").alias("oil_ml"))
        .join(districts, "reg_no")
        .groupBy("gungu_cd")
        .agg(price_per_litre(F.sum("app_amt"), F.sum("oil_ml")).alias("gungu_avg_prc"))
    )
    return lookup(districts, prices, ["gungu_cd"], spread_by="reg_no").drop("gungu_cd")
