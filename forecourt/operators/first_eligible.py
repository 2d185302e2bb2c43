"""Find the visit at which a member first becomes a repeat customer of a station."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from forecourt.functions.dates import month_number, quarter_hour_number
from forecourt.functions.numeric import safe_divide
from forecourt.months import WINDOW_MONTHS
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.skew import compute_salt_buckets
from forecourt.operators.visits import ML_PER_LITRE
from forecourt.schemas import PAIR


def with_running_totals(visits_df: DataFrame) -> DataFrame:
    """Set each visit's ``app_cnt`` and ``oil_ml`` to running totals for its station-member pair.

    Totals cover the visit itself and the pair's earlier visits in the usage window of its month.
    Skewed pairs are partitioned into 15-minute slices, each seeded with an offset row that holds
    the totals before that slice.
    """
    df = visits_df.withColumns(
        {"month_no": month_number("approved_at"), "app_cnt": lit(1)}
    )
    partition_cols = list(PAIR)
    salt_buckets = compute_salt_buckets(visits_df, PAIR)
    if salt_buckets is not None:
        partition_cols.append("slice_no")
        df = df.withColumn(
            "slice_no", when(salt_buckets > 1, quarter_hour_number("approved_at"))
        )
        slice_running_totals = _running_totals(Window.partitionBy(*PAIR), "slice_no")
        offsets_df = (
            df.filter(salt_buckets > 1)
            .groupBy(*partition_cols, "month_no")
            .agg(*(F.sum(name).alias(name) for name in slice_running_totals))
            .withColumns(
                {
                    name: total - col(name)
                    for name, total in slice_running_totals.items()
                }
            )
        )
        df = df.unionByName(offsets_df, allowMissingColumns=True)

    # Offset rows have a null timestamp, so they sort before the visits in their slice.
    totals = _running_totals(
        Window.partitionBy(*partition_cols), "approved_at", "approval_id"
    )
    return df.withColumns(totals).filter(col("approved_at").isNotNull())


def first_eligible_visit(rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE) -> Column:
    """Aggregate a pair's ``with_running_totals`` rows to its first eligible visit, or null."""
    mean_fill = safe_divide("oil_ml", col("app_cnt") * ML_PER_LITRE)
    visit = struct("approved_at", "approval_id", "app_cnt")
    return F.min(when(rule.admits(col("app_cnt"), mean_fill), visit))


def _running_totals(window: WindowSpec, *order_cols: str) -> dict[str, Column]:
    """Return cumulative sums up to the current row, excluding months outside its usage window."""
    cumulative_window = window.orderBy("month_no", *order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    expired_window = window.orderBy("month_no").rangeBetween(
        Window.unboundedPreceding, -WINDOW_MONTHS
    )
    return {
        name: F.sum(name).over(cumulative_window)
        - zeroifnull(F.sum(name).over(expired_window))
        for name in ("app_cnt", "oil_ml")
    }
