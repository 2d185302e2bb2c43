"""Feature engineering in wide (row per eligible customer) or long (per customer and axis) form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit, when

from forecourt.axes import AXES, FULL, REGULAR, Axis, LoyaltyForm
from forecourt.functions.draws import DEFAULT_SEED, uniform
from forecourt.functions.numeric import finite_or_null, safe_divide, min_max_scale
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.joins import lookup
from forecourt.operators.reshape import explode_by_axis
from forecourt.schemas import PAIR

# Positional feature column names, used when several axes share one table.
FEATURE_SLOTS = ("x1", "x2", "x3", "x4")

TEST_FRACTION = 0.3


def compute_member_totals(usage_df: DataFrame) -> DataFrame:
    """Sum each member's visits across all stations as ``total_app_cnt``."""
    non_null_df = usage_df.filter(col("member_no").isNotNull())
    return non_null_df.groupBy("member_no").agg(F.sum("app_cnt").alias("total_app_cnt"))


def with_member_totals(df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Add ``total_app_cnt``, computed over all of ``usage_df`` regardless of filters on ``df``."""
    return lookup(
        df, compute_member_totals(usage_df), ["member_no"], spread_by="reg_no"
    )


def build_axis_features(
    usage_df: DataFrame,
    axes: Sequence[Axis] = AXES,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE,
    loyalty_form: LoyaltyForm = LoyaltyForm.MEMBER,
) -> DataFrame:
    """Return eligible rows with the features of ``axes``, each either finite or null.

    A null feature excludes the row from that axis only. The only shuffle is for member totals; it
    is skipped if no axis needs them or if ``usage_df`` already has ``total_app_cnt``.
    """
    eligible_df = usage_df.filter(rule.holds())
    needs_totals = REGULAR in axes and loyalty_form is LoyaltyForm.MEMBER
    if needs_totals and "total_app_cnt" not in usage_df.columns:
        eligible_df = with_member_totals(eligible_df, usage_df)
    return derive_features(eligible_df, axes, loyalty_form)


def derive_features(
    df: DataFrame, axes: Sequence[Axis], loyalty_form: LoyaltyForm
) -> DataFrame:
    """Add the feature columns of ``axes``; this is the row-wise step of ``build_axis_features``."""
    visit_count_col = "app_cnt" if loyalty_form is LoyaltyForm.PAIR else "total_app_cnt"
    feature_exprs = {
        "max_reg_use_rto": safe_divide("max_reg_use_cnt", visit_count_col),
        "commute_rto": safe_divide("commute", "all_day"),
        "holy_rto": safe_divide(
            "weekend", col("weekend").cast("double") + col("weekday")
        ),
        **{name: finite_or_null(name) for name in FULL.features},
    }
    required_features = {name for axis in axes for name in axis.features}
    return df.withColumns(
        {
            name: expr
            for name, expr in feature_exprs.items()
            if name in required_features
        }
    )


def has_all_features(axis: Axis) -> Column:
    """Return whether a ``build_axis_features`` row has no null features for the axis."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in axis.features))


def build_feature_matrix(
    features_df: DataFrame, axes: Sequence[Axis] = AXES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per axis and usable row, with null-padded ``FEATURE_SLOTS`` in order."""

    def build_slot_columns(axis: Axis) -> dict[str, Column]:
        values = dict.fromkeys(FEATURE_SLOTS, lit(None)) | dict(
            zip(FEATURE_SLOTS, map(col, axis.features))
        )
        return {
            "usable": has_all_features(axis),
            **{s: v.cast("double") for s, v in values.items()},
        }

    return (
        explode_by_axis(features_df, axes, build_slot_columns, keep)
        .filter("usable")
        .drop("usable")
    )


def build_weighted_points(
    features_df: DataFrame, axes: Sequence[Axis] = AXES, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ``build_feature_matrix`` rows, storing each occurrence count as ``weight``.

    Three axes are derived from small counts, so their cardinality plateaus as the input grows.
    """
    matrix_df = build_feature_matrix(features_df, axes, keep)
    return matrix_df.groupBy(*matrix_df.columns).agg(count("*").alias("weight"))


def select_axis(matrix_df: DataFrame, axis: Axis) -> DataFrame:
    """Filter a feature matrix to one axis and restore its original feature names."""
    axis_df = matrix_df.filter(col("axis") == axis.name)
    return axis_df.withColumnsRenamed(dict(zip(FEATURE_SLOTS, axis.features))).drop(
        *FEATURE_SLOTS
    )


def compute_feature_ranges(matrix_df: DataFrame, group_col: str = "axis") -> DataFrame:
    """Compute each slot's minimum and maximum per group, as the arrays ``low`` and ``high``."""
    return matrix_df.groupBy(group_col).agg(
        array(*map(F.min, FEATURE_SLOTS)).alias("low"),
        array(*map(F.max, FEATURE_SLOTS)).alias("high"),
    )


def scaled_slots() -> dict[str, Column]:
    """Return each slot scaled to [0, 1], for rows joined with ``compute_feature_ranges`` output."""
    low, high = col("low"), col("high")
    return {
        slot: min_max_scale(slot, low[i], high[i])
        for i, slot in enumerate(FEATURE_SLOTS)
    }


def scale_matrix(matrix_df: DataFrame) -> DataFrame:
    """Min-max scale a feature matrix within each axis, broadcasting one row of ranges per axis."""
    joined_df = matrix_df.join(broadcast(compute_feature_ranges(matrix_df)), "axis")
    return joined_df.withColumns(scaled_slots()).drop("low", "high")


def with_holdout_flag(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    by_pair: bool = True,
) -> DataFrame:
    """Flag a reproducible random fraction of eligible rows with ``is_test``.

    Duplicate rows always land in the same split to prevent leakage; with ``by_pair``, so do all
    rows of a station-member pair. Rows with a null station or member ID are not treated as a pair.
    """
    random_value = uniform("holdout", seed, *PAIR, "app_cnt", "avg_oil_amt")
    if by_pair:
        has_pair_key = col("reg_no").isNotNull() & col("member_no").isNotNull()
        random_value = when(has_pair_key, uniform("holdout", seed, *PAIR)).otherwise(
            random_value
        )
    return df.withColumn("is_test", random_value < test_fraction)
