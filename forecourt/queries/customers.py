"""Queries for customer eligibility and model features."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.axes import AXES
from forecourt.operators import eligibility, evaluation, features, members
from forecourt.operators.visits import usage_from_approvals
from forecourt.queries.defaults import LAST_PAYMENT_MONTH
from forecourt.schemas import PAIR
from forecourt.sources.inputs import Inputs


def eligible_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training columns for repeat customers with a plausible mean fill volume."""
    return eligibility.filter_eligible_rows(
        eligibility.select_training_columns(Inputs(spark, data_dir).usage)
    )


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that each eligibility condition filters out, per station."""
    return eligibility.compute_eligibility_funnel(Inputs(spark, data_dir).usage)


def eligibility_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the eligible population under looser and stricter thresholds."""
    return eligibility.sweep_thresholds(Inputs(spark, data_dir).usage)


def member_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's total visit count and primary station."""
    return members.find_primary_stations(Inputs(spark, data_dir).usage)


def axis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 model features for every eligible row."""
    feature_columns = [name for axis in AXES for name in axis.features]
    features_df = features.build_axis_features(Inputs(spark, data_dir).usage)
    return features_df.select(*PAIR, "total_app_cnt", *feature_columns)


def loyalty_ratio_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pair-level and member-level definitions of the loyalty ratio."""
    return members.compare_loyalty_forms(Inputs(spark, data_dir).usage)


def scaled_axis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each axis's features by position, min-max scaled to [0, 1] as for clustering."""
    features_df = features.build_axis_features(Inputs(spark, data_dir).usage)
    scaled_df = features.scale_matrix(
        features.build_feature_matrix(features_df, keep=PAIR)
    )
    return scaled_df.select("axis", *PAIR, *features.FEATURE_SLOTS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible rows, with 30% of station-member pairs flagged as the holdout set."""
    eligible_df = eligibility.filter_eligible_rows(Inputs(spark, data_dir).usage)
    return features.with_holdout_flag(eligible_df).select(*PAIR, "app_cnt", "is_test")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each anchor feature's drift between the input usage table and the latest six months."""
    inputs = Inputs(spark, data_dir)
    latest_usage = usage_from_approvals(inputs.approvals, None, LAST_PAYMENT_MONTH)
    return evaluation.compute_feature_drift(inputs.usage, latest_usage)
