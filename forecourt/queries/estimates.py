"""Approximate queries that are cheaper to run than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import estimates
from forecourt.queries.defaults import CURRENT_VERSION, create_scratch_table
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import read_forests


def approx_station_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers and repeat customers per station."""
    return estimates.estimate_station_member_counts(Inputs(spark, data_dir).usage)


def approx_share_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the stations' customer type shares from hand labels."""
    return estimates.estimate_share_quantiles(Inputs(spark, data_dir).labels)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of visit counts, amounts, fill volumes and prices per district."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_district_quantiles(inputs.usage, inputs.stations)


def approx_rolling_district_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per district and month, then merge them into rolling six-month member counts."""
    inputs = Inputs(spark, data_dir)
    summaries = estimates.summarize_district_months(inputs.approvals, inputs.stations)
    return estimates.estimate_rolling_members(
        create_scratch_table(spark, "district-months").replace(summaries)
    )


def approx_shares_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall share of each customer type by scoring a 10% sample of members."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_shares_from_sample(
        inputs.usage, read_forests(inputs.trees, CURRENT_VERSION)
    )
