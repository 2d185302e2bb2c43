"""Customer segmentation queries and cluster quality diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.axes import COMMUTE, FULL, REGULAR, WEEKEND
from forecourt.operators import segment_checks
from forecourt.operators.features import build_axis_features
from forecourt.operators.segments import (
    fit_segments,
    assign_segments,
    segments_by_district,
)
from forecourt.sources.inputs import Inputs


def segment_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row to the loyal (1) or ordinary (0) segment."""
    return assign_segments(Inputs(spark, data_dir).usage, REGULAR)


def segment_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row to the commuter (1) or all-day (0) segment."""
    return assign_segments(Inputs(spark, data_dir).usage, COMMUTE)


def segment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row to the full-tank (1) or thrifty (0) segment."""
    return assign_segments(Inputs(spark, data_dir).usage, FULL)


def segment_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row to the weekend (1) or weekday (0) segment."""
    return assign_segments(Inputs(spark, data_dir).usage, WEEKEND)


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid and per-feature standard deviation of all eight clusters."""
    return segment_checks.describe_segments(
        fit_segments(_load_features(spark, data_dir))
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for both clusters of each axis, without sampling."""
    return segment_checks.compute_silhouette(
        fit_segments(_load_features(spark, data_dir))
    )


def segment_best_of_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clusterings from ten random initializations for each axis."""
    return segment_checks.compare_random_starts(_load_features(spark, data_dir))


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster compactness for each axis across cluster counts up to six."""
    return segment_checks.sweep_cluster_counts(_load_features(spark, data_dir))


def segment_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full-tank and thrifty segments separately per district to reflect local prices."""
    inputs = Inputs(spark, data_dir)
    return segments_by_district(inputs.usage, inputs.stations)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_axis_features(Inputs(spark, data_dir).usage)
