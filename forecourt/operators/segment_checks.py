"""Summary statistics for customer segments, and diagnostics for using two clusters per axis."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, greatest, lit, when

from forecourt.axes import AXES, CLASSES
from forecourt.functions.draws import DEFAULT_SEED
from forecourt.functions.numeric import safe_divide, total
from forecourt.operators import kmeans
from forecourt.operators.features import FEATURE_SLOTS, build_weighted_points
from forecourt.operators.seeding import sample_candidates
from forecourt.operators.segments import (
    AxisSegments,
    RandomStarts,
    Segments,
    compute_scales,
    validate_axes_splittable,
    scale_points,
)
from forecourt.runtime import cached, materialize, create_small_df

BORDERLINE_SILHOUETTE = 0.25


def describe_segments(segments: AxisSegments) -> DataFrame:
    """Return the size, mean and population standard deviation per axis, class and feature."""
    mean, weight = col("mean"), col("weight")
    diffs = [col(slot) - mean[i] for i, slot in enumerate(FEATURE_SLOTS)]
    variances = (
        _with_class_stats(segments)
        .groupBy("axis", "cluster_no")
        .agg(array(*(F.sum(weight * diff * diff) / F.sum(weight) for diff in diffs)))
    )
    stddevs = {
        (axis, label): np.sqrt(values) for axis, label, values in variances.collect()
    }
    rows = [
        (axis.name, label, feature, segmentation.sizes[label], *stats)
        for (axis, segmentation), label in product(segments.of.items(), CLASSES)
        for feature, *stats in zip(
            axis.features,
            segmentation.means[label],
            segmentation.scale.undo(segmentation.means[label]),
            stddevs[axis.name, label] * segmentation.scale.span,
        )
    ]
    return create_small_df(
        segments.points.sparkSession,
        rows,
        "axis string, cluster_no int, feature string, n_rows bigint,"
        " scaled_mean double, mean_value double, std_value double",
    )


def compute_silhouette(segments: AxisSegments) -> DataFrame:
    """Compute the exact mean silhouette per axis and class, using squared Euclidean distance.

    No pairwise join is needed: the sum of a row's squared distances to a class equals the class
    size times the row's squared distance to the class mean, plus the class cost.
    """

    def sum_squared_distances(
        mean_column: str, size_column: str, cost_column: str
    ) -> Column:
        diffs = [
            col(slot) - col(mean_column)[i] for i, slot in enumerate(FEATURE_SLOTS)
        ]
        return col(size_column) * sum(diff * diff for diff in diffs) + col(cost_column)

    within = safe_divide(sum_squared_distances("mean", "size", "cost"), col("size") - 1)
    between = sum_squared_distances("other_mean", "other_size", "other_cost") / col(
        "other_size"
    )
    score = safe_divide(col("between") - col("within"), greatest("within", "between"))
    weight = col("weight")
    return (
        _with_class_stats(segments)
        .withColumns({"within": within, "between": between})
        .withColumn("score", coalesce(score, lit(0.0)))
        .groupBy("axis", "cluster_no")
        .agg(
            F.sum(weight).alias("n_rows"),
            (F.sum(weight * col("score")) / F.sum(weight)).alias("mean_silhouette"),
            total(when(col("score") < BORDERLINE_SILHOUETTE, weight)).alias(
                "n_borderline"
            ),
        )
    )


def compare_random_starts(
    features: DataFrame, n_starts: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run 2-means on each axis from several random initializations and flag the lowest-cost run."""
    points = materialize(build_weighted_points(features))
    scales = compute_scales(points, "axis")
    validate_axes_splittable(scales, AXES)
    rows = []
    for axis, trials in (
        RandomStarts(n_starts, seed).run(points, "axis", scales).items()
    ):
        baseline, results, costs = trials
        rows += [
            (
                axis,
                i + 1,
                baseline.size,
                baseline.cost,
                cost,
                result.smallest_size,
                i == trials.best,
            )
            for i, (result, cost) in enumerate(zip(results, costs))
        ]
    return create_small_df(
        features.sparkSession,
        rows,
        "axis string, start_no int, n_rows bigint, total_cost double, cost double,"
        " n_smaller bigint, is_best boolean",
    )


def sweep_cluster_counts(
    features: DataFrame, max_k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each non-empty axis's best cost with at most k clusters, for k from 1 to ``max_k``."""
    points = materialize(build_weighted_points(features))
    scales = compute_scales(points, "axis")
    rows = []
    if scales:
        with cached(scale_points(points, "axis", scales)) as scaled:
            rows = _compute_costs_by_k(scaled, list(scales), max_k, seed)
    schema = "axis string, k int, n_rows bigint, total_cost double, cost double, n_smallest bigint"
    return create_small_df(features.sparkSession, rows, schema)


def _compute_costs_by_k(
    points: DataFrame, axes: Sequence[str], max_k: int, seed: int
) -> list[tuple]:
    rng = np.random.default_rng(seed)
    baselines = kmeans.summarize_groups(points, len(axes))
    candidates = sample_candidates(points, baselines, seed)
    inits = [
        sample.good_start(k, rng) for sample in candidates for k in range(2, max_k + 1)
    ]
    results = kmeans.run_lloyd(points, inits)
    rows = []
    for axis, baseline in zip(axes, baselines):
        results_by_k = [
            baseline,
            *(result for result in results if result.group_no == baseline.group_no),
        ]
        for k in range(1, max_k + 1):
            best = min(results_by_k[:k], key=lambda result: result.cost)
            rows.append(
                (axis, k, baseline.size, baseline.cost, best.cost, best.smallest_size)
            )
    return rows


def _with_class_stats(segments: AxisSegments) -> DataFrame:
    """Join each scaled point with the mean, size and cost of its own class and the other class."""

    def get_class_stats(segmentation: Segments, label: int) -> tuple:
        return (
            segmentation.means[label].tolist(),
            segmentation.sizes[label],
            segmentation.costs[label],
        )

    class_stats = create_small_df(
        segments.points.sparkSession,
        [
            (
                axis.name,
                label,
                *get_class_stats(segmentation, label),
                *get_class_stats(segmentation, 1 - label),
            )
            for (axis, segmentation), label in product(segments.of.items(), CLASSES)
        ],
        "axis string, cluster_no int, mean array<double>, size bigint, cost double,"
        " other_mean array<double>, other_size bigint, other_cost double",
    )
    return segments.classified_points().join(
        broadcast(class_stats), ["axis", "cluster_no"]
    )
