"""Segment customers into two classes per axis using k-means on min-max scaled features.

Random initialization would make the clusters and their labels vary between runs. Centroids are
therefore initialized from the upper and lower halves of the axis's anchor feature range, and
class 1 is the final cluster with the higher anchor mean. If a single outlier would make up one
of those halves, use ``RandomStarts`` to pick the lowest-cost of several seeded initializations.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, zeroifnull

from forecourt.axes import AXES, CLASSES, FULL, Axis
from forecourt.errors import InputError, TrainingError
from forecourt.functions.draws import DEFAULT_SEED, random_int
from forecourt.operators import kmeans
from forecourt.operators.features import (
    FEATURE_SLOTS,
    build_axis_features,
    compute_feature_ranges,
    has_all_features,
    scaled_slots,
    build_weighted_points,
)
from forecourt.operators.reshape import value_for_row_axis
from forecourt.operators.seeding import sample_candidates
from forecourt.operators.stations import with_district
from forecourt.runtime import cached, materialize, create_small_df, snapshot
from forecourt.schemas import PAIR

# Maximum number of groups whose ranges and centroids are held in memory and broadcast at once.
MAX_GROUPS = 10_000


@dataclass(frozen=True)
class Scale:
    """Min-max scaling bounds for one group, per feature slot. Both are 0 for unused slots."""

    low: np.ndarray
    high: np.ndarray

    @property
    def span(self) -> np.ndarray:
        return self.high - self.low

    def including(self, other: "Scale") -> "Scale":
        return Scale(np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def of_values(self, values: np.ndarray) -> np.ndarray:
        return (values - self.low) / np.where(self.span > 0, self.span, 1.0)

    def of_columns(self, features: Sequence[str]) -> list[Column]:
        bounds = zip(features, self.low.tolist(), self.span.tolist())
        return [(col(name) - low) / (span or 1.0) for name, low, span in bounds]

    def undo(self, scaled: np.ndarray) -> np.ndarray:
        return self.low + scaled * self.span


class SplitTrials(NamedTuple):
    """One group's unsplit summary, plus the clustering and cost from each initialization."""

    whole: kmeans.Clustering
    results: list[kmeans.Clustering]
    costs: list[float]

    @property
    def best(self) -> int:
        return self.costs.index(min(self.costs))


@dataclass(frozen=True)
class RandomStarts:
    """Seeded random initializations for k-means with k=2."""

    count: int = 10
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.count < 1:
            raise InputError(f"k-means needs at least one start; got {self.count}")

    def run(
        self, points: DataFrame, group_col: str, scales: Mapping[str, Scale]
    ) -> dict[str, SplitTrials]:
        """Run k-means to convergence from each initialization for every group in ``scales``."""
        rng = np.random.default_rng(self.seed)
        with cached(scale_points(points, group_col, scales)) as scaled:
            summaries = kmeans.summarize_groups(scaled, len(scales))
            candidates = sample_candidates(scaled, summaries, self.seed)
            starts = [
                start
                for sample in candidates
                for start in sample.random_pairs(self.count, rng)
            ]
            results = kmeans.run_lloyd(scaled, starts)
        trials = {}
        for name, summary in zip(scales, summaries):
            group_results = [
                result for result in results if result.group_no == summary.group_no
            ]
            # Runs with identical assignments share one cost, so rounding error cannot break the tie.
            cost_by_membership = {
                result.membership: min(result.cost, summary.cost)
                for result in group_results
            }
            trials[name] = SplitTrials(
                summary,
                group_results,
                [cost_by_membership[result.membership] for result in group_results],
            )
        return trials


@dataclass(frozen=True)
class Segments:
    """One group's two classes. ``sizes``, ``means`` (scaled) and ``costs`` are indexed by class."""

    scale: Scale
    clustering: kmeans.Clustering
    anchor_position: int
    trials: SplitTrials | None = None

    @property
    def clusters(self) -> list[int]:
        """The cluster indices for class 0 and class 1, in that order."""
        first, second = self.clustering.means[:, self.anchor_position]
        return [1, 0] if first > second else [0, 1]

    @property
    def sizes(self) -> list[int]:
        return self.clustering.sizes[self.clusters].tolist()

    @property
    def means(self) -> np.ndarray:
        return self.clustering.means[self.clusters]

    @property
    def costs(self) -> list[float]:
        return self.clustering.costs[self.clusters].tolist()

    def classify(self, point: Sequence[Column]) -> Column:
        """Return the class of a scaled point, or null if any feature is null."""
        first_distance, second_distance = (
            kmeans.squared_distance(point, c) for c in self.clustering.centres
        )
        in_second_cluster = second_distance < first_distance
        return (
            in_second_cluster if self.clusters == [0, 1] else ~in_second_cluster
        ).cast("int")


@dataclass(frozen=True)
class AxisSegments:
    """Segments per axis, with the ``build_weighted_points`` output they were fitted on."""

    points: DataFrame
    of: Mapping[Axis, Segments]

    def class_of_row(self, axis: Axis) -> Column:
        """Return a row's class on ``axis``, computed from named feature columns rather than slots."""
        segments = self.of[axis]
        return segments.classify(segments.scale.of_columns(axis.features))

    def classified_points(self) -> DataFrame:
        """Return the scaled points of all axes, with their class in ``cluster_no``."""
        scales = {axis.name: segments.scale for axis, segments in self.of.items()}
        point = [col(slot) for slot in FEATURE_SLOTS]
        cluster_no = value_for_row_axis(
            self.of, lambda axis: self.of[axis].classify(point)
        )
        scaled = scale_points(self.points, "axis", scales)
        # The value is never null. Making it non-nullable stops joins recomputing it in a null check.
        return scaled.withColumn("cluster_no", zeroifnull(cluster_no))


def fit_segments(
    features: DataFrame,
    axes: Sequence[Axis] = AXES,
    keep: Sequence[str] = (),
    starts: RandomStarts | None = None,
) -> AxisSegments:
    """Cluster all ``axes`` with a single scan of ``features``. Points retain the ``keep`` columns.

    Raises:
        TrainingError: An axis has no usable rows, or its anchor feature is constant.
    """
    points = build_weighted_points(features, axes, keep)
    # One axis holds nearly all the points; partition by axis so reads of the others can prune it.
    points = (
        snapshot(points, partition_by=["axis"])
        if len(axes) > 1
        else materialize(points)
    )
    scales = compute_scales(points, "axis")
    validate_axes_splittable(scales, axes)
    anchor_positions = {axis.name: axis.anchor_position for axis in axes}
    if starts is None:
        segments_by_axis = bisect_groups(points, "axis", scales, anchor_positions)
    else:
        segments_by_axis = {
            name: Segments(
                scales[name],
                trials.results[trials.best],
                anchor_positions[name],
                trials,
            )
            for name, trials in starts.run(points, "axis", scales).items()
        }
    return AxisSegments(points, {axis: segments_by_axis[axis.name] for axis in axes})


def assign_segments(usage: DataFrame, axis: Axis) -> DataFrame:
    """Return the keys, features and class (``cluster_no``) of every usable row for ``axis``."""
    features = build_axis_features(usage, [axis]).filter(has_all_features(axis))
    cluster_no = fit_segments(features, [axis]).class_of_row(axis)
    return features.select(*PAIR, *axis.features, cluster_no.alias("cluster_no"))


def segments_by_district(
    usage: DataFrame,
    stations: DataFrame,
    axis: Axis = FULL,
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Cluster one axis separately per district and return each class's size and feature means.

    Districts share each k-means iteration, and none is collected into a single task. If there are
    more than ``max_groups``, they are processed in batches. Districts with a constant anchor
    feature are omitted.
    """
    district_features = with_district(
        build_axis_features(usage, [axis]), stations, spread_by="member_no"
    )
    points = materialize(
        build_weighted_points(district_features, [axis], keep=["gungu_cd"])
    )
    n_batches = (
        math.ceil(points.select("gungu_cd").distinct().count() / max_groups) or 1
    )
    schema = "gungu_cd string, cluster_no int, n_rows bigint, "
    schema += ", ".join(f"{name} double" for name in axis.features)

    def summarize_batch(batch_no: int) -> DataFrame:
        batch = points.filter(
            random_int(n_batches, "turn", DEFAULT_SEED, "gungu_cd") == batch_no
        )
        scales = compute_scales(batch, "gungu_cd")
        district_segments = bisect_groups(
            batch, "gungu_cd", scales, dict.fromkeys(scales, axis.anchor_position)
        )
        rows = [
            (
                district,
                label,
                s.sizes[label],
                *s.scale.undo(s.means[label])[: len(axis.features)],
            )
            for district, s in district_segments.items()
            for label in CLASSES
        ]
        return materialize(create_small_df(usage.sparkSession, rows, schema))

    return reduce(DataFrame.union, map(summarize_batch, range(1, n_batches + 1)))


def compute_scales(points: DataFrame, group_col: str) -> dict[str, Scale]:
    """Collect each group's scale, sorted by group name. The caller must bound the group count."""

    def to_slot_array(values: list[float | None]) -> np.ndarray:
        return np.array([value or 0.0 for value in values])

    ranges = sorted(compute_feature_ranges(points, group_col).collect())
    return {
        name: Scale(to_slot_array(low), to_slot_array(high))
        for name, low, high in ranges
    }


def validate_axes_splittable(scales: Mapping[str, Scale], axes: Sequence[Axis]) -> None:
    for axis in axes:
        if axis.name not in scales:
            raise TrainingError(
                f"axis {axis.name} has no eligible row with complete features"
            )
        if scales[axis.name].span[axis.anchor_position] == 0:
            raise TrainingError(
                f"axis {axis.name} cannot be split: {axis.anchor} is constant"
            )


def scale_points(
    points: DataFrame, group_col: str, scales: Mapping[str, Scale]
) -> DataFrame:
    """Min-max scale the groups in ``scales`` for k-means, assigning ``group_no`` in that order."""
    rows = [
        (name, group_no, scale.low, scale.high)
        for group_no, (name, scale) in enumerate(scales.items())
    ]
    schema = f"{group_col} string, group_no int, low array<double>, high array<double>"
    ranges = create_small_df(points.sparkSession, rows, schema)
    slots = [
        coalesce(value, lit(0.0)).alias(slot) for slot, value in scaled_slots().items()
    ]
    return points.join(broadcast(ranges), group_col).select(
        group_col, "group_no", "weight", *slots
    )


def bisect_groups(
    points: DataFrame,
    group_col: str,
    scales: Mapping[str, Scale],
    anchor_positions: Mapping[str, int],
) -> dict[str, Segments]:
    """Cluster each group in ``scales``, initialized by splitting its anchor range at the midpoint.

    Groups with a constant anchor feature are omitted.
    """
    scales = {
        name: scale
        for name, scale in scales.items()
        if scale.span[anchor_positions[name]] > 0
    }
    if not scales:
        return {}
    positions = [anchor_positions[name] for name in scales]
    anchor_sql = f"array({', '.join(FEATURE_SLOTS)})[array({', '.join(map(str, positions))})[group_no]]"
    placeholder_starts = [
        kmeans.Initialization(group_no, np.zeros((2, len(FEATURE_SLOTS))))
        for group_no in range(len(scales))
    ]
    with cached(scale_points(points, group_col, scales)) as scaled:
        initial_splits = kmeans.assign_clusters(
            scaled, placeholder_starts, by=f"int({anchor_sql} >= 0.5)"
        )
        clusterings = kmeans.run_lloyd(
            scaled, [split.next_start() for split in initial_splits]
        )
    return {
        name: Segments(scale, clustering, anchor_positions[name])
        for (name, scale), clustering in zip(scales.items(), clusterings)
    }
