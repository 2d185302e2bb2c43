"""Train on unlabelled data: cluster each axis, then fit a forest to predict the cluster labels."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from forecourt.axes import AXES, CLASSES, Axis, LoyaltyForm
from forecourt.errors import MissingClassError
from forecourt.functions.labels import CUTOFF, exceeds_cutoff
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.evaluation import confusion_counts, format_confusion_table
from forecourt.operators.features import (
    FEATURE_SLOTS,
    TEST_FRACTION,
    build_axis_features,
    has_all_features,
    select_axis,
    with_holdout_flag,
)
from forecourt.operators.forest import Forest
from forecourt.operators.forest_fit import (
    FULLY_GROWN_SETTINGS,
    ForestSettings,
    fit_forest,
)
from forecourt.operators.reshape import value_for_row_axis, explode_by_axis
from forecourt.operators.segments import AxisSegments, RandomStarts, fit_segments
from forecourt.runtime import run_in_parallel, create_small_df
from forecourt.schemas import PAIR

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for row eligibility, the holdout split, and forest fitting and evaluation.

    If ``starts`` is None, k-means is initialized by splitting each axis's anchor range in half.
    """

    rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE
    loyalty_form: LoyaltyForm = LoyaltyForm.MEMBER
    test_share: float = TEST_FRACTION
    forest: ForestSettings = FULLY_GROWN_SETTINGS
    cutoff: float = CUTOFF
    starts: RandomStarts | None = None


DEFAULT_TRAINING = TrainingSettings()


@dataclass(frozen=True)
class AxisTrainingResult:
    """The fitted forest for one axis, with the expressions for its labels and holdout flag."""

    forest: Forest
    class_sizes: Sequence[int]
    cluster_no: Column
    is_test: Column
    scaled_features: Sequence[Column]

    def judge(self, df: DataFrame, cutoff: float) -> DataFrame:
        """Score ``df``, setting ``cluster_no``, ``is_test``, ``probability`` and ``predicted``."""
        return (
            df.withColumns({"cluster_no": self.cluster_no, "is_test": self.is_test})
            .withColumn("probability", self.forest.probability())
            .withColumn("predicted", exceeds_cutoff("probability", cutoff))
        )


@dataclass(frozen=True)
class TrainingResult:
    """The result of ``train``, including the feature rows and weighted points it used."""

    features: DataFrame
    points: DataFrame
    of: Mapping[Axis, AxisTrainingResult]
    cutoff: float

    @property
    def forests(self) -> list[Forest]:
        return [result.forest for result in self.of.values()]

    def labelled_rows(self, axis: Axis) -> DataFrame:
        """Return every usable row for ``axis`` with its cluster label and the forest's prediction."""
        return self.of[axis].judge(
            self.features.filter(has_all_features(axis)), self.cutoff
        )

    def labelled_matrix(self) -> DataFrame:
        """Return the scaled features, cluster label and prediction for each axis and usable row."""

        def build_axis_columns(axis: Axis) -> dict[str, Column]:
            result = self.of[axis]
            return {
                **dict.fromkeys(FEATURE_SLOTS, lit(None).cast("double")),
                **dict(zip(FEATURE_SLOTS, result.scaled_features)),
                "cluster_no": result.cluster_no,
                "is_test": result.is_test,
                "predicted": exceeds_cutoff(result.forest.probability(), self.cutoff),
            }

        exploded = explode_by_axis(
            self.features, self.of, build_axis_columns, keep=PAIR
        )
        columns = ["axis", *PAIR, *FEATURE_SLOTS, "cluster_no", "is_test", "predicted"]
        return exploded.filter(isnotnull("cluster_no")).select(columns)

    def confusion(self) -> DataFrame:
        """Return the holdout confusion matrices, measured against cluster labels, not ground truth."""
        predictions = (
            result.judge(select_axis(self.points, axis), self.cutoff)
            .filter("is_test")
            .selectExpr("axis", "cluster_no AS actual", "predicted", "weight")
            for axis, result in self.of.items()
        )
        return format_confusion_table(
            confusion_counts(reduce(DataFrame.union, predictions), list(self.of))
        )

    def with_class_sizes(self, confusion: DataFrame) -> DataFrame:
        """Add each axis's ``n_rows`` and ``n_class_1`` to its confusion matrix."""
        sizes = value_for_row_axis(self.of, lambda axis: lit(self.of[axis].class_sizes))
        n_class_0, n_class_1 = (sizes[label].cast("bigint") for label in CLASSES)
        with_sizes = confusion.withColumns(
            {"n_rows": n_class_0 + n_class_1, "n_class_1": n_class_1}
        )
        return with_sizes.select(
            "axis", "predicted", "n_rows", "n_class_1", "actual_1", "actual_0"
        )

    def importances(self) -> DataFrame:
        """Return feature importances, one row per axis and feature, summing to 1 per axis."""
        rows = [
            (axis.name, feature, sum(result.class_sizes), importance)
            for axis, result in self.of.items()
            for feature, importance in zip(axis.features, result.forest.importances)
        ]
        schema = "axis string, feature string, n_rows bigint, importance double"
        return create_small_df(self.features.sparkSession, rows, schema)


def train(
    usage: DataFrame,
    axes: Sequence[Axis] = AXES,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> TrainingResult:
    """Cluster all usable rows for each axis, then fit its forest on the training split.

    ``usage`` is aggregated into weighted points in one pass; all later steps use those points.
    """
    features = with_holdout_flag(
        build_axis_features(usage, axes, settings.rule, settings.loyalty_form),
        settings.test_share,
        settings.forest.seed,
        by_pair=False,
    )
    segments = fit_segments(features, axes, keep=["is_test"], starts=settings.starts)
    results = run_in_parallel(
        usage.sparkSession, lambda a: _train_axis(segments, a, settings), axes
    )
    return TrainingResult(
        features, segments.points, dict(zip(axes, results)), settings.cutoff
    )


def _train_axis(
    segments: AxisSegments, axis: Axis, settings: TrainingSettings
) -> AxisTrainingResult:
    """Fit the forest for one axis, using its cluster assignments as labels.

    A class of only a few outliers may fall entirely in the holdout set. It is then moved to the
    training set, which is logged as a warning and noted in the forest's ``record`` metadata.
    """
    cluster_no = segments.class_of_row(axis)
    points = select_axis(segments.points, axis).withColumn("label", cluster_no)
    holdout_classes = set(CLASSES)
    while True:
        is_test = col("is_test") & cluster_no.isin(holdout_classes)
        try:
            forest = fit_forest(
                points.filter(~is_test), axis, settings.forest, settings.loyalty_form
            )
        except MissingClassError as exc:
            log.warning("%s, so none of that class is held out for evaluation", exc)
            holdout_classes.remove(exc.label)
        else:
            break
    axis_segments = segments.of[axis]
    metadata = {
        **forest.record,
        "classes_not_held_out": sorted(set(CLASSES) - holdout_classes),
    }
    if axis_segments.trials:
        metadata |= {
            "start_costs": axis_segments.trials.costs,
            "chosen_start": axis_segments.trials.best + 1,
        }
    scaled_features = axis_segments.scale.of_columns(axis.features)
    return AxisTrainingResult(
        replace(forest, record=metadata),
        axis_segments.sizes,
        cluster_no,
        is_test,
        scaled_features,
    )
