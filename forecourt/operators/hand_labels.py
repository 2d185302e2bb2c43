"""Evaluate and train forests using manually assigned customer type labels."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, isnotnull, lit, when

from forecourt.axes import AXES, Axis
from forecourt.functions.draws import random_int
from forecourt.functions.labels import (
    exceeds_cutoff,
    reaches_cutoff,
    valid_label_or_null,
)
from forecourt.functions.numeric import total
from forecourt.operators.evaluation import confusion_counts
from forecourt.operators.features import (
    build_axis_features,
    has_all_features,
    with_holdout_flag,
)
from forecourt.operators.forest import Forest
from forecourt.operators.forest_fit import (
    ForestSettings,
    TrainingSet,
    fit_forest,
    fit_mllib_forest,
    build_training_set,
)
from forecourt.operators.joins import lookup
from forecourt.operators.reshape import aggregate_as_rows, explode_by_axis
from forecourt.operators.scoring import build_scoring_features
from forecourt.runtime import run_in_parallel, materialize, create_small_df, snapshot
from forecourt.schemas import PAIR

# Hand labels are noisy. Limit the depth because fully grown trees would overfit the errors.
NOISE_TOLERANT_SETTINGS = ForestSettings(max_depth=8, widen_if_stalled=False, bins=64)

MAJORITY_CUTOFF = 0.5


def with_hand_labels(
    df: DataFrame,
    labels: DataFrame,
    axes: Sequence[Axis] = AXES,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each axis's hand label without duplicating rows. Conflicting labels resolve to 1."""
    deduplicated_labels = (
        labels.dropna(subset=list(PAIR))
        .groupBy(*PAIR)
        .agg(
            *(
                F.max(valid_label_or_null(axis.label_column)).alias(axis.label_column)
                for axis in axes
            )
        )
    )
    return lookup(df, deduplicated_labels, PAIR, spread_by="avg_oil_amt", like=like)


def evaluate_against_hand_labels(
    usage: DataFrame, labels: DataFrame, forests: Sequence[Forest]
) -> DataFrame:
    """Return the ``confusion_counts`` of the forests on the hand-labelled rows."""
    forest_by_axis = {forest.axis: forest for forest in forests}
    df = with_hand_labels(
        build_scoring_features(usage, forests), labels, list(forest_by_axis), like=usage
    )
    labelled = df.dropna(
        how="all", subset=[axis.label_column for axis in forest_by_axis]
    )

    def build_columns(axis: Axis) -> dict[str, Column]:
        predicted = exceeds_cutoff(forest_by_axis[axis].probability())
        return {
            "actual": col(axis.label_column),
            "predicted": predicted,
            "weight": lit(1),
        }

    return confusion_counts(
        explode_by_axis(labelled, forest_by_axis, build_columns).dropna(),
        list(forest_by_axis),
    )


def propagate_labels(
    usage: DataFrame,
    labels: DataFrame,
    settings: ForestSettings = NOISE_TOLERANT_SETTINGS,
) -> DataFrame:
    """Fit one forest per axis on the hand labels and predict a probability for every usable row.

    ``is_test`` flags the labelled rows held out from training. All rows of a station-member pair
    fall in the same split.
    """
    required_columns = [
        name for axis in AXES for name in (*axis.features, axis.label_column)
    ]
    labelled = with_hand_labels(build_axis_features(usage), labels, like=usage)
    df = snapshot(
        with_holdout_flag(labelled, seed=settings.seed).select(
            *PAIR, "is_test", *required_columns
        )
    )

    def fit(axis: Axis) -> Forest:
        return fit_forest(
            _build_training_examples(df.filter("NOT is_test"), axis), axis, settings
        )

    forests = dict(zip(AXES, run_in_parallel(usage.sparkSession, fit, AXES)))

    def build_columns(axis: Axis) -> dict[str, Column]:
        label = col(axis.label_column)
        held_out = col("is_test") & label.isNotNull()
        return {
            "label": label,
            "is_test": held_out,
            "probability": forests[axis].probability(),
        }

    scored = explode_by_axis(df, AXES, build_columns, keep=PAIR).filter(
        col("probability").isNotNull()
    )
    return scored.select("axis", *PAIR, "label", "is_test", "probability")


def with_leaf_probabilities(forest: Forest, labelled: DataFrame) -> Forest:
    """Set each leaf's probability to the positive rate of its hand-labelled rows, if it has any."""
    positive_rates = (
        _build_training_examples(labelled, forest.axis)
        .select("label", explode(forest.reached_leaves()).alias("leaf"))
        .groupBy("leaf")
        .agg(avg("label"))
    )
    return forest.with_probabilities(dict(positive_rates.collect()))


def compare_probabilities_and_votes(
    labelled: DataFrame, soft_forests: Sequence[Forest], hard_forests: Sequence[Forest]
) -> DataFrame:
    """Compare soft and hard voting for each axis and usable row.

    Returns the hand label, the mean leaf probability (soft) and the vote share (hard).
    """
    forests_by_axis = {
        soft.axis: (soft, hard)
        for soft, hard in zip(soft_forests, hard_forests, strict=True)
    }

    def build_columns(axis: Axis) -> dict[str, Column]:
        probability, vote_share = (
            forest.probability() for forest in forests_by_axis[axis]
        )
        return {
            "label": col(axis.label_column),
            "probability": probability,
            "vote_share": vote_share,
        }

    scored = explode_by_axis(
        labelled, forests_by_axis, build_columns, keep=PAIR
    ).filter(isnotnull("probability"))
    return scored.select("axis", *PAIR, "label", "probability", "vote_share")


def cross_validate_depth(
    usage: DataFrame,
    labels: DataFrame,
    axis: Axis,
    depths: Sequence[int] = (3, 6, 12),
    n_folds: int = 3,
    settings: ForestSettings = NOISE_TOLERANT_SETTINGS,
) -> DataFrame:
    """Cross-validate the tree depth, counting correct predictions per depth and held-out fold.

    Folds are grouped by member so that no member leaks from training into testing. ``is_best``
    flags the depth with the most correct predictions; ties go to the smallest depth.
    """
    spark = usage.sparkSession
    labelled = with_hand_labels(build_axis_features(usage, [axis]), labels, [axis])
    fold = random_int(n_folds, "fold", settings.seed, "member_no").alias("fold_no")
    points = materialize(
        _build_training_examples(labelled, axis)
        .groupBy(fold, "label", *axis.features)
        .agg(count("*").alias("weight"))
    )
    fold_nos = range(1, n_folds + 1)

    def build_training_split(fold_no: int) -> TrainingSet:
        return build_training_set(
            points.filter(col("fold_no") != fold_no), axis, settings
        )

    training_sets = dict(
        zip(fold_nos, run_in_parallel(spark, build_training_split, fold_nos))
    )

    def run_trial(params: tuple[int, int]) -> dict[str, object]:
        depth, fold_no = params
        forest = fit_mllib_forest(
            training_sets[fold_no], replace(settings, max_depth=depth)
        )
        is_test = col("fold_no") == fold_no
        is_correct = reaches_cutoff(forest.probability(), MAJORITY_CUTOFF) == col(
            "label"
        )
        return {
            "max_depth": depth,
            "fold_no": fold_no,
            "n_rows": total("weight"),
            "n_test": total(when(is_test, col("weight"))),
            "n_correct": total(when(is_test & is_correct, col("weight"))),
        }

    results = aggregate_as_rows(
        points, run_in_parallel(spark, run_trial, list(product(depths, fold_nos)))
    )
    rows = results.collect()
    best_depth = max(
        sorted(depths), key=lambda d: sum(r.n_correct for r in rows if r.max_depth == d)
    )
    flagged_rows = [(*row, row.max_depth == best_depth) for row in rows]
    return create_small_df(
        spark, flagged_rows, f"{results.schema.toDDL()}, is_best boolean"
    )


def _build_training_examples(df: DataFrame, axis: Axis) -> DataFrame:
    label = col(axis.label_column)
    usable = df.filter(has_all_features(axis) & label.isNotNull())
    return usable.withColumns({"label": label, "weight": lit(1)})
