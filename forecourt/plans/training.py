"""Training job: cluster the data, then fit, evaluate and save a forest for each axis."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from forecourt import schemas
from forecourt.axes import AXES, Axis
from forecourt.months import Month
from forecourt.operators.evaluation import format_confusion_table
from forecourt.operators.forest import Forest
from forecourt.operators.hand_labels import (
    evaluate_against_hand_labels,
    compare_probabilities_and_votes,
    with_hand_labels,
    with_leaf_probabilities,
)
from forecourt.operators.scoring import build_scoring_features
from forecourt.operators.training import (
    DEFAULT_TRAINING,
    TrainingResult,
    TrainingSettings,
    train,
)
from forecourt.runtime import run_in_parallel, materialize, snapshot
from forecourt.sources.models import ModelStore

log = logging.getLogger(__name__)


def train_models(
    usage: DataFrame,
    store: ModelStore,
    month: str,
    axes: Sequence[Axis] = AXES,
    settings: TrainingSettings = DEFAULT_TRAINING,
    notes: Mapping[str, object] | None = None,
) -> TrainingResult:
    """Train each of ``axes`` and overwrite its forest and confusion CSV for ``month`` (YYYYMM).

    Nothing is written until every axis is fitted. Each forest is saved as it was evaluated, with
    no refit on the holdout set. ``notes`` are merged into its stored metadata.
    """
    Month.parse(month)
    result = train(schemas.conform(usage, schemas.TRAINING, "usage"), axes, settings)
    confusion = materialize(result.confusion())

    def save_forest(forest: Forest) -> None:
        store.save(
            replace(forest, record={**forest.record, **(notes or {})}), month, confusion
        )
        log.info("saved %s", store.forest_path(forest.axis, month))

    run_in_parallel(usage.sparkSession, save_forest, result.forests)
    return result


def ensure_models(
    usage: DataFrame,
    store: ModelStore,
    month: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> list[Forest]:
    """Load the month's forests, first training any that are missing from the store."""
    missing_axes = [axis for axis in AXES if not store.has(axis, month)]
    if missing_axes:
        train_models(usage, store, month, missing_axes, settings)
    return store.load(month)


def build_training_summary(
    result: TrainingResult, store: ModelStore, month: str
) -> DataFrame:
    """Return the stored confusion matrices of a training run, with its class sizes."""
    return result.with_class_sizes(store.load_confusion(month, list(result.of)))


def score_by_leaf_probabilities(
    usage: DataFrame,
    labels: DataFrame,
    forests: Sequence[Forest],
    store: ModelStore,
    month: str,
) -> DataFrame:
    """Save copies of voting forests with leaf probabilities from hand labels, and score with them."""
    axes = [forest.axis for forest in forests]
    required_columns = [
        name for axis in axes for name in (*axis.features, axis.label_column)
    ]
    labelled = with_hand_labels(
        build_scoring_features(usage, forests), labels, axes, like=usage
    )
    labelled = snapshot(labelled.select(*schemas.PAIR, *required_columns))

    def save_forest(forest: Forest) -> None:
        store.save(with_leaf_probabilities(forest, labelled), month)

    run_in_parallel(usage.sparkSession, save_forest, forests)
    return compare_probabilities_and_votes(labelled, store.load(month, axes), forests)


def audit_forests(
    usage: DataFrame,
    labels: DataFrame,
    forests: Sequence[Forest],
    store: ModelStore,
    month: str,
) -> DataFrame:
    """Evaluate each forest against hand labels and overwrite its confusion CSV in ``store``."""
    Month.parse(month)
    axes = [forest.axis for forest in forests]
    confusion = materialize(
        format_confusion_table(evaluate_against_hand_labels(usage, labels, forests))
    )
    run_in_parallel(
        usage.sparkSession,
        lambda axis: store.save_confusion(confusion, axis, month),
        axes,
    )
    return store.load_confusion(month, axes)
