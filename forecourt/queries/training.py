"""Queries that train, evaluate and save random forest models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.axes import AXES, COMMUTE, FULL, REGULAR, WEEKEND, Axis, LoyaltyForm
from forecourt.operators import hand_labels
from forecourt.operators.forest_fit import ForestSettings
from forecourt.operators.segments import RandomStarts
from forecourt.operators.training import DEFAULT_TRAINING, TrainingSettings, train
from forecourt.plans.training import train_models, build_training_summary
from forecourt.plans.validation import log_shape
from forecourt.queries.defaults import (
    USAGE_MONTH,
    create_model_store,
    create_scratch_table,
)
from forecourt.schemas import PAIR, UNUSED_IN_TRAINING
from forecourt.sources.csv_export import TRAINING_LAYOUT, load_export
from forecourt.sources.inputs import Inputs


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models for all four axes and return their test-set confusion matrices."""
    return train_and_summarise(Inputs(spark, data_dir).usage)


def train_models_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all models from the CSV export, dropping unused columns unvalidated."""
    lines_df = Inputs(spark, data_dir).usage_lines
    usage_df = load_export(
        lines_df, TRAINING_LAYOUT, create_scratch_table(spark, "bad-lines")
    )
    shape = log_shape(usage_df, "the usage export", n_dropped=len(UNUSED_IN_TRAINING))
    return train_and_summarise(usage_df, notes={"input": shape})


def train_from_best_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all axes on the best of ten random clustering restarts; return per-row predictions."""
    usage_df = Inputs(spark, data_dir).usage
    settings = TrainingSettings(starts=RandomStarts())
    return train_models(
        usage_df, create_model_store(spark), USAGE_MONTH, AXES, settings
    ).labelled_matrix()


def train_regular_pair_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loyalty model using the pair-level ratio, which requires no join."""
    settings = TrainingSettings(loyalty_form=LoyaltyForm.PAIR)
    return train_and_summarise(Inputs(spark, data_dir).usage, [REGULAR], settings).drop(
        "axis"
    )


def retrain_one_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only the commuter model and return each row's cluster and prediction."""
    training = train_models(
        Inputs(spark, data_dir).usage, create_model_store(spark), USAGE_MONTH, [COMMUTE]
    )
    return training.labelled_rows(COMMUTE).select(
        *PAIR, "commute", "all_day", "cluster_no", "is_test", "probability", "predicted"
    )


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with the full-tank model before and after saving and reloading it."""
    store = create_model_store(spark)
    training = train(Inputs(spark, data_dir).usage, [FULL])
    store.save(training.forests[0], USAGE_MONTH)
    (loaded_forest,) = store.load(USAGE_MONTH, [FULL])
    return training.labelled_rows(FULL).select(
        *PAIR,
        "avg_oil_amt",
        "cluster_no",
        col("probability").alias("p_fitted"),
        loaded_forest.probability().alias("p_loaded"),
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new forest for each axis and return its feature importances.

    Each split considers as few features as possible, so a dominant feature does not mask the rest.
    """
    forest_settings = ForestSettings(features_per_split=None, widen_if_stalled=False)
    settings = TrainingSettings(forest=forest_settings)
    return train(Inputs(spark, data_dir).usage, AXES, settings).importances()


def forest_from_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train forests on manually labelled rows and predict labels for all customers."""
    inputs = Inputs(spark, data_dir)
    return hand_labels.propagate_labels(inputs.usage, inputs.labels)


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depth against the manual labels for the weekend axis."""
    inputs = Inputs(spark, data_dir)
    return hand_labels.cross_validate_depth(inputs.usage, inputs.labels, WEEKEND)


def train_and_summarise(
    usage_df: DataFrame,
    axes: Sequence[Axis] = AXES,
    settings: TrainingSettings = DEFAULT_TRAINING,
    notes: Mapping[str, object] | None = None,
) -> DataFrame:
    """Train models, save them to a new model store and return the saved confusion matrices."""
    store = create_model_store(usage_df.sparkSession)
    training = train_models(usage_df, store, USAGE_MONTH, axes, settings, notes)
    return build_training_summary(training, store, USAGE_MONTH)
