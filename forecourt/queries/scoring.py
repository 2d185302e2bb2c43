"""Scoring and evaluation queries for the published random forests."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import evaluation
from forecourt.operators.backtest import backtest_classes
from forecourt.operators.report import share_standing
from forecourt.operators.scoring import score
from forecourt.operators.shares import summarize_type_combinations
from forecourt.plans.monthly import publish_customer_types
from forecourt.plans.training import audit_forests, score_by_leaf_probabilities
from forecourt.queries.defaults import (
    CURRENT_VERSION,
    FIRST_FULL_WINDOW_MONTH,
    PREVIOUS_VERSION,
    create_model_store,
    create_scratch_table,
)
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import read_forests


def score_customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each eligible row's probability and predicted class for all four axes."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    return publish_customer_types(
        inputs.usage, forests, create_scratch_table(spark, "customer-types")
    )


def score_leaf_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows by averaging the published forests' leaf probabilities, estimated from hand labels."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    store = create_model_store(spark)
    return score_by_leaf_probabilities(
        inputs.usage, inputs.labels, forests, store, CURRENT_VERSION
    )


def customer_type_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each customer type against behaviour in the six months after classification."""
    inputs = Inputs(spark, data_dir)
    scored_df = score(inputs.usage, read_forests(inputs.trees, CURRENT_VERSION))
    return backtest_classes(scored_df, inputs.approvals, FIRST_FULL_WINDOW_MONTH)


def customer_type_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and revenue by station and combination of customer types."""
    inputs = Inputs(spark, data_dir)
    return summarize_type_combinations(
        score(inputs.usage, read_forests(inputs.trees, CURRENT_VERSION))
    )


def station_share_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag station shares significantly above or below the median, using a 95% Wilson score interval."""
    inputs = Inputs(spark, data_dir)
    return share_standing(
        score(inputs.usage, read_forests(inputs.trees, CURRENT_VERSION))
    )


def stored_forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published forests against hand labels and export a confusion matrix CSV per axis."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    return audit_forests(
        inputs.usage, inputs.labels, forests, create_model_store(spark), CURRENT_VERSION
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer type's size and median share across a range of probability cutoffs."""
    inputs = Inputs(spark, data_dir)
    return evaluation.sweep_cutoffs(
        inputs.usage, read_forests(inputs.trees, CURRENT_VERSION)
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes per station between the previous and current model versions."""
    inputs = Inputs(spark, data_dir)
    old_forests, new_forests = (
        read_forests(inputs.trees, ym) for ym in (PREVIOUS_VERSION, CURRENT_VERSION)
    )
    return evaluation.compare_versions(inputs.usage, old_forests, new_forests)


def forest_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each published forest and clusters fitted on current usage."""
    inputs = Inputs(spark, data_dir)
    forests_by_version = {
        ym: read_forests(inputs.trees, ym) for ym in (PREVIOUS_VERSION, CURRENT_VERSION)
    }
    return evaluation.compute_cluster_agreement(inputs.usage, forests_by_version)
