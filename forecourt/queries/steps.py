"""Individual steps of the training and monthly report pipelines, for tracing a metric to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from forecourt.axes import (
    AXES,
    COMMUTE,
    FULL,
    REGULAR,
    ROW_AXES,
    WEEKEND,
    Axis,
    LoyaltyForm,
)
from forecourt.functions import dates
from forecourt.functions.labels import exceeds_cutoff
from forecourt.operators import (
    eligibility,
    features,
    hand_labels,
    quality,
    report,
    shares,
    stations,
)
from forecourt.operators.scoring import score, score_by_axis
from forecourt.plans.training import train_models
from forecourt.queries.defaults import (
    CURRENT_VERSION,
    USAGE_MONTH,
    create_catalog_table,
    create_model_store,
)
from forecourt.queries.training import train_and_summarise
from forecourt.runtime import materialize
from forecourt.schemas import PAIR
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import read_forests

# Inputs


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the usage table."""
    return quality.table_shape(Inputs(spark, data_dir).usage)


def project_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 13 usage columns that the models use, keeping all rows."""
    return eligibility.select_training_columns(Inputs(spark, data_dir).usage)


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter usage to eligible rows, keeping all columns."""
    return eligibility.filter_eligible_rows(Inputs(spark, data_dir).usage)


def district_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station master listing with its district code."""
    return stations.get_station_listings(Inputs(spark, data_dir).stations)


def month_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and year-month key of each raw approval."""
    approvals_df = Inputs(spark, data_dir).approvals
    return approvals_df.select(
        "approval_id", dates.format_year_month("approved_at").alias("ym")
    )


# Features


def join_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible row's visit count with the member's total across all stations."""
    usage_df = Inputs(spark, data_dir).usage
    joined_df = features.with_member_totals(
        eligibility.filter_eligible_rows(usage_df), usage_df
    )
    return joined_df.select(*PAIR, "app_cnt", "total_app_cnt")


def features_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyalty features, using the member's visits to all stations as the ratio's denominator."""
    return _select_axis_features(spark, data_dir, REGULAR)


def features_regular_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyalty features, using the row's own visit count as the ratio's denominator."""
    return _select_axis_features(spark, data_dir, REGULAR, LoyaltyForm.PAIR)


def features_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commute features: commute-hour visits, total visits and their ratio."""
    return _select_axis_features(spark, data_dir, COMMUTE)


def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-tank features: amount and litres per visit, district price gap and price paid."""
    return _select_axis_features(spark, data_dir, FULL)


def features_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend features: weekday visits, weekend visits and the weekend share of the total."""
    return _select_axis_features(spark, data_dir, WEEKEND)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each axis's unscaled features in model input order."""
    features_df = features.build_axis_features(Inputs(spark, data_dir).usage)
    return features.build_feature_matrix(features_df, keep=PAIR)


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hand labels to eligible rows on station and member."""
    inputs = Inputs(spark, data_dir)
    labelled_df = hand_labels.with_hand_labels(
        eligibility.filter_eligible_rows(inputs.usage), inputs.labels
    )
    return labelled_df.select(*PAIR, "app_cnt", *(axis.label_column for axis in AXES))


# Training


def train_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save only the loyalty forest and return its holdout confusion matrix."""
    return train_and_summarise(Inputs(spark, data_dir).usage, [REGULAR])


def train_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save only the commute forest and return its holdout confusion matrix."""
    return train_and_summarise(Inputs(spark, data_dir).usage, [COMMUTE])


def train_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save only the full-tank forest and return its holdout confusion matrix."""
    return train_and_summarise(Inputs(spark, data_dir).usage, [FULL])


def train_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save only the weekend forest and return its holdout confusion matrix."""
    return train_and_summarise(Inputs(spark, data_dir).usage, [WEEKEND])


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weekend forest and return one row per tree node, read back from the model store."""
    store = create_model_store(spark)
    train_models(Inputs(spark, data_dir).usage, store, USAGE_MONTH, [WEEKEND])
    exploded_nodes = posexplode("nodes").alias("node_no", "node")
    trees_df = store.trees(USAGE_MONTH, [WEEKEND])
    return trees_df.select("tree_id", exploded_nodes).select(
        "tree_id", "node_no", "node.*"
    )


# Scoring


def threshold_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and published class per axis and row (1 if probability >= cutoff)."""
    inputs = Inputs(spark, data_dir)
    return score_by_axis(
        inputs.usage, read_forests(inputs.trees, CURRENT_VERSION), keep=PAIR
    )


def threshold_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and evaluation class per axis and row (1 if probability > cutoff)."""
    return threshold_inclusive(spark, data_dir).withColumn(
        "predicted", exceeds_cutoff("probability")
    )


def score_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyalty features and prediction for each eligible row."""
    return _score_single_axis(spark, data_dir, REGULAR)


def score_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commute features and prediction for each eligible row."""
    return _score_single_axis(spark, data_dir, COMMUTE)


def score_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-tank features and prediction for each eligible row."""
    return _score_single_axis(spark, data_dir, FULL)


def score_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend features and prediction for each eligible row."""
    return _score_single_axis(spark, data_dir, WEEKEND)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by axis, hand label and predicted class, including zero counts."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    return hand_labels.evaluate_against_hand_labels(
        inputs.usage, inputs.labels, forests
    )


# Station metrics


def count_members_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members by station and hand-labelled loyalty class."""
    return shares.counts_by_class(Inputs(spark, data_dir).labels, [REGULAR])


def count_rows_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by station and hand-labelled class for the commute, full-tank and weekend axes."""
    return shares.counts_by_class(Inputs(spark, data_dir).labels, ROW_AXES)


def pivot_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's hand-labelled counts to one column per class, filling missing counts with 0."""
    return shares.class_counts(Inputs(spark, data_dir).labels)


def share_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted ordinary and loyal member counts and the loyal share per station."""
    return _share(spark, data_dir, REGULAR)


def share_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted all-day and commuter counts and the commuter share per station."""
    return _share(spark, data_dir, COMMUTE)


def share_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted thrifty and full-tank counts and the full-tank share per station."""
    return _share(spark, data_dir, FULL)


def share_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted weekday and weekend counts and the weekend share per station."""
    return _share(spark, data_dir, WEEKEND)


def join_axis_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four shares as columns for stations with hand labels on every axis."""
    return report.complete_shares(Inputs(spark, data_dir).labels)


def share_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each hand-labelled share across all stations."""
    return report.share_medians(join_axis_shares(spark, data_dir))


def attach_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the four median columns to each station's hand-labelled shares."""
    return report.with_medians(materialize(join_axis_shares(spark, data_dir)))


def join_station_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hand-labelled shares to the station master, returning one row per listing with its district."""
    return report.per_listing(
        join_axis_shares(spark, data_dir), Inputs(spark, data_dir).stations
    )


def join_station_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales totals to each station's hand-labelled shares."""
    return report.with_sales(
        join_axis_shares(spark, data_dir), Inputs(spark, data_dir).usage
    )


def sink_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a named catalog table with the sales report and read it back."""
    inputs = Inputs(spark, data_dir)
    sales_df = report.sales_report(inputs.usage, inputs.stations, USAGE_MONTH)
    return create_catalog_table(spark, "station_sales").replace(sales_df)


def _select_axis_features(
    spark: SparkSession,
    data_dir: str,
    axis: Axis,
    form: LoyaltyForm = LoyaltyForm.MEMBER,
) -> DataFrame:
    features_df = features.build_axis_features(
        Inputs(spark, data_dir).usage, [axis], loyalty_form=form
    )
    return features_df.select(*PAIR, *axis.features)


def _score_single_axis(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    scored_df = score(inputs.usage, read_forests(inputs.trees, CURRENT_VERSION, [axis]))
    return scored_df.select(
        *PAIR, *axis.features, axis.probability_column, axis.label_column
    )


def _share(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    return shares.compute_station_shares(
        _score_single_axis(spark, data_dir, axis), [axis]
    ).dropna()
