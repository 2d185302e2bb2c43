"""Train a random forest with MLlib on unscaled features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, sequence, when

from forecourt.axes import CLASSES, Axis, LoyaltyForm
from forecourt.errors import MissingClassError
from forecourt.functions.draws import DEFAULT_SEED, uniform
from forecourt.functions.numeric import total
from forecourt.operators.forest import Forest, Node
from forecourt.runtime import materialize, make_scratch_path

_ROWS_PER_TASK = 10_000

# When downsampling, a rare class gets at least this share of the sample and is down-weighted.
_MIN_CLASS_SHARE = 0.01

# A forest has stalled if over 5% of its trees exceed the best tree's error rate by this margin.
_STALL_MARGIN = 0.01


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Attributes:
        features_per_split: Number of random features considered at each split; None uses the
            square root of the feature count, rounded down.
        widen_if_stalled: Whether to refit with one more feature per split if the forest stalls.
            MLlib stops splitting a node when all sampled features are constant there, and such
            trees keep every row's score below a high cutoff.
        bins: Maximum number of thresholds that MLlib tries per feature.
        max_rows: Limit on labelled training rows. Larger inputs are reproducibly downsampled to
            about this size. Clustering, evaluation and scoring use all rows.
    """

    trees: int = 100
    max_depth: int = 30
    features_per_split: int | None = 2
    widen_if_stalled: bool = True
    bins: int = 256
    max_rows: int = 100_000
    seed: int = DEFAULT_SEED


FULLY_GROWN_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Training rows in MLlib format. ``features`` lists the vectors' non-constant features."""

    rows: DataFrame
    axis: Axis
    features: Sequence[str]
    drawn_share: float


def fit_forest(
    examples_df: DataFrame,
    axis: Axis,
    settings: ForestSettings = FULLY_GROWN_SETTINGS,
    loyalty_form: LoyaltyForm = LoyaltyForm.MEMBER,
) -> Forest:
    """Fit a forest that predicts ``label`` from the axis's unscaled features.

    Each example represents ``weight`` rows. The result depends on the data and the seed, not on
    row order or partitioning.
    """
    return fit_mllib_forest(
        build_training_set(examples_df, axis, settings), settings, loyalty_form
    )


def build_training_set(
    examples_df: DataFrame, axis: Axis, settings: ForestSettings
) -> TrainingSet:
    """Sample the weighted examples and expand them into individual training rows.

    Rows are partitioned and sorted by value because bootstrap sampling depends on their layout.
    """
    class_counts, has_variance = examples_df.agg(
        array(*(total(when(col("label") == c, col("weight"))) for c in CLASSES)),
        array(*(F.min(name) < F.max(name) for name in axis.features)),
    ).first()
    for label in CLASSES:
        if not class_counts[label]:
            raise MissingClassError(axis.name, label)
    features = [
        name for name, varies in zip(axis.features, has_variance) if varies
    ] or list(axis.features)

    fraction = min(settings.max_rows / sum(class_counts), 1.0)
    class_fractions = [
        min(max(fraction, _MIN_CLASS_SHARE * settings.max_rows / n), 1.0)
        for n in class_counts
    ]
    row_fraction = lit(class_fractions)[col("label")]
    key_cols = [*axis.features, "label"]
    n_copies = floor(
        F.sum("weight") * row_fraction + uniform("training", settings.seed, *key_cols)
    )
    sampled_df = (
        examples_df.groupBy(*key_cols)
        .agg(n_copies.alias("copies"))
        .filter("copies > 0")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("weight", fraction / row_fraction)
        .repartition(
            math.ceil(fraction * sum(class_counts) / _ROWS_PER_TASK), *key_cols, "copy"
        )
        .sortWithinPartitions(*key_cols, "copy")
    )
    vectors_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        sampled_df
    )
    vectors_df = materialize(vectors_df.select("features", "label", "weight"))
    # Declare the number of classes so MLlib skips the pass that infers it.
    vectors_df = vectors_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    return TrainingSet(vectors_df, axis, features, fraction)


def fit_mllib_forest(
    training_set: TrainingSet,
    settings: ForestSettings,
    loyalty_form: LoyaltyForm = LoyaltyForm.MEMBER,
) -> Forest:
    """Fit an MLlib random forest. Constant features are never split on and have zero importance."""
    axis = training_set.axis
    features = training_set.features
    min_subset_size = min(
        settings.features_per_split or math.isqrt(len(axis.features)), len(features)
    )
    for subset_size in range(min_subset_size, len(features) + 1):
        model = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.bins,
            featureSubsetStrategy=str(subset_size),
            weightCol="weight",
            seed=settings.seed,
        ).fit(training_set.rows)
        trees, error_rates = read_trees(training_set.rows.sparkSession, model, features)
        is_stalled = np.quantile(error_rates, 0.95) - error_rates.min() > _STALL_MARGIN
        if not (is_stalled and settings.widen_if_stalled):
            break
    importance_by_feature = dict(
        zip(features, model.featureImportances.toArray().tolist())
    )
    importances = tuple(importance_by_feature.get(name, 0.0) for name in axis.features)
    metadata = {
        "features_per_split": subset_size,
        "drawn_share": training_set.drawn_share,
    }
    return Forest(axis, trees, loyalty_form, importances, metadata)


def read_trees(
    spark: SparkSession, model: RandomForestClassificationModel, features: Sequence[str]
) -> tuple[list[list[Node]], np.ndarray]:
    """Save the MLlib model and read back its trees, with each tree's in-bag error rate."""
    path = make_scratch_path(spark, "mllib-forest")
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.split.featureIndex",
        "get(nodeData.split.leftCategoriesOrThreshold, 0)",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.impurityStats",
    )
    columns = (
        nodes_df.toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
        .to_pydict()
    )
    trees = [[] for _ in range(model.getNumTrees)]
    error_counts, sample_counts = np.zeros((2, len(trees)))
    for tree_idx, _, feature_idx, threshold, left, right, (n_0, n_1) in zip(
        *columns.values()
    ):
        if left >= 0:
            trees[tree_idx].append(Node(features[feature_idx], threshold, left, right))
        else:
            trees[tree_idx].append(
                Node(vote=int(n_1 > n_0), probability=n_1 / (n_0 + n_1 or 1))
            )
            error_counts[tree_idx] += min(n_0, n_1)
            sample_counts[tree_idx] += n_0 + n_1
    return trees, error_counts / np.maximum(sample_counts, 1)
