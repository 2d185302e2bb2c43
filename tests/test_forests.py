"""Tests for random forest scoring, training and persistence."""

import math
import random
import shutil
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from forecourt import (
    COMMUTE,
    FULL,
    REGULAR,
    WEEKEND,
    LoyaltyForm,
    ModelError,
    TrainingError,
)
from forecourt.operators.forest import Forest, Node
from forecourt.operators.forest_fit import (
    ForestSettings,
    fit_forest,
    read_trees,
    build_training_set,
)
from forecourt.operators.scoring import score
from forecourt.runtime import create_small_df
from forecourt.sources.models import ModelStore, read_forests
from tests import builders
from tests.compare import to_row_tuples
from tests.plain_forest import vote_share

GRID_VALUES = [-2.0, -0.0, 0.0, 0.5, 1.0, 3.0]
SMALL_FOREST_SETTINGS = ForestSettings(trees=5)


def random_tree(rng: random.Random, max_depth: int) -> list[Node]:
    """Return a random tree in breadth-first order, allowing contradictory and infinite thresholds."""
    nodes, depths = [], [0]
    while len(nodes) < len(depths):
        node_depth = depths[len(nodes)]
        if node_depth == max_depth or rng.random() < 0.05:
            nodes.append(Node(vote=rng.randrange(2)))
        else:
            threshold = rng.choice(
                [*GRID_VALUES, math.inf, -math.inf] + [rng.uniform(-2, 3)] * 20
            )
            nodes.append(
                Node(rng.choice(FULL.features), threshold, len(depths), len(depths) + 1)
            )
            depths += [node_depth + 1] * 2
    return nodes


def make_oblique_boundary_examples(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id",
        "id % 17 AS commute",
        "17 + id % 23 AS all_day",
        "commute / all_day + id * 1e-9 AS commute_rto",
        "int(commute_rto + commute / 100 > 0.4) AS label",
        "1 AS weight",
    )


def make_price_examples(spark, price_expr: str, price_diff_expr: str, label: str):
    return spark.range(3000).selectExpr(
        "id",
        "8 + pmod(hash(id), 7200) / 100 AS avg_oil_amt",
        f"double({price_expr}) AS avg_oil_prc",
        f"double({price_diff_expr}) AS oil_prc_diff",
        "avg_oil_amt * avg_oil_prc AS avg_app_amt",
        f"int({label}) AS label",
        "1 AS weight",
    )


def compute_accuracy(forest: Forest, examples_df) -> float:
    is_correct = (forest.probability() > 0.9).cast("int") == col("label")
    return (
        examples_df.select(is_correct.cast("int").alias("right"))
        .agg(avg("right"))
        .first()[0]
    )


@pytest.mark.parametrize(("trees", "depth"), [(1, 0), (7, 3), (150, 9)])
def test_scoring_matches_reference_tree_traversal(spark, trees, depth):
    rng = random.Random(trees)
    forest = Forest(FULL, [random_tree(rng, depth) for _ in range(trees)])
    points = [
        [rng.choice([*GRID_VALUES, rng.uniform(-3, 4)]) for _ in range(4)]
        for _ in range(300)
    ]
    invalid_points = [
        [1.0, value, 1.0, 1.0] for value in (None, math.nan, math.inf, -math.inf)
    ]
    features_df = create_small_df(
        spark, points + invalid_points, ", ".join(f"{f} double" for f in FULL.features)
    )
    expected = [
        vote_share(forest.trees, dict(zip(FULL.features, point))) for point in points
    ]
    assert [
        p for (p,) in to_row_tuples(features_df.select(forest.probability()))
    ] == expected + [None] * 4


def test_impure_leaves_contribute_their_probability(spark):
    rng = random.Random(2)
    hard_voting_forest = Forest(FULL, [random_tree(rng, 9) for _ in range(100)])
    points = [[rng.uniform(-3, 4) for _ in range(4)] for _ in range(200)]
    features_df = create_small_df(
        spark, points, ", ".join(f"{f} double" for f in FULL.features)
    )
    leaves_per_row = [
        leaves
        for (leaves,) in to_row_tuples(
            features_df.select(hard_voting_forest.reached_leaves())
        )
    ]
    leaf_probs = {
        leaf_id: rng.choice([0.0, 1.0, rng.random(), rng.random()])
        for leaf_id in sum(leaves_per_row, [])
    }
    forest = hard_voting_forest.with_probabilities(leaf_probs)
    expected = [
        vote_share(forest.trees, dict(zip(FULL.features, point))) for point in points
    ]
    assert [
        sum(map(leaf_probs.get, leaves)) / 100 for leaves in leaves_per_row
    ] == pytest.approx(expected)
    assert [
        p for (p,) in to_row_tuples(features_df.select(forest.probability()))
    ] == pytest.approx(expected)


def test_scoring_udf_unpickles_without_forecourt_installed(spark):
    pickled_udf = cloudpickle.dumps(
        builders.make_stump_forest(FULL, 40)._mean_of_leaves.func
    )
    script = "import pickle, sys; sys.modules['forecourt'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_udf, check=True, timeout=120
    )


def test_forest_without_positive_leaves_scores_zero(spark):
    forest = Forest(FULL, [[Node(vote=0)]])
    assert to_row_tuples(builders.usage(spark, {}).select(forest.probability())) == [
        (0.0,)
    ]


@pytest.mark.parametrize("child", [0, 5, -1, None])
def test_rejects_tree_with_invalid_child_index(spark, child):
    with pytest.raises(ModelError, match="no leaf"):
        Forest(COMMUTE, [[Node("commute", 1.0, child, 1), Node(vote=1)]]).probability()


def test_read_forests_rejects_missing_forests_and_mismatched_features(small):
    with pytest.raises(ModelError, match="no regular forest of version 199901"):
        read_forests(small.trees, "199901")
    with pytest.raises(ModelError, match="no full forest"):
        read_forests(small.trees.filter("axis <> 'full'"), "202011")
    swapped_df = small.trees.replace(
        {"commute": "weekend", "weekend": "commute"}, subset="axis"
    )
    with pytest.raises(ModelError, match="commute forest names foreign features"):
        read_forests(swapped_df, "202011")


def test_read_forests_rejects_oversized_forest_before_collecting(
    small, no_broadcast, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.models.MAX_NODES", 10)
    with pytest.raises(ModelError, match="nodes"):
        read_forests(small.trees, "202011")


def test_extracted_trees_match_mllib_probabilities(spark):
    assembler = VectorAssembler(inputCols=list(COMMUTE.features), outputCol="features")
    examples_df = assembler.transform(make_oblique_boundary_examples(spark, 150))
    model = RandomForestClassifier(numTrees=3, maxDepth=2, seed=1).fit(examples_df)
    extracted_trees, _ = read_trees(spark, model, COMMUTE.features)
    assert [len(nodes) for nodes in extracted_trees] == [
        tree.numNodes for tree in model.trees
    ]
    scored_df = model.transform(examples_df).withColumn(
        "copied", Forest(COMMUTE, extracted_trees).probability()
    )
    assert all(
        row.copied == pytest.approx(row.probability[1]) for row in scored_df.collect()
    )


def test_downsampling_preserves_minority_class_and_its_relative_weight(spark):
    examples_df = make_oblique_boundary_examples(spark, 100_000).withColumn(
        "label", expr("int(id < 7)")
    )
    training_df = build_training_set(
        examples_df, COMMUTE, ForestSettings(max_rows=1000)
    ).rows
    majority, minority = sorted(
        to_row_tuples(training_df.groupBy("label").agg(count("*"), F.sum("weight")))
    )
    assert majority[1] == pytest.approx(1000, rel=0.1)
    assert minority[1:] == (7, pytest.approx(0.07))


def test_forest_learns_from_narrow_range_feature(spark):
    examples_df = make_price_examples(spark, "1500 + id % 2", "id % 3", label="id % 2")
    forest = fit_forest(examples_df.filter("id < 2000"), FULL, ForestSettings(trees=30))
    assert compute_accuracy(forest, examples_df.filter("id >= 2000")) >= 0.98
    assert max(forest.importances) == forest.importances[-1]


@pytest.mark.parametrize(
    "price",
    [
        "1500",
        "if(id = 0, 1600, 1500)",
        "if(avg_oil_amt > 44 AND id % 9 = 0, 1450 + id % 99, 1500)",
    ],
    ids=["constant", "all_but_one", "constant_in_one_class"],
)
def test_constant_prices_do_not_degrade_accuracy(spark, price):
    examples_df = make_price_examples(
        spark, price, "avg_oil_prc - 1500", label="avg_oil_amt > 44"
    )
    forest = fit_forest(examples_df.filter("id < 2000"), FULL, ForestSettings(trees=40))
    assert compute_accuracy(forest, examples_df.filter("id >= 2000")) >= 0.98


def test_fit_forest_is_accurate_and_independent_of_partitioning(spark):
    examples_df = make_oblique_boundary_examples(spark, 3000)
    forest = fit_forest(examples_df, COMMUTE, SMALL_FOREST_SETTINGS)
    assert forest == fit_forest(
        examples_df.repartition(3, col("id") % 5), COMMUTE, SMALL_FOREST_SETTINGS
    )
    misclassified_df = examples_df.filter(
        (forest.probability() >= 0.5).cast("int") != col("label")
    )
    assert misclassified_df.count() <= 15


def test_constant_feature_has_zero_importance(spark):
    examples_df = make_oblique_boundary_examples(spark, 300).withColumn(
        "all_day", lit(-4)
    )
    importances = fit_forest(examples_df, COMMUTE, SMALL_FOREST_SETTINGS).importances
    assert importances[1] == 0 and sum(importances) == pytest.approx(1)


def test_fit_forest_requires_both_classes(spark):
    with pytest.raises(TrainingError, match="no training row is in class 1"):
        fit_forest(
            make_oblique_boundary_examples(spark, 50).filter("label = 0"), COMMUTE
        )


def test_model_store_overwrites_only_target_axis_and_month(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    old_forest, new_forest, weekend_forest = (
        builders.make_stump_forest(axis, threshold)
        for axis, threshold in ((FULL, 1), (FULL, 0.1 + 0.2), (WEEKEND, 3))
    )
    for forest, month in (
        (old_forest, "202010"),
        (old_forest, "202011"),
        (weekend_forest, "202011"),
        (new_forest, "202011"),
    ):
        store.save(forest, month)
    assert store.load("202011", [FULL, WEEKEND]) == [new_forest, weekend_forest]
    assert store.load("202010", [FULL]) == [old_forest]
    with pytest.raises(ModelError, match="no full forest for 202012"):
        store.load("202012", [FULL])


def test_forest_and_confusion_matrix_are_saved_atomically(spark, tmp_path, monkeypatch):
    def make_confusion_df(true_positives: int):
        schema = "axis string, predicted int, actual_1 bigint, actual_0 bigint"
        return create_small_df(spark, [("full", 1, true_positives, 0)], schema)

    def raise_interrupted(*args):
        raise InterruptedError

    store, old_forest, new_forest = ModelStore(spark, str(tmp_path)), *(
        builders.make_stump_forest(FULL, t) for t in (1, 2)
    )
    store.save(old_forest, "202011", make_confusion_df(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "forecourt.sources.models.ParquetTable.replace", raise_interrupted
        )
        store.save(new_forest, "202011", make_confusion_df(2))
    for forest, true_positives in ((old_forest, 1), (new_forest, 2)):
        assert store.load("202011", [FULL]) == [forest]
        assert to_row_tuples(store.load_confusion("202011", [FULL])) == to_row_tuples(
            make_confusion_df(true_positives)
        )
        store.save(new_forest, "202011", make_confusion_df(2))


def test_model_store_rejects_incomplete_writes_and_axis_mismatches(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(Forest(WEEKEND, [[Node(vote=1)]]), "202011")
    saved_path = store.forest_path(WEEKEND, "202011")
    incomplete_path = store.forest_path(WEEKEND, "202012")
    shutil.copytree(
        saved_path, incomplete_path, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    assert not store.has(WEEKEND, "202012")

    relabelled_df = spark.read.parquet(saved_path).withColumn("axis", lit("commute"))
    relabelled_df.write.parquet(store.forest_path(COMMUTE, "202011"))
    with pytest.raises(ModelError, match="commute forest takes"):
        store.load("202011", [COMMUTE])


def test_scoring_uses_loyalty_form_saved_with_forest(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(
        Forest(
            REGULAR, builders.make_stump_forest(REGULAR, 0.7).trees, LoyaltyForm.PAIR
        ),
        "202011",
    )
    scored_df = score(
        builders.usage(spark, {}, {"reg_no": "002"}), store.load("202011", [REGULAR])
    )
    assert (
        to_row_tuples(scored_df.select("max_reg_use_rto", "is_regular"))
        == [(1.0, 1)] * 2
    )
