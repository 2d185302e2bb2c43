"""Training has no exact expected output, so these tests check counts, invariants and accuracy."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from forecourt import (
    AXES,
    COMMUTE,
    FULL,
    REGULAR,
    WEEKEND,
    InputError,
    TrainingError,
    schemas,
)
from forecourt.operators.eligibility import filter_eligible_rows
from forecourt.operators.features import (
    FEATURE_SLOTS,
    build_axis_features,
    with_holdout_flag,
)
from forecourt.operators.forest_fit import ForestSettings
from forecourt.operators.hand_labels import propagate_labels
from forecourt.operators.segments import RandomStarts, fit_segments
from forecourt.operators.training import TrainingSettings, train
from forecourt.plans.training import ensure_models, train_models
from forecourt.queries import common_sql, customers, segments_sql, steps, training
from forecourt.queries.customers_sql import SCALED_AXIS_FEATURES
from forecourt.queries.intake_sql import parse_usage_lines_sql
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import ModelStore
from tests import builders
from tests.compare import assert_rows_equal, assert_tables_equal, to_row_tuples, run_sql
from tests.plain_forest import compute_gini_importances

FAST_TRAINING_SETTINGS = TrainingSettings(forest=ForestSettings(trees=3, max_depth=3))
CLUSTERS_CTE = (
    f"WITH {common_sql.DELIVERED_USAGE}, {common_sql.FEATURES}, {common_sql.clusters()}"
)
CLASS_SIZES_SQL = "SELECT axis, count(*), count(*) FILTER (cluster_no = 1) FROM clusters GROUP BY axis"
HAND_LABELLED_SQL = f"""
WITH {common_sql.DELIVERED_USAGE}, {common_sql.FEATURES}, {common_sql.HAND_LABELS}
SELECT axis, reg_no, member_no, max(label) AS label
FROM matrix LEFT JOIN hand_labels USING (reg_no, member_no, axis)
GROUP BY row_id, axis, reg_no, member_no"""


def assert_about_30_percent(count: int, total: int) -> None:
    assert abs(count - 0.3 * total) <= 0.01 * total + 3 * math.sqrt(total)


def assert_valid_confusion_matrix(summary_df, class_sizes, min_accuracy: float) -> None:
    rows = summary_df.collect()
    assert len(rows) == 2 * len(class_sizes)
    for axis, n_rows, n_class_1 in class_sizes:
        neg, pos = sorted(row for row in rows if row.axis == axis)
        assert (neg.predicted, pos.predicted, pos.n_rows, pos.n_class_1) == (
            0,
            1,
            n_rows,
            n_class_1,
        )
        n_test = neg.actual_0 + neg.actual_1 + pos.actual_0 + pos.actual_1
        assert_about_30_percent(n_test, n_rows)
        assert (neg.actual_0 + pos.actual_1) / n_test >= min_accuracy


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_holdout_is_30_percent_and_grouped_by_station_and_member(spark, medium_dir):
    split_df = customers.holdout_split(spark, medium_dir)
    rows = split_df.toPandas()
    assert_about_30_percent(rows.is_test.sum(), len(rows))
    top_station_rows = rows[rows.reg_no == rows.reg_no.mode()[0]]
    assert_about_30_percent(top_station_rows.is_test.sum(), len(top_station_rows))
    assert rows.groupby(["reg_no", "member_no"]).is_test.nunique().max() == 1

    shuffled_df = filter_eligible_rows(Inputs(spark, medium_dir).usage).repartition(5)
    assert_tables_equal(
        with_holdout_flag(shuffled_df).select(split_df.columns), split_df
    )
    assert (
        not with_holdout_flag(shuffled_df, seed=2)
        .select(split_df.columns)
        .exceptAll(split_df)
        .isEmpty()
    )


def test_holdout_splits_rows_with_null_keys(spark):
    null_keys_df = spark.range(2000).selectExpr(
        "string(NULL) AS reg_no",
        "string(NULL) AS member_no",
        "id AS app_cnt",
        "9D AS avg_oil_amt",
    )
    assert_about_30_percent(
        with_holdout_flag(null_keys_df).where("is_test").count(), 2000
    )


def test_forests_predict_cluster_labels(spark, medium_dir):
    class_sizes = to_row_tuples(
        run_sql(f"{CLUSTERS_CTE} {CLASS_SIZES_SQL}", medium_dir)
    )
    assert_valid_confusion_matrix(
        training.train_segment_models(spark, medium_dir), class_sizes, 0.98
    )


def test_training_handles_constant_price_features(spark, medium_dir):
    constant_prices = {"avg_oil_prc": lit(1500.0), "oil_prc_diff": lit(0.0)}
    result = train(Inputs(spark, medium_dir).usage.withColumns(constant_prices), [FULL])
    rows = result.labelled_rows(FULL).where("is_test").toPandas()
    assert (rows.predicted == rows.cluster_no).mean() >= 0.98
    assert result.forests[0].importances[2:] == (0, 0)


def test_best_start_converges_with_low_cost_and_high_accuracy(spark, medium_dir):
    result = training.train_from_best_start(spark, medium_dir).toArrow()
    scaled = run_sql(SCALED_AXIS_FEATURES, medium_dir)
    assert_tables_equal(result.select(scaled.column_names), scaled)
    anchored = run_sql(
        f"{CLUSTERS_CTE} SELECT axis, cluster_no, z FROM clusters", medium_dir
    )
    anchored = anchored.to_pandas().groupby(["axis", "cluster_no"]).z
    anchored_costs = anchored.apply(lambda z: len(z) * np.stack(z).var(axis=0).sum())
    for axis, rows in result.to_pandas().groupby("axis"):
        points = rows[list(FEATURE_SLOTS)].fillna(0)
        centroids = points.groupby(rows.cluster_no).mean().to_numpy()
        squared_distances = np.square(points.to_numpy()[:, None] - centroids).sum(
            axis=2
        )
        assert (squared_distances.argmin(axis=1) == rows.cluster_no).all()
        assert squared_distances.min(axis=1).sum() <= 1.01 * anchored_costs[axis].sum()
        assert_about_30_percent(rows.is_test.sum(), len(rows))
        assert (rows.predicted == rows.cluster_no)[rows.is_test].mean() >= 0.95


def test_random_starts_avoid_outlier_cluster_and_record_costs(spark, tmp_path):
    inliers = [
        {"commute": n % 4 + 20 * (n % 2), "all_day": 10 + 20 * (n % 2)}
        for n in range(200)
    ]
    usage_df = builders.usage(spark, *inliers, {"commute": 12, "all_day": 1})
    usage_df = usage_df.withColumns(
        {"use_reg_cnt": usage_df.commute, "max_reg_use_cnt": usage_df.all_day}
    )
    usage_df = usage_df.withColumn("total_app_cnt", expr("if(all_day = 1, 0.01, 40)"))
    features_df = build_axis_features(usage_df, [REGULAR])
    anchored_fit, random_fit = (
        fit_segments(features_df, [REGULAR], starts=starts).of[REGULAR].clustering
        for starts in (None, RandomStarts())
    )
    assert anchored_fit.smallest_size == 1 and random_fit.cost < anchored_fit.cost / 2

    store = ModelStore(spark, str(tmp_path))
    train_models(
        usage_df,
        store,
        "202011",
        [COMMUTE],
        replace(FAST_TRAINING_SETTINGS, starts=RandomStarts(4)),
    )
    metadata = store.load("202011", [COMMUTE])[0].record
    assert len(metadata["start_costs"]) == 4
    assert metadata["start_costs"][metadata["chosen_start"] - 1] == min(
        metadata["start_costs"]
    )


def test_training_handles_edge_case_rows(spark, awkward_dir, no_broadcast):
    class_sizes = to_row_tuples(
        run_sql(f"{CLUSTERS_CTE} {CLASS_SIZES_SQL}", awkward_dir)
    )
    assert_valid_confusion_matrix(
        training.train_segment_models(spark, awkward_dir), class_sizes, 0.9
    )


@pytest.mark.parametrize("axis", [axis.name for axis in AXES])
def test_training_single_axis(spark, small_dir, axis):
    class_sizes = to_row_tuples(
        run_sql(f"{CLUSTERS_CTE} {CLASS_SIZES_SQL} HAVING axis = '{axis}'", small_dir)
    )
    assert_valid_confusion_matrix(
        getattr(steps, f"train_{axis}")(spark, small_dir), class_sizes, 0.9
    )


def test_training_from_csv_ignores_text_in_unused_columns(spark, medium_dir):
    usage_cte = f"usage AS ({parse_usage_lines_sql(schemas.TRAINING)})"
    sql = f"WITH {usage_cte}, {common_sql.FEATURES}, {common_sql.clusters()} {CLASS_SIZES_SQL}"
    summary_df = training.train_models_from_csv(spark, medium_dir)
    assert_valid_confusion_matrix(
        summary_df, to_row_tuples(run_sql(sql, medium_dir)), 0.95
    )


def test_training_with_pair_level_loyalty_ratio(spark, medium_dir):
    sql = f"""
    WITH matrix AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, 'regular' AS axis, 3 AS anchor,
            [use_reg_cnt, max_reg_use_cnt, max_reg_use_cnt / app_cnt] AS x
        FROM station_usage WHERE {common_sql.ELIGIBLE} AND use_reg_cnt + max_reg_use_cnt NOTNULL),
    {common_sql.clusters()} {CLASS_SIZES_SQL}"""
    summary_df = training.train_regular_pair_ratio(spark, medium_dir)
    summary_df = summary_df.withColumn("axis", lit("regular"))
    assert_valid_confusion_matrix(
        summary_df, to_row_tuples(run_sql(sql, medium_dir)), 0.98
    )


def test_retraining_returns_cluster_and_prediction_per_row(spark, medium_dir):
    result = training.retrain_one_axis(spark, medium_dir).toArrow()
    expected = run_sql(segments_sql.SEGMENT_COMMUTE, medium_dir).drop_columns(
        "commute_rto"
    )
    assert_tables_equal(result.select(expected.column_names), expected)
    rows = result.to_pandas()
    assert_about_30_percent(rows.is_test.sum(), len(rows))
    assert rows.probability.between(0, 1).all()
    assert (rows.predicted == (rows.probability > 0.9)).all()
    assert rows.groupby(["commute", "all_day"]).probability.nunique().max() == 1
    assert (rows.predicted == rows.cluster_no)[rows.is_test].mean() >= 0.98


def test_model_store_round_trip_preserves_scores(spark, medium_dir):
    rows = training.model_store_round_trip(spark, medium_dir).toPandas()
    expected = run_sql(segments_sql.SEGMENT_FULL, medium_dir).to_pandas()
    assert (len(rows), rows.cluster_no.sum()) == (
        len(expected),
        expected.cluster_no.sum(),
    )
    assert (rows.p_fitted == rows.p_loaded).all()
    assert ((rows.p_loaded >= 0.9) == rows.cluster_no).mean() >= 0.98


def test_stored_forest_has_100_full_binary_trees(spark, small_dir):
    nodes = steps.forest_fit(spark, small_dir).toPandas()
    tree_counts = nodes.groupby("tree_id").count()
    assert (
        len(tree_counts) == 100 and (tree_counts.vote == tree_counts.feature + 1).all()
    )
    assert set(nodes.feature.dropna()) <= set(WEEKEND.features)


def test_feature_importances_approximate_reference_forest(spark, medium_dir):
    actual = (
        training.forest_feature_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature")
    )
    clustered = run_sql(
        f"{CLUSTERS_CTE} SELECT * FROM clusters ORDER BY x", medium_dir
    ).to_pandas()
    assert len(actual) == 13
    for axis in AXES:
        rows = clustered[clustered.axis == axis.name]
        axis_actual = actual.loc[list(axis.features)]
        features_per_split = math.isqrt(len(axis.features))
        expected = compute_gini_importances(
            np.stack(rows.x), rows.cluster_no.to_numpy(), features_per_split
        )
        assert (
            axis_actual.n_rows == len(rows)
        ).all() and axis_actual.importance.sum() == pytest.approx(1)
        assert axis_actual.importance.to_numpy() == pytest.approx(expected, abs=0.2)


def test_forests_learn_hand_labels(spark, medium_dir):
    result = training.forest_from_hand_labels(spark, medium_dir).toArrow()
    expected = run_sql(HAND_LABELLED_SQL, medium_dir)
    assert_tables_equal(result.select(expected.column_names), expected)
    for _, rows in result.to_pandas().groupby("axis"):
        assert (
            rows.probability.between(0, 1).all()
            and not rows.is_test[rows.label.isna()].any()
        )
        assert rows.groupby(["reg_no", "member_no"]).is_test.nunique().max() == 1
        assert_about_30_percent(rows.is_test.sum(), rows.label.count())
        assert ((rows.probability >= 0.5) == rows.label)[rows.is_test].mean() >= 0.85


def test_single_class_hand_labels_are_rejected(small):
    single_class_df = small.labels.withColumn("is_full", lit(1))
    with pytest.raises(TrainingError, match="axis full: no training row is in class 0"):
        propagate_labels(small.usage, single_class_df, FAST_TRAINING_SETTINGS.forest)


def test_cross_validation_tests_every_row_once_per_depth(spark, medium_dir):
    cv_results = training.forest_cross_validation(spark, medium_dir).toPandas()
    sql = f"SELECT count(label) FROM ({HAND_LABELLED_SQL}) WHERE axis = 'weekend'"
    ((n_rows,),) = to_row_tuples(run_sql(sql, medium_dir))
    by_depth = cv_results.groupby("max_depth").sum()
    assert len(cv_results) == 9 and list(by_depth.index) == [3, 6, 12]
    assert (cv_results.n_rows == n_rows).all() and (by_depth.n_test == n_rows).all()
    assert ((cv_results.n_test - n_rows / 3).abs() <= 4 * math.sqrt(n_rows)).all()
    assert (
        cv_results.is_best == (cv_results.max_depth == by_depth.n_correct.idxmax())
    ).all()
    assert by_depth.n_correct.max() >= 0.85 * n_rows


def test_restart_trains_only_missing_models(spark, small, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    train_models(small.usage, store, "202011", AXES[:3], FAST_TRAINING_SETTINGS)
    initial_mtimes = get_file_mtimes(tmp_path)
    partial_file = Path(store.forest_path(WEEKEND, "202011"), "part-0.parquet")
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("half a file, made up for the test")

    forests = ensure_models(small.usage, store, "202011", FAST_TRAINING_SETTINGS)
    assert [forest.axis for forest in forests] == list(AXES)
    resumed_mtimes = get_file_mtimes(tmp_path)
    assert (
        initial_mtimes.items() < resumed_mtimes.items()
        and partial_file not in resumed_mtimes
    )
    ensure_models(small.usage.limit(0), store, "202011", FAST_TRAINING_SETTINGS)
    assert get_file_mtimes(tmp_path) == resumed_mtimes

    train_models(small.usage, store, "202011", [COMMUTE], FAST_TRAINING_SETTINGS)
    changed_dirs = {
        path.relative_to(tmp_path).parts[0]
        for path, _ in get_file_mtimes(tmp_path).items() ^ resumed_mtimes.items()
    }
    assert changed_dirs == {"commute"}
    (csv_path,) = Path(store.confusion_path(COMMUTE, "202011")).glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == "axis,predicted,actual_1,actual_0"
    assert_rows_equal(
        store.load_confusion("202011").groupBy("predicted").count(), [(0, 4), (1, 4)]
    )


def test_fully_held_out_class_falls_back_to_training_set(spark, caplog):
    usage_df = builders.usage(
        spark, *({"avg_oil_amt": litres} for litres in (8, 9, 10, 80))
    )
    result = train(usage_df, [FULL], TrainingSettings(test_share=1.0))
    labelled_df = result.labelled_rows(FULL).select("cluster_no", "is_test")
    assert_rows_equal(labelled_df, [(0, False)] * 3 + [(1, False)])
    assert result.forests[0].importances == (0, 1, 0, 0)
    assert result.forests[0].record["classes_not_held_out"] == [0, 1]
    assert "none of that class is held out" in caplog.text


def test_failed_training_writes_no_files(spark, small, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(InputError, match="YYYYMM"):
        train_models(small.usage, store, "20211")
    with pytest.raises(TrainingError, match="holy_rto is constant"):
        train_models(small.usage.withColumn("weekend", lit(0)), store, "202011")
    assert not get_file_mtimes(tmp_path)
