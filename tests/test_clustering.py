"""Test k-means and its diagnostics against brute-force results on small datasets."""

from itertools import product

import numpy as np
import pytest

from forecourt import COMMUTE, FULL, TrainingError
from forecourt.operators import kmeans
from forecourt.operators.features import (
    build_axis_features,
    build_feature_matrix,
    scale_matrix,
)
from forecourt.operators.peer_groups import assign_peer_groups
from forecourt.operators.segment_checks import sweep_cluster_counts, compute_silhouette
from forecourt.operators.segments import (
    fit_segments,
    assign_segments,
    segments_by_district,
)
from forecourt.queries import common_sql, reports, segments
from forecourt.queries.segments_sql import SEGMENT_PER_DISTRICT
from forecourt.runtime import create_small_df
from forecourt.schemas import LABELS, to_ddl
from forecourt.sources.inputs import Inputs
from tests import builders
from tests.compare import assert_rows_equal, assert_tables_equal, to_row_tuples, run_sql

CLUSTERS_SQL = f"""
WITH {common_sql.DELIVERED_USAGE}, {common_sql.FEATURES}, {common_sql.clusters()}
SELECT axis, z, cluster_no FROM clusters ORDER BY ALL"""


def make_usage_df(spark, *litres):
    return builders.usage(spark, *({"avg_oil_amt": value} for value in litres))


def cost(points: np.ndarray, assignments: np.ndarray) -> float:
    return sum(
        points[assignments == c].var(axis=0).sum() * (assignments == c).sum()
        for c in set(assignments)
    )


def run_reference_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> np.ndarray:
    assignments = None
    for _ in range(max_iterations):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
        centroids = np.array(
            [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )
    return assignments


@pytest.mark.parametrize("iterations", [2, 300])
def test_batched_kmeans_runs_match_separate_reference_runs(spark, iterations):
    rng = np.random.default_rng(3)
    groups = rng.random((2, 60, 4))
    weights = rng.integers(1, 4, (2, 60))
    rows = [(g, w, *point) for g in (0, 1) for w, point in zip(weights[g], groups[g])]
    points_df = create_small_df(
        spark,
        rows,
        "group_no int, weight bigint, x1 double, x2 double, x3 double, x4 double",
    )
    inits = [
        kmeans.Initialization(g, groups[g][:k])
        for g, k in ((0, 2), (0, 5), (1, 1), (1, 3))
    ]
    for init, result in zip(
        inits, kmeans.run_lloyd(points_df, inits, max_iterations=iterations)
    ):
        repeated_points = groups[init.group_no].repeat(weights[init.group_no], axis=0)
        assignments = run_reference_kmeans(repeated_points, init.centres, iterations)
        assert result.sizes.tolist() == np.bincount(assignments).tolist()
        assert result.cost == pytest.approx(cost(repeated_points, assignments))


def test_midpoint_initializes_to_cluster_one_and_ties_go_to_cluster_zero(spark):
    def assign_clusters(*litres):
        return [
            row.cluster_no
            for row in assign_segments(make_usage_df(spark, *litres), FULL).collect()
        ]

    assert assign_clusters(8, 40, 72) == [0, 1, 1]
    assert assign_clusters(8, 32, 32, 40, 72) == [0, 0, 0, 0, 1]


def test_cluster_one_has_higher_anchor_mean_after_convergence(spark):
    # The cluster initialized on the upper half of the anchor feature converges to the lower mean.
    high_features = {"avg_app_amt": 1, "oil_prc_diff": 1, "avg_oil_prc": 1}
    low_features = dict.fromkeys(high_features, 0)
    rows = [
        {**high_features, "avg_oil_amt": 80},
        *[{**high_features, "avg_oil_amt": 8}] * 5,
        *[{**low_features, "avg_oil_amt": 40}] * 20,
    ]
    segmented_df = assign_segments(builders.usage(spark, *rows), FULL)
    counts_df = segmented_df.groupBy("avg_oil_amt", "cluster_no").count()
    assert_rows_equal(counts_df, [(80.0, 0, 1), (8.0, 0, 5), (40.0, 1, 20)])


def test_segments_do_not_depend_on_partitioning(small):
    assert_tables_equal(
        assign_segments(small.usage.repartition(7), FULL),
        assign_segments(small.usage, FULL),
    )


def test_clustering_raises_on_no_eligible_rows_or_constant_anchor(spark):
    with pytest.raises(TrainingError, match="axis commute has no eligible row"):
        assign_segments(builders.usage(spark, {"all_day": 0}, {"app_cnt": 1}), COMMUTE)
    with pytest.raises(TrainingError, match="commute_rto is constant"):
        assign_segments(
            builders.usage(spark, {}, {"commute": 10, "all_day": 20}), COMMUTE
        )


def test_constant_feature_scales_to_zero(spark):
    matrix = build_feature_matrix(
        build_axis_features(make_usage_df(spark, 10, 20, 50), [FULL]), [FULL]
    )
    assert_rows_equal(
        scale_matrix(matrix), [("full", 0.0, x, 0.0, 0.0) for x in (0.0, 0.25, 1.0)]
    )


@pytest.mark.parametrize("litres", [(8, 9, 9, 14, 39, 46, 70, 80), (8, 9, 11, 80)])
def test_silhouette_matches_pairwise_definition(spark, litres):
    x = np.array(litres, dtype=float)
    assignments = run_reference_kmeans(x[:, None], np.array([[8.0], [80.0]]))
    scores = np.zeros(len(x))
    for i, sq_distances in enumerate((x[:, None] - x) ** 2):
        same_cluster = assignments == assignments[i]
        if same_cluster.sum() > 1:
            a = sq_distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = sq_distances[~same_cluster].mean()
            scores[i] = (b - a) / max(a, b)
    scores_by_cluster = [scores[assignments == c] for c in (0, 1)]
    actual_df = compute_silhouette(
        fit_segments(build_axis_features(make_usage_df(spark, *litres), [FULL]), [FULL])
    )
    assert_rows_equal(
        actual_df,
        [
            ("full", c, len(s), s.mean(), int((s < 0.25).sum()))
            for c, s in enumerate(scores_by_cluster)
        ],
    )


def test_districts_can_be_segmented_in_batches(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    actual_df = segments_by_district(inputs.usage, inputs.stations, max_groups=3)
    assert_tables_equal(actual_df, run_sql(SEGMENT_PER_DISTRICT, awkward_dir))


def test_best_random_init_cost_is_within_tolerance_of_fixed_init(spark, medium_dir):
    runs_pdf = segments.segment_best_of_starts(spark, medium_dir).toPandas()
    for axis, reference_pdf in (
        run_sql(CLUSTERS_SQL, medium_dir).to_pandas().groupby("axis")
    ):
        axis_runs = runs_pdf[runs_pdf.axis == axis].sort_values("start_no")
        points = np.stack(reference_pdf.z)
        assert (
            axis_runs.start_no.tolist() == list(range(1, 11))
            and (axis_runs.n_rows == len(reference_pdf)).all()
        )
        assert axis_runs.total_cost.to_numpy() == pytest.approx(
            points.var(axis=0).sum() * len(reference_pdf)
        )
        assert (
            axis_runs.cost <= axis_runs.total_cost
        ).all() and axis_runs.n_smaller.between(1, len(reference_pdf) / 2).all()
        assert axis_runs.index[axis_runs.is_best].tolist() == [axis_runs.cost.idxmin()]
        assert axis_runs.cost.min() <= 1.01 * cost(
            points, reference_pdf.cluster_no.to_numpy()
        )


def test_cluster_count_sweep_cost_is_close_to_best_reference_run(spark, small_dir):
    sweep_pdf = segments.segment_count_sweep(spark, small_dir).toPandas()
    rng = np.random.default_rng(4)
    for axis, reference_pdf in (
        run_sql(CLUSTERS_SQL, small_dir).to_pandas().groupby("axis")
    ):
        axis_sweep, points = sweep_pdf[sweep_pdf.axis == axis].set_index(
            "k"
        ).sort_index(), np.stack(reference_pdf.z)
        assert (
            axis_sweep.cost.is_monotonic_decreasing
            and axis_sweep.cost[1] == axis_sweep.total_cost[1]
        )
        assert axis_sweep.n_smallest[1] == axis_sweep.n_rows[1] == len(reference_pdf)
        for k in range(1, 7):
            best_cost = min(
                cost(points, run_reference_kmeans(points, rng.choice(points, k)))
                for _ in range(20)
            )
            assert axis_sweep.cost[k] <= 1.1 * best_cost


def test_cluster_count_sweep_is_optimal_on_few_points_and_skips_empty_axes(spark):
    litres = (8, 9, 30, 34, 80)
    usage_df = builders.usage(
        spark, *({"avg_oil_amt": value, "all_day": 0} for value in litres)
    )
    sweep_costs = (
        sweep_cluster_counts(build_axis_features(usage_df))
        .toPandas()
        .set_index(["axis", "k"])
        .cost
    )
    points = (np.array(litres)[:, None] - 8) / 72
    optimal_costs = [
        min(cost(points, np.array(c)) for c in product(range(k), repeat=5))
        for k in range(1, 7)
    ]
    assert sweep_costs["full"].tolist() == pytest.approx(optimal_costs)
    assert sweep_costs["weekend"].tolist() == [0] * 6 and "commute" not in sweep_costs
    assert sweep_cluster_counts(build_axis_features(builders.usage(spark))).isEmpty()


def test_peer_groups_converge_and_are_numbered_by_size(spark, medium_dir):
    result = reports.station_mix_clusters(spark, medium_dir).toArrow()
    share_exprs = ", ".join(
        f"avg({name}) AS {name[3:]}_share" for name in LABELS if name.startswith("is_")
    )
    sql = f"""SELECT reg_no, {share_exprs} FROM type_labels WHERE reg_no NOTNULL GROUP BY reg_no
    HAVING least(count(is_regular), count(is_commute), count(is_full), count(is_weekend)) >= 10"""
    assert_tables_equal(result.drop_columns("peer_group"), run_sql(sql, medium_dir))

    stations_pdf = result.to_pandas().set_index("reg_no")
    groups = stations_pdf.pop("peer_group")
    sizes = groups.value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    distances = np.linalg.norm(
        stations_pdf.to_numpy()[:, None]
        - stations_pdf.groupby(groups).mean().to_numpy(),
        axis=2,
    )
    assert (
        distances[np.arange(len(distances)), groups - 1]
        <= distances.min(axis=1) + 1e-12
    ).all()


def test_peer_group_count_is_capped_by_distinct_label_mixes(spark):
    label_mixes = {
        "d": (1, 1, 1, 1),
        "c": (0, 0, 0, 0),
        "b": (0, 0, 0, 1),
        "e": (1, 1, 1, 1),
    }
    labels_df = create_small_df(
        spark,
        [(reg_no, None, *mix) for reg_no, mix in label_mixes.items()] * 10,
        to_ddl(LABELS),
    )
    assert sorted(
        to_row_tuples(assign_peer_groups(labels_df).select("reg_no", "peer_group"))
    ) == [
        ("b", 2),
        ("c", 3),
        ("d", 1),
        ("e", 1),
    ]
    assert assign_peer_groups(labels_df, min_labels=11).isEmpty()
