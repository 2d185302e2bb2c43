"""Batched Lloyd's k-means with explicit initial centres.

MLlib's ``KMeans`` does not accept initial centres and fits one problem per run. Here a single Spark
aggregation per iteration advances all unconverged problems, whether they are axes, districts or
alternative initializations. Only per-cluster aggregates are collected to the driver.

Points must have non-null ``group_no`` (zero-based), ``weight`` and ``FEATURE_SLOTS`` columns.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_min, expr, lit, struct

from forecourt.operators.features import FEATURE_SLOTS

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Initialization:
    """Initial centres for one group, with the fingerprint of the previous assignment, if any."""

    group_no: int
    centres: np.ndarray
    membership: frozenset | None = None


@dataclass(frozen=True)
class Clustering:
    """The clustering of one group's points. Arrays have one entry per cluster.

    Attributes:
        centres: Centres used for assignment. Points go to the nearest one, or the first on a tie.
        means: Mean of each cluster; an empty cluster keeps its centre.
        sizes: Sum of point weights.
        costs: Sum of squared distances to the mean.
        membership: Fingerprint of the cluster assignment, unaffected by floating-point error.
    """

    group_no: int
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    membership: frozenset

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def size(self) -> int:
        return int(self.sizes.sum())

    @property
    def smallest_size(self) -> int:
        return int(self.sizes[self.sizes > 0].min())

    def next_start(self) -> Initialization:
        return Initialization(self.group_no, self.means, self.membership)


def run_lloyd(
    points: DataFrame,
    inits: Sequence[Initialization],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Iterate each initialization until assignments stop changing, up to ``max_iterations``."""
    results: dict[int, Clustering] = {}
    unconverged = dict(enumerate(inits))
    for _ in range(max_iterations):
        if not unconverged:
            break
        batch = list(unconverged.items())
        for (i, init), result in zip(
            batch, assign_clusters(points, list(unconverged.values()))
        ):
            results[i] = result
            if result.membership == init.membership:
                del unconverged[i]
            else:
                unconverged[i] = result.next_start()
    return [results[i] for i in range(len(inits))]


def assign_clusters(
    points: DataFrame, inits: Sequence[Initialization], by: str | None = None
) -> list[Clustering]:
    """Run one assignment step per initialization, using the nearest centre or the ``by`` column."""
    k = max(len(init.centres) for init in inits)
    distance_columns = [f"d{cluster}" for cluster in range(k)]
    weighted_sums = [f"sum(weight * {slot})" for slot in FEATURE_SLOTS]
    cluster_stats = (
        points.selectExpr(
            "*", f"inline(get({_initializations_by_group_sql(inits, k)}, group_no))"
        )
        .selectExpr(
            "*",
            *(
                f"{_distance_sql(i)} AS {name}"
                for i, name in enumerate(distance_columns)
            ),
        )
        .selectExpr("*", f"{by or _argmin_sql(distance_columns)} AS cluster")
        .groupBy("start_no", "cluster")
        .agg(
            expr("sum(weight) AS size"),
            expr(f"array({', '.join(weighted_sums)}) AS sums"),
            expr(
                f"sum(weight * {_assigned_cluster_value_sql(distance_columns)}) AS spread"
            ),
            expr(
                f"struct(count(*), sum(hash({', '.join(FEATURE_SLOTS)}))) AS fingerprint"
            ),
        )
    )
    stats_by_init = defaultdict(list)
    for row in cluster_stats.collect():
        stats_by_init[row.start_no].append(row)
    return [_build_clustering(init, stats_by_init[i]) for i, init in enumerate(inits)]


def summarize_groups(points: DataFrame, n_groups: int) -> list[Clustering]:
    """Compute each group's total weight, mean and cost by treating it as a single cluster."""
    origin = np.zeros((1, len(FEATURE_SLOTS)))
    return assign_clusters(
        points, [Initialization(group_no, origin) for group_no in range(n_groups)]
    )


def squared_distance(point: Sequence[Column], centre: Sequence[float]) -> Column:
    diffs = [value - float(coordinate) for value, coordinate in zip(point, centre)]
    return sum((diff * diff for diff in diffs[1:]), diffs[0] * diffs[0])


def nearest_centre_index(point: Sequence[Column], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre (first on a tie), exactly as ``assign_clusters`` does."""
    distances = [
        struct(squared_distance(point, centre).alias("distance"), lit(i).alias("no"))
        for i, centre in enumerate(centres)
    ]
    return array_min(array(*distances))["no"]


def _initializations_by_group_sql(inits: Sequence[Initialization], k: int) -> str:
    """Build the SQL for a constant array of initializations, indexed by group number.

    Passing the centres as data keeps them out of the generated code, so Spark compiles it only
    once. An initialization with fewer than ``k`` centres is padded by repeating them; the
    duplicates lose every tie, so their clusters stay empty.
    """
    groups = [[] for _ in range(max(init.group_no for init in inits) + 1)]
    for start_no, init in enumerate(inits):
        centres = np.resize(init.centres, k * len(FEATURE_SLOTS)).tolist()
        groups[init.group_no].append({"start_no": start_no, "centres": centres})
    schema = "array<array<struct<start_no: int, centres: array<double>>>>"
    return f"from_json('{json.dumps(groups)}', '{schema}')"


def _distance_sql(cluster: int) -> str:
    diffs = [
        f"({slot} - centres[{i}])"
        for i, slot in enumerate(FEATURE_SLOTS, cluster * len(FEATURE_SLOTS))
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _argmin_sql(columns: Sequence[str]) -> str:
    min_expr = f"least({', '.join(columns)})" if len(columns) > 1 else columns[0]
    return f"CASE {min_expr} {' '.join(f'WHEN {name} THEN {i}' for i, name in enumerate(columns))} END"


def _assigned_cluster_value_sql(columns: Sequence[str]) -> str:
    return f"CASE cluster {' '.join(f'WHEN {i} THEN {name}' for i, name in enumerate(columns))} END"


def _build_clustering(init: Initialization, cluster_stats: Sequence[Row]) -> Clustering:
    means = init.centres.astype(float)
    sizes = np.zeros(
        len(means), np.result_type(0, *(row.size for row in cluster_stats))
    )
    centre_costs = np.zeros(len(means))
    for row in cluster_stats:
        means[row.cluster] = np.array(row.sums) / row.size
        sizes[row.cluster] = row.size
        centre_costs[row.cluster] = row.spread
    # Distances were measured to the centre; subtract the offset to get the cost around the mean.
    costs = np.maximum(
        centre_costs - sizes * ((means - init.centres) ** 2).sum(axis=1), 0
    )
    membership = frozenset(row.fingerprint for row in cluster_stats)
    return Clustering(init.group_no, init.centres, means, sizes, costs, membership)
