"""Incremental updates of cluster centres from streaming usage between training runs."""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from forecourt.axes import AXES, CLASSES, REGULAR, ROW_AXES, get_axis_by_name
from forecourt.errors import InputError
from forecourt.operators import kmeans
from forecourt.operators.features import (
    FEATURE_SLOTS,
    build_axis_features,
    build_feature_matrix,
    build_weighted_points,
)
from forecourt.operators.segments import (
    Scale,
    compute_scales,
    scale_points,
    bisect_groups,
)
from forecourt.runtime import cached, create_small_df
from forecourt.schemas import to_ddl
from forecourt.sources.tables import PartitionedTable
from forecourt.streaming.job import StreamJob
from forecourt.streaming.loyalty import LoyaltyLog

_CENTRES_SCHEMA = {
    "axis": "string",
    "cluster_no": "int",
    "feature": "string",
    "centre": "double",
    "weight": "double",
    "n_rows": "bigint",
    "min_value": "double",
    "max_value": "double",
}
_POINTS_SCHEMA = {
    "axis": "string",
    **dict.fromkeys((*FEATURE_SLOTS, "weight"), "double"),
    "n_rows": "bigint",
}

# Retracting rows leaves rounding errors, which must not make a weight zero or negative.
_MIN_WEIGHT = 1e-12


@dataclass(frozen=True)
class _AxisState:
    """An axis's two centres in original units, with decayed weights and cumulative row counts."""

    scale: Scale
    centres: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


class SegmentRefresh(StreamJob):
    """Streaming k-means with exponential decay, on all four axes.

    A row's weight is multiplied by ``decay`` with every later batch. An axis's rows are buffered
    as weighted points until they can be bisected, using the same method as training. After that,
    new rows are assigned to the nearest centre, and each centre is updated to the weighted mean of
    all its rows. Distances are scaled by the running minimum and maximum.

    The loyalty axis is different, since a new row changes its member's earlier ratios. Its points
    derive from small counts and have low cardinality, so they are always buffered, corrected by
    each batch and reclustered. It therefore does not matter how a member's rows are distributed
    across deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str, decay: float = 0.8):
        super().__init__(spark, folder)
        if not 0 < decay <= 1:
            raise InputError(f"decay must be above 0 and at most 1; got {decay}")
        self.decay = decay
        table_schema = {"batch_no": "bigint", **_CENTRES_SCHEMA}
        self.table = PartitionedTable(
            spark, f"{folder}/table", table_schema, "batch_no"
        )
        buffer_schema = {"batch_no": "bigint", **_POINTS_SCHEMA}
        self._held = PartitionedTable(
            spark, f"{folder}/held", buffer_schema, "batch_no"
        )
        self._loyalty = LoyaltyLog(spark, f"{folder}/rows")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        states = self._load(batch_no - 1) if batch_no else {}
        states.pop(REGULAR.name, None)
        is_initialized = col("axis").isin(*states)
        with cached(
            build_weighted_points(build_axis_features(batch_df, ROW_AXES), ROW_AXES)
        ) as points_df:
            updated_states = self._follow(
                points_df,
                compute_scales(points_df.filter(is_initialized), "axis"),
                states,
            )
            buffered_df = self._hold(
                points_df.filter(~is_initialized),
                batch_df,
                batch_no,
                unless=is_initialized,
            )
        self._save(states | updated_states | _init_axis_states(buffered_df), batch_no)

    def read(self) -> DataFrame:
        """Return the centres after each batch; the highest ``batch_no`` has the current ones."""
        return self.table.read()

    def _hold(
        self, pending_df: DataFrame, batch_df: DataFrame, batch_no: int, unless: Column
    ) -> DataFrame:
        """Merge ``pending_df`` and the batch's loyalty deltas into the point buffer and save it."""
        previous_df = self._held.read([batch_no - 1] if batch_no else []).filter(
            ~unless
        )
        sign = when(col("is_now"), 1).otherwise(-1)
        decayed_weight = sign * F.pow(lit(self.decay), batch_no - col("batch_no"))
        with self._loyalty.restated(batch_df, batch_no) as restated_df:
            changes_df = build_feature_matrix(
                restated_df, [REGULAR], keep=["is_now", "batch_no"]
            )
            point_dfs = [
                previous_df.withColumn("weight", col("weight") * self.decay),
                pending_df.withColumn("n_rows", col("weight")),
                changes_df.withColumns({"weight": decayed_weight, "n_rows": sign}),
            ]
            return self._held.partition(batch_no).replace(
                reduce(
                    DataFrame.union, (df.select(*_POINTS_SCHEMA) for df in point_dfs)
                )
                .groupBy("axis", *FEATURE_SLOTS)
                .agg(
                    greatest(F.sum("weight"), lit(_MIN_WEIGHT)).alias("weight"),
                    F.sum("n_rows").alias("n_rows"),
                )
                .filter("n_rows > 0")
            )

    def _follow(
        self,
        points_df: DataFrame,
        scales: dict[str, Scale],
        states: dict[str, _AxisState],
    ) -> dict[str, _AxisState]:
        if not scales:
            return {}
        merged_scales = {
            name: scale.including(states[name].scale) for name, scale in scales.items()
        }
        initializations = [
            kmeans.Initialization(i, scale.of_values(states[name].centres))
            for i, (name, scale) in enumerate(merged_scales.items())
        ]
        assignments = kmeans.assign_clusters(
            scale_points(points_df, "axis", merged_scales), initializations
        )
        updated_states = {}
        for (name, scale), assignment in zip(merged_scales.items(), assignments):
            previous = states[name]
            weights = previous.weights * self.decay + assignment.sizes
            learning_rate = (assignment.sizes / np.maximum(weights, 1))[:, np.newaxis]
            centres = previous.centres + learning_rate * (
                scale.undo(assignment.means) - previous.centres
            )
            order = np.argsort(
                centres[:, get_axis_by_name(name).anchor_position], stable=True
            )
            sizes = previous.sizes + assignment.sizes
            updated_states[name] = _AxisState(
                scale, centres[order], weights[order], sizes[order]
            )
        return updated_states

    def _save(self, states: dict[str, _AxisState], batch_no: int) -> None:
        rows = [
            (
                name,
                label,
                feature,
                centre,
                state.weights[label],
                state.sizes[label],
                low,
                high,
            )
            for name, state in states.items()
            for label in CLASSES
            for feature, centre, low, high in zip(
                get_axis_by_name(name).features,
                state.centres[label],
                state.scale.low,
                state.scale.high,
            )
        ]
        centres_df = create_small_df(self.spark, rows, to_ddl(_CENTRES_SCHEMA))
        self.table.partition(batch_no).replace(centres_df.coalesce(1))

    def _load(self, batch_no: int) -> dict[str, _AxisState]:
        def create_empty_state() -> _AxisState:
            scale = Scale(np.zeros(len(FEATURE_SLOTS)), np.zeros(len(FEATURE_SLOTS)))
            return _AxisState(
                scale, np.zeros((2, len(FEATURE_SLOTS))), np.zeros(2), np.zeros(2, int)
            )

        states = defaultdict(create_empty_state)
        for row in self.table.read([batch_no]).collect():
            state = states[row.axis]
            slot = get_axis_by_name(row.axis).features.index(row.feature)
            state.scale.low[slot], state.scale.high[slot] = row.min_value, row.max_value
            state.centres[row.cluster_no, slot] = row.centre
            state.weights[row.cluster_no], state.sizes[row.cluster_no] = (
                row.weight,
                row.n_rows,
            )
        return dict(states)


def _init_axis_states(points_df: DataFrame) -> dict[str, _AxisState]:
    """Initialize the state of each axis whose buffered points can be bisected."""
    anchors = {axis.name: axis.anchor_position for axis in AXES}
    segments_by_axis = bisect_groups(
        points_df, "axis", compute_scales(points_df, "axis"), anchors
    )
    if not segments_by_axis:
        return {}
    scales = {name: segments.scale for name, segments in segments_by_axis.items()}
    undecayed_df = scale_points(
        points_df.withColumn("weight", col("n_rows")), "axis", scales
    )
    initializations = [
        kmeans.Initialization(i, s.clustering.centres)
        for i, s in enumerate(segments_by_axis.values())
    ]
    return {
        name: _AxisState(
            s.scale,
            s.scale.undo(s.means),
            np.array(s.sizes),
            assignment.sizes[s.clusters],
        )
        for (name, s), assignment in zip(
            segments_by_axis.items(),
            kmeans.assign_clusters(undecayed_df, initializations),
        )
    }
