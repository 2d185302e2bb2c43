"""Forest persistence: tables with one row per tree, and the model store that training writes to."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, size

from forecourt import schemas
from forecourt.axes import AXES, Axis, LoyaltyForm
from forecourt.errors import ModelError
from forecourt.functions.numeric import total
from forecourt.months import Month
from forecourt.operators.forest import MAX_NODES, Forest, Node
from forecourt.runtime import fits_broadcast, create_small_df
from forecourt.sources.files import is_complete, list_partition_values
from forecourt.sources.tables import ParquetTable

_SAVED_TREES_SCHEMA = {
    **schemas.TREES,
    "nodes": schemas.TREES["nodes"].replace(">>", ",probability:double>>"),
    "features": "array<string>",
    "loyalty_form": "string",
    "record": "string",
}
_CONFUSION_SCHEMA = {
    "axis": "string",
    "predicted": "int",
    "actual_1": "bigint",
    "actual_0": "bigint",
}


def read_forests(
    trees_df: DataFrame, version: str, axes: Sequence[Axis] = AXES
) -> list[Forest]:
    """Load the given version of each axis's forest from a table with one row per tree.

    Raises:
        ModelError: A forest is missing or too large, or its features do not match its axis.
    """
    selected_df = trees_df.filter(
        (col("model_ym") == str(Month.parse(version)))
        & col("axis").isin(*(axis.name for axis in axes))
    )
    if not fits_broadcast(trees_df):
        (n_nodes,) = selected_df.agg(total(size("nodes"))).first()
        if n_nodes > MAX_NODES * len(axes):
            raise ModelError(
                f"forests {version} have {n_nodes} nodes; each may have {MAX_NODES}"
            )
    rows = sorted(selected_df.collect(), key=lambda row: row.tree_id)
    return [
        _forest_from_rows(axis, version, [row for row in rows if row.axis == axis.name])
        for axis in axes
    ]


def _forest_from_rows(axis: Axis, version: str, rows: Sequence[Row]) -> Forest:
    if not rows:
        raise ModelError(f"there is no {axis.name} forest of version {version}")
    metadata = rows[0].asDict()
    features = tuple(metadata.get("features", axis.features))
    if features != axis.features:
        raise ModelError(
            f"the {axis.name} forest takes {features}, not {axis.features}"
        )
    trees = [[Node(*node) for node in row.nodes] for row in rows]
    loyalty_form = LoyaltyForm(metadata.get("loyalty_form", LoyaltyForm.MEMBER))
    return Forest(
        axis, trees, loyalty_form, record=json.loads(metadata.get("record") or "{}")
    )


@dataclass(frozen=True)
class ModelStore:
    """Stores forests and their confusion matrices under ``<root>/<axis>/<YYYYMM>/run=<n>/``.

    Each save goes to the next run directory and writes the forest last. The active run is the
    latest one with a complete forest, so a forest and its confusion matrix are published
    atomically. Earlier runs are retained, and saving one axis and month never affects another.
    """

    spark: SparkSession
    root: str

    def has(self, axis: Axis, month: str) -> bool:
        return ParquetTable(self.spark, self.forest_path(axis, month)).exists()

    def save(
        self, forest: Forest, month: str, confusion_df: DataFrame | None = None
    ) -> None:
        """Save the trees with their ordered feature names, loyalty form and training metadata."""
        axis = forest.axis
        metadata = (axis.features, forest.loyalty_form.value, json.dumps(forest.record))
        rows = [
            (i, month, axis.name, nodes, *metadata)
            for i, nodes in enumerate(forest.trees)
        ]
        trees_df = create_small_df(
            self.spark, rows, schemas.to_ddl(_SAVED_TREES_SCHEMA)
        )
        run = self._run_in_force(axis, month) + 1
        if confusion_df is not None:
            self.save_confusion(confusion_df, axis, month, run)
        ParquetTable(self.spark, self.forest_path(axis, month, run)).replace(
            trees_df.coalesce(1)
        )

    def load(self, month: str, axes: Sequence[Axis] = AXES) -> list[Forest]:
        return read_forests(self.trees(month, axes), month, axes)

    def trees(self, month: str, axes: Sequence[Axis] = AXES) -> DataFrame:
        """Return the saved forests as a DataFrame with one row per tree."""
        for axis in axes:
            if not self.has(axis, month):
                raise ModelError(
                    f"there is no {axis.name} forest for {month} in {self.root}"
                )
        paths = [self.forest_path(axis, month) for axis in axes]
        return self.spark.read.schema(schemas.to_ddl(_SAVED_TREES_SCHEMA)).parquet(
            *paths
        )

    def save_confusion(
        self, confusion_df: DataFrame, axis: Axis, month: str, run: int | None = None
    ) -> None:
        """Overwrite the axis's confusion matrix CSV with its two rows from ``confusion_df``."""
        axis_df = confusion_df.filter(col("axis") == axis.name).select(
            *_CONFUSION_SCHEMA
        )
        axis_df.coalesce(1).sortWithinPartitions(desc("predicted")).write.csv(
            self.confusion_path(axis, month, run), mode="overwrite", header=True
        )

    def load_confusion(self, month: str, axes: Sequence[Axis] = AXES) -> DataFrame:
        paths = [self.confusion_path(axis, month) for axis in axes]
        return self.spark.read.csv(
            paths, schema=schemas.to_ddl(_CONFUSION_SCHEMA), header=True
        )

    def forest_path(self, axis: Axis, month: str, run: int | None = None) -> str:
        return f"{self._run_folder(axis, month, run)}/forest"

    def confusion_path(self, axis: Axis, month: str, run: int | None = None) -> str:
        return f"{self._run_folder(axis, month, run)}/confusion_{axis.name}_{month}.csv"

    def _run_folder(self, axis: Axis, month: str, run: int | None) -> str:
        """Return the directory for ``run``, defaulting to the active run, or run 1 if none."""
        return f"{self._folder(axis, month)}/run={run or self._run_in_force(axis, month) or 1}"

    def _run_in_force(self, axis: Axis, month: str) -> int:
        """Return the latest run with a complete forest, or 0 if there is none."""
        runs = sorted(
            map(
                int, list_partition_values(self.spark, self._folder(axis, month), "run")
            )
        )
        complete_runs = (
            n
            for n in runs[::-1]
            if is_complete(self.spark, self.forest_path(axis, month, n))
        )
        return next(complete_runs, 0)

    def _folder(self, axis: Axis, month: str) -> str:
        return f"{self.root}/{axis.name}/{Month.parse(month)}"
